"""Best efforts: the fastest stretch of a given length inside every workout.

The running distance of a segment is cut into blocks. Within a block, a window that ends the wanted
distance before each point gives the latest start from which the stretch is long enough. A block also
gets the points shortly before it and the last one before those, so no stretch across its edge is missed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.geo import geodesic_m
from ridelake.operators.sequence import DEFAULT_BLOCK_SIZE, number_rows, running_max, running_sum, with_previous
from ridelake.operators.steps import SEGMENT_KEYS

DISTANCES_KM = (1, 5, 10, 20)


def running_distance(points: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Segment keys, ``us`` (time in microseconds) and ``m``, the metres ridden since the segment's start.

    A point whose time isn't later than that of every earlier one is left out; repeated rows count once.
    """
    given = points.select(*SEGMENT_KEYS, "point_no", F.unix_micros("t").alias("us"), "lat", "lon").dropDuplicates([*SEGMENT_KEYS, "point_no"])
    latest = running_max(given, SEGMENT_KEYS, "point_no", "us", "latest", block_size)
    known = with_previous(latest, SEGMENT_KEYS, "point_no", ["latest"], "before_", block_size, dedupe=False)
    kept = known.where(F.col("before_latest").isNull() | (F.col("us") > F.col("before_latest"))).select(given.columns)
    steps = with_previous(kept, SEGMENT_KEYS, "point_no", ["lat", "lon"], "from_", block_size, dedupe=False)
    steps = steps.withColumn("step", F.coalesce(geodesic_m("from_lat", "from_lon", "lat", "lon"), F.lit(0.0)))
    return running_sum(steps, SEGMENT_KEYS, "point_no", "step", "m", block_size).select(*SEGMENT_KEYS, "us", "m")


def _blocks(ridden: DataFrame, reach_m: float, block_m: float) -> DataFrame:
    """``ridden`` by blocks of ``block_m`` metres, each with the possible starts that lie before it."""
    own = ridden.withColumn("block", F.floor(F.col("m") / block_m)).withColumn("own", F.lit(True))
    next_block = F.col("block") + 1
    halo = own.where(F.col("m") >= next_block * block_m - reach_m).withColumns({"block": next_block, "own": F.lit(False)})
    # The last point before those is the best start where riders have gone without a fix for longer than the reach.
    point = F.struct("m", "us")
    ends = own.groupBy(*SEGMENT_KEYS, "block").agg(
        F.max(point).alias("last"), F.max(F.when(F.col("m") < next_block * block_m - reach_m, point)).alias("last_before")
    )
    by_block = Window.partitionBy(*SEGMENT_KEYS).orderBy("block")
    before = F.greatest(
        F.max("last").over(by_block.rangeBetween(Window.unboundedPreceding, -2)), F.max("last_before").over(by_block.rangeBetween(-1, -1))
    )
    carried = ends.select(*SEGMENT_KEYS, "block", before.alias("p")).where(F.col("p").isNotNull())
    return own.unionByName(halo).unionByName(carried.select(*SEGMENT_KEYS, "p.us", "p.m", "block", F.lit(False).alias("own")))


def fastest_stretches(
    points: DataFrame, distances_km: Sequence[int] = DISTANCES_KM, block_m: float = 200_000.0, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """``training_id``, ``distance_km``, ``seconds`` and ``start_t`` of the fastest stretch at least that long, if there is one."""
    reach = 1000.0 * max(distances_km)
    rows = _blocks(running_distance(points, block_size), reach, max(block_m, reach))
    # Times grow with the distance, so the greatest time among the starts far enough back is the latest start.
    back = Window.partitionBy(*SEGMENT_KEYS, "block").orderBy("m")
    starts = {d: F.max("us").over(back.rangeBetween(Window.unboundedPreceding, -1000 * d)) for d in distances_km}
    found = rows.select("training_id", "us", "own", *[start.alias(f"start_{d}") for d, start in starts.items()]).where("own")

    # The least time and its earliest start are plain numbers, so no task sorts the points again to find them.
    def best(d: int) -> list[Column]:
        start, time = F.col(f"start_{d}"), F.col("us") - F.col(f"start_{d}")
        order = time.cast("decimal(38,0)") * F.lit(10**18).cast("decimal(19,0)") + start
        return [F.min(time).alias(f"us_{d}"), F.min_by(start, order).alias(f"start_{d}")]

    per_workout = found.groupBy("training_id").agg(*[column for d in distances_km for column in best(d)])
    each = [F.struct(F.lit(d).alias("distance_km"), F.col(f"us_{d}").alias("us"), F.col(f"start_{d}").alias("start")) for d in distances_km]
    found = per_workout.select("training_id", F.inline(F.array(*each))).where(F.col("start").isNotNull())
    return found.select("training_id", "distance_km", (F.col("us") / 1e6).alias("seconds"), F.timestamp_micros("start").alias("start_t"))


def best_efforts(points: DataFrame, headers: DataFrame) -> DataFrame:
    """The fastest stretches with ``owner_rank``: 1 plus the number of faster ones among the owner's workouts."""
    owners = headers.select(F.col("id").alias("training_id"), "owner")
    placed = number_rows(fastest_stretches(points).join(owners, "training_id"), ["owner", "distance_km"], ["seconds"], "place")
    equal = ["owner", "distance_km", "seconds"]
    ranks = placed.groupBy(*equal).agg((F.min("place") + 1).alias("owner_rank"))
    return placed.join(ranks, equal).select("training_id", "distance_km", "owner", "seconds", "start_t", "owner_rank")
