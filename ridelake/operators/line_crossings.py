"""Crossings of ridden lines: steps of different owners that intersect, near in time.

A step between two recorded points is a straight line in latitude and longitude, ridden at
even pace. Each step is listed under the grid cells its line runs through and the time buckets
it spends in each column of cells, so two steps that cross share a key, and long steps cost
by their length rather than by the area of their bounding box. Steps that meet under several
keys are reported once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.sequence import DEFAULT_BLOCK_SIZE, with_previous
from ridelake.operators.skew import join_crowded
from ridelake.operators.steps import SEGMENT_KEYS

#: Grid cells per degree: about 550 m, several times a usual step.
CELLS = 200
#: Length of a time bucket, as a multiple of the time window.
BUCKET_FACTOR = 4.0
#: Widens the stretch of a line in a cell, so that rounding at an edge loses nothing.
SLACK = 1e-9

STEP_ID = ["owner", *SEGMENT_KEYS, "to_point_no"]
SIDES = [f"{c}_{side}" for side in "ab" for c in (*STEP_ID, "t")]


def moving_lines(points: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """The steps that change place: start (``lat``, ``lon``, ``us``) and change (``dlat``, ``dlon``, ``dus``).

    ``points`` has an ``owner``. Longitudes change the shorter way round; times are microseconds.
    """
    pts = points.select("owner", *SEGMENT_KEYS, "point_no", "t", "lat", "lon")
    steps = with_previous(pts, ["owner", *SEGMENT_KEYS], "point_no", ["t", "lat", "lon"], prefix="p_", block_size=block_size)
    turn = F.col("lon") - F.col("p_lon")
    return steps.where(F.col("p_point_no").isNotNull()).select(
        "owner", *SEGMENT_KEYS, F.col("point_no").alias("to_point_no"),
        F.col("p_lat").alias("lat"), F.col("p_lon").alias("lon"), F.unix_micros("p_t").alias("us"),
        (F.col("lat") - F.col("p_lat")).alias("dlat"),
        F.when(turn > 180, turn - 360).when(turn < -180, turn + 360).otherwise(turn).alias("dlon"),
        (F.unix_micros("t") - F.unix_micros("p_t")).alias("dus"),
    ).where("dlat != 0 or dlon != 0")


def _keyed(lines: DataFrame, within_s: float | None, reach_s: float) -> DataFrame:
    """Every line once per (column, row, time bucket) that it touches; times reach ``reach_s`` further."""
    def cell(x):
        return F.floor(x * F.lit(float(CELLS))).cast("long")

    end = F.col("lon") + F.col("dlon")
    columns = F.sequence(cell(F.least("lon", end) - SLACK), cell(F.greatest("lon", end) + SLACK))
    per_column = lines.withColumn("column", F.explode(columns))

    # The share of the step at which its line enters and leaves the column.
    def share(edge):
        at = (edge / float(CELLS) - F.col("lon")) / F.col("dlon")
        return F.when(F.abs("dlon") > SLACK, F.least(F.greatest(at, F.lit(0.0)), F.lit(1.0)))

    one, other = share(F.col("column")), share(F.col("column") + 1)
    spans = per_column.withColumn("s0", F.coalesce(F.least(one, other), F.lit(0.0))).withColumn(
        "s1", F.coalesce(F.greatest(one, other), F.lit(1.0))
    )

    def between(start, change, slack):
        a, b = (F.col(start) + F.col(s) * F.col(change) for s in ("s0", "s1"))
        return F.least(a, b) - slack, F.greatest(a, b) + slack

    south, north = between("lat", "dlat", SLACK)
    rows = F.sequence(cell(south), cell(north))
    if within_s is None:
        buckets = F.array(F.lit(0).cast("long"))
    else:
        size = max(within_s, 1.0) * BUCKET_FACTOR * 1e6
        first, last = between("us", "dus", reach_s * 1e6 + 1_000)
        buckets = F.sequence(F.floor(first / size).cast("long"), F.floor(last / size).cast("long"))
    return (
        spans.withColumn("k_lat", F.explode(rows)).withColumn("k_t", F.explode(buckets))
        .withColumn("k_lon", F.pmod("column", F.lit(360 * CELLS))).drop("column", "s0", "s1")
    )


def line_crossings(points: DataFrame, within_s: float | None = 60.0, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Every unordered pair of steps of different owners whose lines cross within ``within_s`` seconds.

    None ignores time. ``lat`` and ``lon`` say where, ``t_a`` and ``t_b`` when each rider was
    there. Lines that run along each other don't cross. Repeated points count once.
    """
    lines = moving_lines(points, block_size)
    keys = ["k_lat", "k_lon", "k_t"]

    def side(name: str, reach_s: float) -> DataFrame:
        keyed = _keyed(lines, within_s, reach_s)
        return keyed.select(*keys, *[F.col(c).alias(f"{c}_{name}") for c in lines.columns])

    a, b = (F.struct(*[F.col(f"{c}_{s}") for c in STEP_ID]) for s in "ab")
    pairs = join_crowded(side("a", 0.0), side("b", within_s or 0.0), keys).where((F.col("owner_a") != F.col("owner_b")) & (a < b))
    # Lines less than half the globe long can only cross when their middles are put on the same turn.
    found = pairs.withColumns({
        "east": F.expr("lon_b - lon_a - 360 * round((lon_b + dlon_b / 2 - lon_a - dlon_a / 2) / 360)"),
        "north": F.expr("lat_b - lat_a"),
        "area": F.expr("dlon_a * dlat_b - dlat_a * dlon_b"),
    }).where("area != 0").withColumns({
        "share_a": F.expr("(east * dlat_b - north * dlon_b) / area"),
        "share_b": F.expr("(east * dlat_a - north * dlon_a) / area"),
    }).where("share_a between 0 and 1 and share_b between 0 and 1").withColumns({
        "us_at_a": F.expr("us_a + share_a * dus_a"),
        "us_at_b": F.expr("us_b + share_b * dus_b"),
        "at_lon": F.expr("lon_a + share_a * dlon_a"),
    })
    if within_s is not None:
        found = found.where(F.abs(F.col("us_at_a") - F.col("us_at_b")) <= within_s * 1e6)
    return found.withColumns({
        "t_a": F.timestamp_micros(F.round("us_at_a").cast("long")),
        "t_b": F.timestamp_micros(F.round("us_at_b").cast("long")),
        "lat": F.expr("lat_a + share_a * dlat_a"),
        "lon": F.expr("case when at_lon > 180 then at_lon - 360 when at_lon < -180 then at_lon + 360 else at_lon end"),
    }).select(*SIDES, "lat", "lon").dropDuplicates([c for c in SIDES if c not in ("t_a", "t_b")])
