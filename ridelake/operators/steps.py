"""Steps between consecutive recorded points, and the statistics built on them.

A step joins two consecutive points of one segment (same workout, track and
segment) in ``point_no`` order. Steps never cross segments, so the pause
between two segments counts in elapsed duration but not in moving or stopped
time. Repeated rows of the point table are exact copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.geo import geodesic_m
from ridelake.functions.timecols import seconds_between
from ridelake.operators.sequence import DEFAULT_BLOCK_SIZE, running_sum, with_previous

SEGMENT_KEYS = ["training_id", "track_no", "segment_no"]
POINT_KEYS = [*SEGMENT_KEYS, "point_no"]

# Steps at or below this speed are stopped time.
DEFAULT_STOPPED_KMH = 1.0


def step_rows(points: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Every distinct point with the step that ends at it (step columns null on a
    segment's first point).

    Columns: the point keys, t, lat, lon, elevation, from_point_no, from_t,
    from_lat, from_lon, dt_s, ground_m, climb_m, length_m, speed_kmh.
    """
    pts = points.select(*POINT_KEYS, "t", "lat", "lon", "elevation")
    d = with_previous(
        pts, SEGMENT_KEYS, "point_no", ["t", "lat", "lon", "elevation"], prefix="p_", block_size=block_size
    )
    dt = seconds_between(F.col("p_t"), F.col("t"))
    ground = geodesic_m("p_lat", "p_lon", "lat", "lon")
    climb = F.col("elevation") - F.col("p_elevation")
    d = (
        d.withColumn("dt_s", dt)
        .withColumn("ground_m", ground)
        .withColumn("climb_m", climb)
        .withColumn("length_m", F.sqrt(F.col("ground_m") ** 2 + F.col("climb_m") ** 2))
        .withColumn(
            "speed_kmh",
            F.when(F.col("dt_s") > 0, F.col("length_m") / F.col("dt_s") * 3.6),
        )
    )
    return d.select(
        *POINT_KEYS,
        "t",
        "lat",
        "lon",
        "elevation",
        F.col("p_point_no").alias("from_point_no"),
        F.col("p_t").alias("from_t"),
        F.col("p_lat").alias("from_lat"),
        F.col("p_lon").alias("from_lon"),
        "dt_s",
        "ground_m",
        "climb_m",
        "length_m",
        "speed_kmh",
    )


def point_steps(points: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """One row per step, named by its later point (``to_point_no``)."""
    return (
        step_rows(points, block_size)
        .where(F.col("from_point_no").isNotNull())
        .select(
            *SEGMENT_KEYS,
            F.col("point_no").alias("to_point_no"),
            "from_point_no",
            "dt_s",
            "ground_m",
            "climb_m",
            "length_m",
            "speed_kmh",
        )
    )


def _moving_aggs(stopped_kmh: float):
    usable = F.col("dt_s") > 0
    stopped = usable & (F.col("speed_kmh") <= F.lit(stopped_kmh))
    moving = usable & (F.col("speed_kmh") > F.lit(stopped_kmh))
    zero = F.lit(0.0)
    return [
        F.coalesce(F.sum(F.when(moving, F.col("dt_s"))), zero).alias("moving_time"),
        F.coalesce(F.sum(F.when(stopped, F.col("dt_s"))), zero).alias("stopped_time"),
        F.coalesce(F.sum(F.when(moving, F.col("length_m"))), zero).alias("moving_distance"),
        F.coalesce(F.sum(F.when(stopped, F.col("length_m"))), zero).alias("stopped_distance"),
    ]


def moving_stats(
    points: DataFrame, stopped_kmh: float = DEFAULT_STOPPED_KMH, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Moving and stopped time (s) and distance (m) per workout.

    A step with ``dt_s <= 0`` is ignored; one at or below ``stopped_kmh`` is
    stopped, otherwise moving. Workouts without a usable step get zeros.
    """
    return step_rows(points, block_size).groupBy("training_id").agg(*_moving_aggs(stopped_kmh))


def speed_stats(
    points: DataFrame, stopped_kmh: float = DEFAULT_STOPPED_KMH, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Number of usable steps, top step speed and average moving speed per workout."""
    usable = F.col("dt_s") > 0
    agg = step_rows(points, block_size).groupBy("training_id").agg(
        F.count(F.when(usable, True)).alias("n_steps"),
        F.max(F.when(usable, F.col("speed_kmh"))).alias("max_speed_kmh"),
        *_moving_aggs(stopped_kmh),
    )
    return agg.select(
        "training_id",
        "n_steps",
        "max_speed_kmh",
        F.when(F.col("moving_time") > 0, F.col("moving_distance") / F.col("moving_time") * 3.6).alias(
            "avg_moving_kmh"
        ),
    )


def workout_ascent(points: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Climbing and descending metres and elevation range per workout (no smoothing)."""
    rows = step_rows(points, block_size)
    climb = F.col("climb_m")
    return rows.groupBy("training_id").agg(
        F.coalesce(F.sum(F.when(climb > 0, climb)), F.lit(0.0)).alias("ascent_m"),
        F.coalesce(F.sum(F.when(climb < 0, -climb)), F.lit(0.0)).alias("descent_m"),
        F.min("elevation").alias("min_elevation"),
        F.max("elevation").alias("max_elevation"),
    )


def stop_episodes(
    points: DataFrame, stopped_kmh: float = DEFAULT_STOPPED_KMH, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Maximal runs of consecutive stopped steps within each segment (see ``stop_runs``)."""
    return stop_runs(points, stopped_kmh, block_size).select(
        *SEGMENT_KEYS, "from_point_no", "to_point_no", "start_t", "end_t", "seconds", "n_steps"
    )


def stop_runs(
    points: DataFrame, stopped_kmh: float = DEFAULT_STOPPED_KMH, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Maximal runs of consecutive stopped steps within each segment, with the
    position where each run starts (``start_lat``, ``start_lon``).

    Steps with ``dt_s <= 0`` are dropped first, so they neither start nor
    break a run. The running count of moving steps (a blocked running sum)
    is the same for all stopped steps of one run and differs between runs, so
    it names the run, and each run is then one group.
    """
    steps = (
        step_rows(points, block_size)
        .where(F.col("dt_s") > 0)
        .withColumnRenamed("point_no", "to_point_no")
        .withColumn("stopped", F.col("speed_kmh") <= F.lit(stopped_kmh))
        .select(*SEGMENT_KEYS, "to_point_no", "from_point_no", "from_t", "from_lat", "from_lon", "t", "dt_s", "stopped")
    )
    steps = steps.withColumn("moving", F.when(F.col("stopped"), F.lit(0)).otherwise(F.lit(1)))
    steps = running_sum(steps, SEGMENT_KEYS, "to_point_no", "moving", "episode", block_size=block_size)
    return (
        steps.where(F.col("stopped"))
        .groupBy(*SEGMENT_KEYS, "episode")
        .agg(
            F.min_by("from_point_no", F.col("to_point_no")).alias("from_point_no"),
            F.max("to_point_no").alias("to_point_no"),
            F.min_by("from_t", F.col("to_point_no")).alias("start_t"),
            F.max_by("t", F.col("to_point_no")).alias("end_t"),
            F.sum("dt_s").alias("seconds"),
            F.count(F.lit(1)).alias("n_steps"),
            F.min_by("from_lat", F.col("to_point_no")).alias("start_lat"),
            F.min_by("from_lon", F.col("to_point_no")).alias("start_lon"),
        )
        .drop("episode")
    )


def time_order_anomalies(points: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Points whose time repeats (``repeat``) or runs backwards (``backwards``)
    against the previous point of their segment."""
    rows = step_rows(points, block_size).where(F.col("from_point_no").isNotNull())
    kind = (
        F.when(F.col("t") == F.col("from_t"), F.lit("repeat"))
        .when(F.col("t") < F.col("from_t"), F.lit("backwards"))
    )
    return (
        rows.withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .select(*POINT_KEYS, F.col("from_t").alias("prev_t"), "t", "kind")
    )


def segment_gaps(points: DataFrame) -> DataFrame:
    """Pause between each pair of consecutive segments of a workout.

    First and last point of every segment come from one partial aggregation;
    only the per-segment rows (few per workout) are windowed.
    """
    seg = points.groupBy(*SEGMENT_KEYS).agg(
        F.min_by("t", F.col("point_no")).alias("first_t"),
        F.max_by("t", F.col("point_no")).alias("last_t"),
    )
    w = Window.partitionBy("training_id").orderBy("track_no", "segment_no")
    nxt = (
        seg.withColumn("to_track_no", F.lead("track_no").over(w))
        .withColumn("to_segment_no", F.lead("segment_no").over(w))
        .withColumn("start_t", F.lead("first_t").over(w))
        .where(F.col("to_track_no").isNotNull())
    )
    return nxt.select(
        "training_id",
        F.col("track_no").alias("from_track_no"),
        F.col("segment_no").alias("from_segment_no"),
        "to_track_no",
        "to_segment_no",
        F.col("last_t").alias("end_t"),
        "start_t",
        seconds_between(F.col("last_t"), F.col("start_t")).alias("gap_s"),
    )
