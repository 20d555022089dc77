"""Workout summaries: first and last point, elapsed duration, distance, pace and places.

First and last points come from ``min_by`` / ``max_by`` in one hash
aggregation per workout. The aggregation is partial (map-side), so even a
recording holding a large share of all points costs one small row per task
before the shuffle, and no join of the point table with itself is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.geo import BUILTIN_FENCES, fence_name
from ridelake.functions.timecols import whole_seconds_between

SUMMARY_COLUMNS = [
    "training_id",
    "start_time",
    "end_time",
    "start_location",
    "end_location",
    "duration_s",
    "distance",
    "pace_kmh",
]

# Column order of the route views.
ROUTE_VIEW_COLUMNS = [
    "duration_s",
    "distance",
    "pace_kmh",
    "start_time",
    "end_time",
    "start_location",
    "end_location",
    "training_id",
]

_POSITION = ["t", "track_no", "segment_no", "point_no"]


def endpoint_aggs() -> list[Column]:
    """Aggregates giving the first point (least t, then least position) and the
    last point (greatest t, then greatest position) of a group."""
    key = F.struct(*[F.col(c) for c in _POSITION])
    rec = F.struct(
        F.col("track_no"), F.col("segment_no"), F.col("point_no"), F.col("t"), F.col("lat"), F.col("lon")
    )
    return [F.min_by(rec, key).alias("first"), F.max_by(rec, key).alias("last")]


def workout_endpoints(points: DataFrame) -> DataFrame:
    """First and last recorded point of every workout id in the point table."""
    agg = points.groupBy("training_id").agg(*endpoint_aggs())
    cols = ["track_no", "segment_no", "point_no", "t", "lat", "lon"]
    return agg.select(
        "training_id",
        *[F.col(f"first.{c}").alias(f"first_{c}") for c in cols],
        *[F.col(f"last.{c}").alias(f"last_{c}") for c in cols],
    )


def distance_km(moving_distance: Column) -> Column:
    """Moving metres as km: taken to 12 decimals, rounded half up to 2 places."""
    exact = (moving_distance / 1000.0).try_cast("decimal(28,12)")
    return F.round(exact, 2).try_cast("decimal(19,2)")


def pace_kmh(moving_distance: Column, duration_s: Column) -> Column:
    """Moving km over elapsed hours, rounded half up to one place; null for zero duration."""
    raw = (moving_distance / 1000.0) / (duration_s.cast("double") / 3600.0)
    exact = raw.try_cast("decimal(30,12)")
    return F.when(duration_s != 0, F.round(exact, 1).try_cast("decimal(18,1)"))


def summarize(
    training: DataFrame,
    points: DataFrame,
    fences: Sequence[tuple[str, float, float, float]] = BUILTIN_FENCES,
    legacy_axes: bool = False,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """One summary row per workout that has a header and points.

    ``extra_aggs`` are evaluated in the same aggregation over the points (for
    instance waypoint flags) and kept as extra columns, so a route preset
    needs a single pass over the point table.
    """
    return from_endpoints(training, points.groupBy("training_id").agg(*endpoint_aggs(), *extra_aggs), fences, legacy_axes)


def from_endpoints(
    training: DataFrame,
    ends: DataFrame,
    fences: Sequence[tuple[str, float, float, float]] = BUILTIN_FENCES,
    legacy_axes: bool = False,
) -> DataFrame:
    """Summaries from each workout's ``first`` and ``last`` point; further columns of ``ends`` are kept."""
    headers = training.select(F.col("id").alias("training_id"), "moving_distance")
    joined = ends.join(headers, "training_id", "inner")
    duration = whole_seconds_between(F.col("first.t"), F.col("last.t"))
    extra = [c for c in ends.columns if c not in ("training_id", "first", "last")]
    return joined.select(
        "training_id",
        F.col("first.t").alias("start_time"),
        F.col("last.t").alias("end_time"),
        fence_name("first.lat", "first.lon", fences, legacy_axes).alias("start_location"),
        fence_name("last.lat", "last.lon", fences, legacy_axes).alias("end_location"),
        duration.alias("duration_s"),
        distance_km(F.col("moving_distance")).alias("distance"),
        pace_kmh(F.col("moving_distance"), duration).alias("pace_kmh"),
        *extra,
    )


def training_info(training: DataFrame, points: DataFrame, legacy_axes: bool = False) -> DataFrame:
    """Workout summaries ordered by start time, then workout id."""
    return summarize(training, points, legacy_axes=legacy_axes).select(*SUMMARY_COLUMNS).orderBy(
        "start_time", "training_id"
    )
