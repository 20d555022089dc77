"""What riders can learn from all stored tracks: recurring routes, personal records, explored ground."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import efforts, recurring, tiles
from ridelake.operators.skew import with_header_only, with_owner
from ridelake.sources.tables import training, training_data


def recurring_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workouts that follow a route ridden more than once, found without rules for it."""
    headers = training(spark, data_dir)
    points = training_data(spark, data_dir).select("training_id", "track_no", "segment_no", "point_no", "lat", "lon")
    return recurring.recurring_routes(with_header_only(points, headers), headers)


def best_efforts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fastest 1, 5, 10 and 20 km of every workout, ranked among its owner's workouts."""
    headers = training(spark, data_dir)
    return efforts.best_efforts(with_header_only(training_data(spark, data_dir), headers), headers)


def explorer_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner: map tiles visited, the largest full square and the largest connected area."""
    return tiles.explored(with_owner(training_data(spark, data_dir), training(spark, data_dir)))
