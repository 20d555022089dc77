"""Declared schemas and readers for the stored tables and the raw inputs.

Every table is read with an explicit schema so that nothing is inferred and a
scan reads only the columns a query needs (Parquet column pruning) and the
row groups its filters allow (Parquet predicate pushdown).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRAINING = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("moving_time", T.DoubleType()),
        T.StructField("stopped_time", T.DoubleType()),
        T.StructField("moving_distance", T.DoubleType()),
        T.StructField("stopped_distance", T.DoubleType()),
        T.StructField("data", T.StringType()),
    ]
)

TRAINING_DATA = T.StructType(
    [
        T.StructField("training_id", T.StringType()),
        T.StructField("track_no", T.IntegerType()),
        T.StructField("segment_no", T.IntegerType()),
        T.StructField("point_no", T.IntegerType()),
        T.StructField("t", T.TimestampType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
    ]
)

MAIL_MESSAGES = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("raw", T.BinaryType()),
    ]
)

GPX_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

CALORIE_INPUTS = T.StructType(
    [
        T.StructField("training_id", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("met", T.DoubleType()),
        T.StructField("weight_kg", T.DoubleType()),
        T.StructField("ascent_m", T.DoubleType()),
    ]
)

TRAINING_DELETES = T.StructType(
    [
        T.StructField("training_id", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("requested_by", T.StringType()),
    ]
)

PLACES = T.StructType(
    [
        T.StructField("priority", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("radius_m", T.DoubleType()),
    ]
)

ROUTES = T.StructType(
    [
        T.StructField("route", T.StringType()),
        T.StructField("max_km", T.DoubleType()),
        T.StructField("end_location", T.StringType()),
    ]
)

WAYPOINTS = T.StructType(
    [
        T.StructField("route", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("radius_m", T.DoubleType()),
        T.StructField("mode", T.StringType()),
    ]
)

ACTIVITY_LABELS = T.StructType(
    [
        T.StructField("training_id", T.StringType()),
        T.StructField("activity", T.StringType()),
    ]
)

REJECTS = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "training": TRAINING,
    "training_data": TRAINING_DATA,
    "mail_messages": MAIL_MESSAGES,
    "gpx_files": GPX_FILES,
    "calorie_inputs": CALORIE_INPUTS,
    "training_deletes": TRAINING_DELETES,
    "places": PLACES,
    "routes": ROUTES,
    "waypoints": WAYPOINTS,
    "activity_points": TRAINING_DATA,
    "activity_labels": ACTIVITY_LABELS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a table folder.

    A table is stored either as ``<name>.parquet`` (one file or a folder of
    part files) or as a plain folder ``<name>``.
    """
    candidate = os.path.join(data_dir, f"{name}.parquet")
    if "://" in data_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read stored table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored workout headers."""
    return read_table(spark, data_dir, "training")


def training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored track points."""
    return read_table(spark, data_dir, "training_data")
