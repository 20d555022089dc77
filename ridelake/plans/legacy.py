"""Moves workouts out of a legacy database, whose positions are texts with the latitude first.

The new store is a table folder that all other jobs read. Each table only gets workouts that it
doesn't hold yet, so an import that was stopped can be run again, and one that has ended adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ridelake.operators.sequence import number_rows
from ridelake.operators.skew import join_on_workout
from ridelake.sources.tables import TRAINING, TRAINING_DATA

_PLACE = r"^POINT\(([^ ()]+) ([^ ()]+)\)$"
_ROW = ["training_id", "t", "place", "speed", "elevation"]
REJECTED = "training_id string, t timestamp, place string, speed double, elevation double, reason string"


def judged_points(headers: DataFrame, dump: DataFrame) -> DataFrame:
    """The distinct rows of ``dump`` with ``lat``, ``lon`` and ``reason``, why the store refuses them (null if it doesn't).

    ``dump`` has ``training_id``, ``t``, ``place`` ('POINT(lat lon)'), ``speed`` and ``elevation``.
    """
    rows = dump.select(_ROW).distinct()
    for k, axis in enumerate(("lat", "lon"), 1):
        value = F.regexp_extract("place", _PLACE, k).try_cast("double")
        rows = rows.withColumn(axis, F.when(F.abs(value) < float("inf"), value))
    ids = headers.select(F.col("id").alias("training_id")).distinct().withColumn("known", F.lit(True))
    rows = join_on_workout(rows, ids, "left", salt_cols=("t", "place"))
    reason = F.when(F.col("known").isNull(), "no_header").when(F.col("lat").isNull() | F.col("lon").isNull(), "bad_place")
    return rows.withColumn("reason", reason).drop("known")


def import_legacy_store(headers: DataFrame, dump: DataFrame, folder: str) -> DataFrame:
    """Write headers, points and refused rows into ``folder``; return all points stored there.

    The dump knows no tracks or segments: a workout's points are numbered by time, then by place, elevation and speed.
    """
    spark = headers.sparkSession

    def stored(name: str, schema) -> DataFrame:
        try:
            return spark.read.schema(schema).parquet(f"{folder}/{name}.parquet")
        except AnalysisException:
            return spark.createDataFrame([], schema)

    rows = judged_points(headers, dump)
    moved = stored("training_data", TRAINING_DATA).select("training_id").distinct()
    good = join_on_workout(rows.where(F.col("reason").isNull()), moved, "left_anti", salt_cols=("t", "place"))
    points = number_rows(good, ["training_id"], ["t", "lat", "lon", "elevation", "speed"], "point_no")
    zero = F.lit(0)
    points = points.withColumns({"track_no": zero, "segment_no": zero, "point_no": F.col("point_no").cast("int")})
    points.select(*TRAINING_DATA.fieldNames()).write.mode("append").parquet(f"{folder}/training_data.parquet")
    refused = rows.where(F.col("reason").isNotNull()).select(*_ROW, "reason")
    refused.subtract(stored("rejected_points", REJECTED)).write.mode("append").parquet(f"{folder}/rejected_points.parquet")
    known = stored("training", TRAINING).select("id").distinct()
    headers.select(*TRAINING.fieldNames()).join(known, "id", "left_anti").write.mode("append").parquet(f"{folder}/training.parquet")
    return stored("training_data", TRAINING_DATA)
