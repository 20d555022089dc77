"""Activity type of a workout, learned from its speed and stop profile.

The stored headers all say ``cycling``. Owners picked the activity of some workouts in the app;
a multinomial logistic regression learns from those what the others are. Its inputs are per
workout: the average moving speed, the 90th-percentile step speed (approximate quantile sketch)
and the share of stopped time, all from one pass of step aggregation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.steps import DEFAULT_STOPPED_KMH, step_rows
from ridelake.session import new_work_dir
from ridelake.sources.tables import read_table, training, training_data

ACTIVITIES = ["cycling", "hiking", "running"]
#: Keeps the model finite where the activities are told apart without a fault.
REGULARISATION = 0.01


def activity_features(points: DataFrame, stopped_kmh: float = DEFAULT_STOPPED_KMH) -> DataFrame:
    """Per workout: average moving speed, 90th-percentile step speed, stopped share."""
    usable = F.col("dt_s") > 0
    moving = usable & (F.col("speed_kmh") > stopped_kmh)
    stopped = usable & (F.col("speed_kmh") <= stopped_kmh)
    agg = step_rows(points).groupBy("training_id").agg(
        F.sum(F.when(moving, F.col("dt_s"))).alias("mt"),
        F.sum(F.when(moving, F.col("length_m"))).alias("md"),
        F.sum(F.when(stopped, F.col("dt_s"))).alias("st"),
        F.percentile_approx(F.when(moving, F.col("speed_kmh")), 0.9, 1000).alias("p90_step_kmh"),
    )
    return agg.select(
        "training_id",
        F.when(F.col("mt") > 0, F.col("md") / F.col("mt") * 3.6).alias("avg_moving_kmh"),
        "p90_step_kmh",
        F.when(F.coalesce("mt", F.lit(0.0)) + F.coalesce("st", F.lit(0.0)) > 0,
               F.coalesce("st", F.lit(0.0)) / (F.coalesce("mt", F.lit(0.0)) + F.coalesce("st", F.lit(0.0)))).alias("stopped_share"),
    )


def clean_labels(labels: DataFrame) -> DataFrame:
    """One known activity per workout; letter case and blanks don't matter, two different picks count for nothing."""
    picked = labels.select("training_id", F.lower(F.trim("activity")).alias("activity"))
    known = picked.where(F.col("activity").isin(ACTIVITIES)).groupBy("training_id")
    return known.agg(F.min("activity").alias("activity"), F.max("activity").alias("other")).where("activity = other").drop("other")


def _inputs(features: DataFrame) -> DataFrame:
    """The workouts that moved, with the model's inputs; speeds count by their ratio."""
    return features.where("avg_moving_kmh > 0 and p90_step_kmh > 0").select(
        "training_id",
        F.log("avg_moving_kmh").alias("log_avg"),
        F.log("p90_step_kmh").alias("log_p90"),
        F.coalesce("stopped_share", F.lit(0.0)).alias("stopped"),
    )


def fit_activities(features: DataFrame, labels: DataFrame) -> PipelineModel | None:
    """Learn the activity from the features of labelled workouts; None if there are none."""
    known = _inputs(features).join(clean_labels(labels), "training_id").withColumn(
        "label", (F.array_position(F.array(*map(F.lit, ACTIVITIES)), F.col("activity")) - 1).cast("double")
    )
    if known.isEmpty():
        return None
    return Pipeline(stages=[
        VectorAssembler(inputCols=["log_avg", "log_p90", "stopped"], outputCol="features"),
        LogisticRegression(family="multinomial", regParam=REGULARISATION),
    ]).fit(known)


def predict_activities(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``training_id``, ``predicted_type`` and its ``probability``, for the workouts that moved."""
    rows = _inputs(features)
    if model is None:
        return rows.where("false").select("training_id", F.lit("").alias("predicted_type"), F.lit(0.0).alias("probability"))
    return model.transform(rows).select(
        "training_id",
        F.get(F.array(*map(F.lit, ACTIVITIES)), F.col("prediction").cast("int")).alias("predicted_type"),
        F.array_max(vector_to_array("probability")).alias("probability"),
    )


def workout_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted activity type of every stored workout next to its stored type.

    ``type`` is the prediction, or the stored type of a workout that never moved or when
    nothing is labelled. Features are written once, since fitting reads them many times.
    """
    points = training_data(spark, data_dir).unionByName(read_table(spark, data_dir, "activity_points"))
    path = new_work_dir(spark, "activity-features")
    computed = activity_features(points)
    computed.write.parquet(path)
    features = spark.read.schema(computed.schema).parquet(path)
    model = fit_activities(features, read_table(spark, data_dir, "activity_labels"))
    headers = training(spark, data_dir).select(F.col("id").alias("training_id"), F.col("type").alias("stored_type"))
    return (
        headers.join(features, "training_id", "left")
        .join(predict_activities(features, model), "training_id", "left")
        .select(
            "training_id", "stored_type", "predicted_type",
            F.coalesce("predicted_type", "stored_type").alias("type"),
            "probability", "avg_moving_kmh", "p90_step_kmh", "stopped_share",
        )
    )
