"""SQL surface and activity-type classification."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ridelake.plans import classify as Cl
from ridelake.plans import routes as R
from ridelake.sources.tables import read_table, training


POINTS = "training_id string, track_no int, segment_no int, point_no int, t timestamp, lat double, lon double, speed double, elevation double"


def _straight_tracks(speeds: dict[str, float]) -> list[tuple]:
    """Made-up straight tracks at fixed speeds in km/h."""
    t0 = dt.datetime(2024, 1, 1)
    return [
        (name, 0, 0, i, t0 + dt.timedelta(seconds=10 * i), 45.0 + i * kmh / 3.6 * 10 / 111132.0, 9.0, None, 100.0)
        for name, kmh in speeds.items() for i in range(30)
    ]


def test_classifier_learns_from_labelled_tracks(spark):
    taught = {"hiking": [3.5, 4, 5, 5.5], "running": [9, 10, 12, 13], "cycling": [20, 24, 28, 33]}
    speeds = {f"{kind}-{kmh}": kmh for kind, many in taught.items() for kmh in many}
    asked = {"walk": 4.5, "run": 11.0, "ride": 26.0, "still": 0.0}
    features = Cl.activity_features(spark.createDataFrame(_straight_tracks(speeds | asked), POINTS))
    labels = [(name, f" {name.split('-')[0].upper()}") for name in speeds] + [("walk", "hiking"), ("walk", "running"), ("run", "chess")]
    model = Cl.fit_activities(features, spark.createDataFrame(labels, "training_id string, activity string"))
    got = {r.training_id: r.predicted_type for r in Cl.predict_activities(features, model).collect()}
    assert {k: got.get(k) for k in asked} == {"walk": "hiking", "run": "running", "ride": "cycling", "still": None}


def test_nothing_labelled(spark):
    features = Cl.activity_features(spark.createDataFrame(_straight_tracks({"walk": 4.5}), POINTS))
    model = Cl.fit_activities(features, spark.createDataFrame([], "training_id string, activity string"))
    assert model is None and Cl.predict_activities(features, model).count() == 0


def test_classifier_on_held_out_labels(spark, sf001):
    features = Cl.activity_features(read_table(spark, sf001, "activity_points")).cache()
    labels = Cl.clean_labels(read_table(spark, sf001, "activity_labels"))
    fold = F.pmod(F.crc32(F.col("training_id").cast("binary")), F.lit(3))
    model = Cl.fit_activities(features, labels.where(fold != 0))
    judged = Cl.predict_activities(features, model).join(labels.where(fold == 0), "training_id").collect()
    assert len(judged) > 20
    assert sum(r.predicted_type == r.activity for r in judged) >= 0.85 * len(judged)


def test_classifier_on_tables(spark, sf001):
    out = Cl.workout_type_classifier(spark, sf001).collect()
    assert len(out) == training(spark, sf001).count()
    assert all(r.type in ("cycling", "running", "hiking") for r in out)


def test_preset_memberships_match_presets(spark, sf001):
    from ridelake.operators import routes as rt
    from ridelake.sources.tables import training, training_data

    m = rt.preset_memberships(training(spark, sf001), training_data(spark, sf001)).collect()
    for preset in rt.PRESETS:
        want = {r.training_id for r in getattr(R, preset)(spark, sf001).collect()}
        assert {r.training_id for r in m if r[preset]} == want
