"""Workouts written as GPX files and read back, and the import of a legacy database; odd rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from ridelake.plans import legacy
from ridelake.sources.tables import TRAINING

T0 = dt.datetime(2024, 5, 1, 8, 0, 0, 123456)


def header(name: str, description: str) -> tuple:
    return (name, "a@x.org", f"{name}.gpx", "cycling", description, 0.0, 0.0, 0.0, 0.0, "{}")


def test_legacy_points_are_numbered_and_imported_once(spark, scratch):
    headers = spark.createDataFrame([header("a", "x"), header("b", "y")], TRAINING)
    t1 = T0 + dt.timedelta(seconds=1)
    rows = [
        ("a", t1, "POINT(45.5 9.25)", 1.0, 2.0), ("a", T0, "POINT(1.0E-5 -9.25)", 1.0, 2.0), ("a", T0, "POINT(1.0E-5 -9.25)", None, 2.0),
        ("a", T0, "POINT(1.0E-5 -9.25)", None, 2.0), ("a", T0, "POINT(NaN 9.0)", 1.0, 2.0), ("A", T0, "POINT(45.0 9.0)", 1.0, 2.0), ("a", T0, "", 1.0, 2.0),
    ]
    dump = spark.createDataFrame(rows, "training_id string, t timestamp, place string, speed double, elevation double")
    want = [("a", 0, 0, 0, T0, 1e-5, -9.25, None, 2.0), ("a", 0, 0, 1, T0, 1e-5, -9.25, 1.0, 2.0), ("a", 0, 0, 2, t1, 45.5, 9.25, 1.0, 2.0)]
    for _ in range(2):
        assert sorted(map(tuple, legacy.import_legacy_store(headers, dump, scratch).collect()), key=lambda r: r[3]) == want
        assert spark.read.parquet(f"{scratch}/training.parquet").count() == 2
        refused = spark.read.parquet(f"{scratch}/rejected_points.parquet").collect()
        assert sorted((r.training_id, r.reason) for r in refused) == [("A", "no_header"), ("a", "bad_place"), ("a", "bad_place")]
