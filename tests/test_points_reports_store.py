"""Point lookups, heatmaps, reports and store maintenance against plain SQL,
plus checks of the queries whose result is approximate or written to disk."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from ridelake.plans import reports as Rp
from ridelake.plans import store as S
from tests.oracle import assert_same_rows, duck_rows


def test_calorie_example(spark):
    # Worked example of the app's formula: 3,600,999 ms, MET 8, 70 kg, 120.9 m.
    df = spark.createDataFrame([(3600999, 8.0, 70.0, 120.9), (1000, None, 70.0, 1.0)],
                               "duration_ms long, met double, weight_kg double, ascent_m double")
    out = df.select(Rp.calories_formula(F.col("duration_ms"), F.col("met"), F.col("weight_kg"), F.col("ascent_m")).alias("c"))
    assert [r.c for r in out.collect()] == [708, None]


def test_approx_pace_percentiles_ranks(spark, sf001):
    got = {r.owner: r for r in Rp.approx_pace_percentiles(spark, sf001).collect()}
    _, rows = duck_rows(sf001, f"""
      WITH ti AS ({Rp._SUMMARIES_SQL})
      SELECT h.owner, list(CAST(ti.pace_kmh AS DOUBLE) ORDER BY ti.pace_kmh) FROM ti JOIN training h ON h.id = ti.training_id
      WHERE ti.pace_kmh IS NOT NULL GROUP BY h.owner""")
    assert set(got) == {o for o, _ in rows}
    for owner, paces in rows:
        n = len(paces)
        r = got[owner]
        assert r.n_workouts == n
        for p, v in ((0.5, r.p50_kmh), (0.9, r.p90_kmh)):
            target = math.ceil(p * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(paces) if x == v]
            assert ranks and any(abs(k - target) <= tol for k in ranks)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_owner_weekly_load_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert assert_same_rows(Rp.owner_weekly_load(spark, data_dir), data_dir, Rp.OWNER_WEEKLY_LOAD_SQL) > 0


def test_iso_week_edges(spark):
    import datetime as dt

    days = [dt.date(2024, 12, 30), dt.date(2021, 1, 3), dt.date(2026, 12, 31), dt.date(2027, 1, 1), dt.date(2020, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.w for r in df.select(Rp.iso_week(F.col("d")).alias("w")).collect()]
    want = [f"{d.isocalendar()[0]:04d}-W{d.isocalendar()[1]:02d}" for d in days]
    assert got == want


def test_point_store_cleanup_report(spark, odd, scratch):
    import os

    out = os.path.join(scratch, "cleanup")
    written = S.point_store_cleanup(spark, odd, out_dir=out)
    report = spark.read.json(os.path.join(out, "cleanup_report")).first()
    _, rows = duck_rows(odd, """
      SELECT (SELECT count(*) FROM training_data),
             (SELECT count(*) FROM training_data WHERE training_id NOT IN (SELECT id FROM training)),
             (SELECT count(*) FROM (SELECT DISTINCT * FROM training_data WHERE training_id IN (SELECT id FROM training)))""")
    total, orphan, kept = rows[0]
    assert (report.input_rows, report.orphan_rows, report.output_rows) == (total, orphan, kept)
    assert report.repeated_rows == total - orphan - kept
    assert written.count() == kept
