"""Properties: blocked windows equal plain ones, time accounting, and plan shape."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridelake.operators import steps as st
from ridelake.operators.sequence import running_max, with_previous
from ridelake.sources.tables import training_data


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("block", [1, 7, 64])
def test_blocked_steps_equal_unblocked(spark, odd, block):
    pts = training_data(spark, odd)
    assert rows(st.point_steps(pts, block_size=block)) == rows(st.point_steps(pts))
    a = {r.training_id: r for r in st.moving_stats(pts, block_size=block).collect()}
    b = {r.training_id: r for r in st.moving_stats(pts).collect()}
    assert a.keys() == b.keys()
    for k in a:
        for c in ("moving_time", "stopped_time", "moving_distance", "stopped_distance"):
            assert a[k][c] == pytest.approx(b[k][c], rel=1e-12, abs=1e-9)


@pytest.mark.parametrize("block", [1, 5, 33])
def test_blocked_stop_episodes_equal_unblocked(spark, sf001, block):
    pts = training_data(spark, sf001)
    got = rows(st.stop_episodes(pts, block_size=block))
    want = rows(st.stop_episodes(pts))
    assert len(got) == len(want) and len(want) > 0
    for g, w in zip(got, want):
        assert g[:7] == w[:7] and g[8] == w[8] and g[7] == pytest.approx(w[7])


def test_with_previous_matches_lag_with_gaps(spark):
    # Made-up order values with gaps and repeats, across several blocks.
    data = [("a", n) for n in (0, 1, 1, 5, 9, 10, 30, 31, 64, 65, 200)] + [("b", n) for n in (3, 100, 101)]
    df = spark.createDataFrame([(k, n, n * 10) for k, n in data], "k string, n int, v int")
    got = {(r.k, r.n): (r.prev_n, r.prev_v) for r in with_previous(df, ["k"], "n", ["v"], block_size=4).collect()}
    dedup = df.dropDuplicates(["k", "n"])
    w = Window.partitionBy("k").orderBy("n")
    want = {
        (r.k, r.n): (r.pn, r.pv)
        for r in dedup.select("k", "n", F.lag("n").over(w).alias("pn"), F.lag("v").over(w).alias("pv")).collect()
    }
    assert got == want


def test_running_max_across_blocks(spark):
    vals = [(i, (i if i % 7 == 0 else None)) for i in range(60)]
    df = spark.createDataFrame([("s", i, v) for i, v in vals], "k string, n int, v int")
    got = {r.n: r.m for r in running_max(df, ["k"], "n", "v", "m", block_size=8).collect()}
    best = None
    for i, v in vals:
        if v is not None:
            best = v if best is None else max(best, v)
        assert got[i] == best


def test_moving_plus_stopped_is_positive_step_time(spark, sf001):
    pts = training_data(spark, sf001)
    steps = st.point_steps(pts).where("dt_s > 0").groupBy("training_id").agg(F.sum("dt_s").alias("s"))
    ms = {r.training_id: r.moving_time + r.stopped_time for r in st.moving_stats(pts).collect()}
    for r in steps.collect():
        assert ms[r.training_id] == pytest.approx(r.s)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
