"""Joins of the point table with per-workout tables, salted against hot workouts.

A join on ``training_id`` sends every point of a workout to one task. One
long recording can hold a large share of all points, so the point side gets a
salt derived from the point's position (``track_no``, ``segment_no``,
``point_no``) and the per-workout side is replicated once per salt value.
Each point still meets its workout's row exactly once, so inner, left, semi
and anti joins keep their meaning, and a hot workout is spread over
``salts`` tasks. The replicated side is one row per workout and salt, tiny
next to the points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 32

_SALT = "__salt"


def join_on_workout(
    points: DataFrame,
    per_workout: DataFrame,
    how: str = "inner",
    salts: int = DEFAULT_SALTS,
    salt_cols: Sequence[str] = ("track_no", "segment_no", "point_no"),
    keys: Sequence[str] = ("training_id",),
) -> DataFrame:
    """``points.join(per_workout, keys, how)`` with a salted key (``keys`` start
    with ``training_id``; further key columns narrow the match)."""
    keys = list(keys)
    if salts <= 1:
        return points.join(per_workout, keys, how)
    p = points.withColumn(_SALT, F.pmod(F.xxhash64(*salt_cols), F.lit(salts)).cast("int"))
    w = per_workout.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return p.join(w, [*keys, _SALT], how).drop(_SALT)


def with_owner(points: DataFrame, headers: DataFrame, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Points whose workout has a header, with the header's ``owner``."""
    owners = headers.select(F.col("id").alias("training_id"), "owner")
    return join_on_workout(points, owners, "inner", salts)


def with_header_only(points: DataFrame, headers: DataFrame, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Points whose workout has a header (a salted semi-join)."""
    ids = headers.select(F.col("id").alias("training_id")).distinct()
    return join_on_workout(points, ids, "left_semi", salts)


def without_header(points: DataFrame, headers: DataFrame, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Points whose workout has no header (a salted anti-join)."""
    ids = headers.select(F.col("id").alias("training_id")).distinct()
    return join_on_workout(points, ids, "left_anti", salts)


#: Rows of one key from which it counts as crowded, and the most keys that are split.
CROWDED_ROWS = 10_000
MOST_CROWDED = 10_000
#: Most parts of one key.
MOST_PARTS = 500


def join_crowded(many: DataFrame, other: DataFrame, keys: Sequence[str], crowded_rows: int = CROWDED_ROWS) -> DataFrame:
    """``many.join(other, keys)`` with the crowded keys of ``many`` spread over tasks.

    The rows of a crowded key are dealt to parts, and the rows of ``other`` are copied to each. The
    list of crowded keys is bounded, so every task can hold it; keys beyond it each have
    less than a ten-thousandth of all rows.
    """
    keys = list(keys)
    crowded = many.groupBy(*keys).agg(F.count("*").alias("__n")).where(F.col("__n") > crowded_rows)
    crowded = crowded.orderBy(F.desc("__n"), *keys).limit(MOST_CROWDED)
    crowded = F.broadcast(crowded.select(*keys, F.least(F.ceil(F.col("__n") / crowded_rows), F.lit(MOST_PARTS)).alias("__parts")))
    parts = F.coalesce("__parts", F.lit(1))
    rest = [c for c in many.columns if c not in keys]
    dealt = many.join(crowded, keys, "left").withColumn(_SALT, F.pmod(F.xxhash64(*rest), parts)).drop("__parts")
    copied = other.join(crowded, keys, "left").withColumn(_SALT, F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1))).drop("__parts")
    return dealt.join(copied, [*keys, _SALT]).drop(_SALT)
