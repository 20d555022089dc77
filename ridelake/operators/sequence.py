"""Ordered neighbours inside very large groups, without funnelling a group into one task.

A plain ``lag`` over ``Window.partitionBy(segment).orderBy(point_no)`` sends a
whole segment to one task. A recording that holds a large share of all points
would then be sorted and scanned by a single core. Here every group is cut into
blocks of ``block_size`` consecutive order values; the window runs per block,
and the first row of each block takes its predecessor from the last row of the
nearest earlier non-empty block. Block tails come from a partial aggregation
straight off the input and are tiny (one row per block), so the only shuffle
of full rows is the one that places each block in its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.session import new_work_dir

# Rows per block. Groups smaller than this behave exactly like one window
# partition; larger ones are spread over many tasks.
DEFAULT_BLOCK_SIZE = 1 << 16

_BLK = "__blk"
_PREV = "__prev"
_CARRY = "__carry"


def _block(order: str, block_size: int) -> Column:
    return F.floor(F.col(order) / F.lit(float(block_size))).cast("long")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    carry: Sequence[str],
    prefix: str = "prev_",
    block_size: int = DEFAULT_BLOCK_SIZE,
    dedupe: bool = True,
) -> DataFrame:
    """Add ``prefix + c`` for ``order`` and each column in ``carry``: the values of
    the previous row in ``order`` within the same ``keys``; null on a group's first row.

    With ``dedupe`` rows repeated on (keys, order) are kept once; this is only
    correct when such repeats are exact copies.
    """
    keys = list(keys)
    part = [*keys, _BLK]
    rec = F.struct(F.col(order).alias(order), *[F.col(c).alias(c) for c in carry])
    w = Window.partitionBy(*part).orderBy(order)

    blocked = df.withColumn(_BLK, _block(order, block_size))
    if dedupe:
        blocked = blocked.withColumn("__same", F.lag(order).over(w) == F.col(order)).where(
            ~F.coalesce(F.col("__same"), F.lit(False))
        ).drop("__same")
    with_prev = blocked.withColumn(_PREV, F.lag(rec).over(w))

    # Last row of every block, then the nearest earlier block's last row.
    tails = df.withColumn(_BLK, _block(order, block_size)).groupBy(*part).agg(
        F.max_by(rec, F.col(order)).alias("__tail")
    )
    carries = tails.select(
        *part, F.lag("__tail").over(Window.partitionBy(*keys).orderBy(_BLK)).alias(_CARRY)
    ).where(F.col(_CARRY).isNotNull())

    joined = with_prev.join(carries, part, "left").withColumn(
        _PREV, F.coalesce(F.col(_PREV), F.col(_CARRY))
    )
    out = joined.select(
        *[c for c in df.columns],
        F.col(f"{_PREV}.{order}").alias(prefix + order),
        *[F.col(f"{_PREV}.{c}").alias(prefix + c) for c in carry],
    )
    return out


def _running(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    how: str,
    block_size: int,
) -> DataFrame:
    keys = list(keys)
    part = [*keys, _BLK]
    agg = {"max": F.max, "sum": F.sum}[how]
    blocked = df.withColumn(_BLK, _block(order, block_size))
    w = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = blocked.withColumn("__in_blk", agg(value).over(w))

    per_block = df.withColumn(_BLK, _block(order, block_size)).groupBy(*part).agg(agg(value).alias("__b"))
    wb = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    carries = per_block.select(*part, agg("__b").over(wb).alias(_CARRY)).where(F.col(_CARRY).isNotNull())
    joined = within.join(carries, part, "left")
    if how == "max":
        total = F.greatest(F.col("__in_blk"), F.col(_CARRY))
    else:
        total = F.coalesce(F.col("__in_blk"), F.lit(0)) + F.coalesce(F.col(_CARRY), F.lit(0))
    return joined.select(*df.columns, total.alias(out))


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Add ``out``: the greatest non-null ``value`` over rows up to and including the
    current one in ``order`` within ``keys`` (a carry-forward when values grow with order).

    Computed per block and completed with the running maximum of earlier blocks,
    so a huge group is still spread over many tasks.
    """
    return _running(df, keys, order, value, out, "max", block_size)


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows up to and including the current
    one in ``order`` within ``keys``; blocked like ``running_max``."""
    return _running(df, keys, order, value, out, "sum", block_size)


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str, keep: Sequence[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all by default) and ``name``: each row's number from 0 among
    those of equal ``keys``, in the order of ``order``, nulls first.

    Rows are sorted across tasks by keys and order, so a group of any size is spread, and
    written in that order to the shared folder. Only the first place and the number of
    rows of each task's part of a group are needed to number them from there. Rows equal
    in ``keys`` and ``order`` are numbered in any order.
    """
    keys, kept = list(keys), list(df.columns if keep is None else keep)
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, "numbered")
    placed = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    placed.select(*dict.fromkeys([*keys, *kept]), F.monotonically_increasing_id().alias("__at")).write.parquet(path)
    placed = spark.read.parquet(path).withColumn("__part", F.shiftright("__at", 33))
    parts = placed.groupBy(*keys, "__part").agg(F.min("__at").alias("__first"), F.count("*").alias("__n"))
    earlier = F.sum("__n").over(Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("__from", F.coalesce(earlier, F.lit(0)) - F.col("__first")).alias("p")
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"p.{k}")) for k in [*keys, "__part"]]
    met = placed.alias("r").join(parts, same)
    return met.select(*[F.col(f"r.{c}") for c in kept], (F.col("r.__at") + F.col("p.__from")).alias(name))
