"""Sums over the subtrees of trees of any shape, by parallel contraction.

Each round removes all leaves (rake), which add their values to their parents, and every other
node of each unary chain (compress), which adds its own to the node above it. A
tree is gone after a number of rounds that grows with the logarithm of its size, however deep it is.
A leaf's sum is known when it goes; a node removed from a chain gets that of the node below it,
so the removed nodes are expanded again in a few joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import written


def _rank(node: str, depth: str) -> Column:
    """Order in which neighbours of a chain go: of nodes one below the other every second one comes first."""
    bit = F.col(depth).bitwiseAND(-F.col(depth))
    return F.struct(bit, F.xxhash64(node), F.col(node))


def _round(left: DataFrame, values: list[str]) -> DataFrame:
    """``left`` with ``gone`` (whether this round removes the node) and ``below`` (for one of a chain, the node below)."""
    children = left.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("id")).agg(
        F.count("*").alias("children"), F.max(F.struct("id", "depth")).alias("child")
    )
    state = written(left.join(children, "id", "left").withColumn("children", F.coalesce("children", F.lit(0))), "tree")
    unary = state.where(F.col("children") == 1).select("id", "depth", F.col("child.id").alias("child"), F.col("child.depth").alias("child_depth"))
    few = state.where(F.col("children") < 2).select(F.col("id").alias("child"), "children")
    # Of two neighbours in a chain one stays; so does the node above a leaf.
    stay = F.when((F.col("children") == 0) | (_rank("id", "depth") > _rank("child", "child_depth")), F.col("id")).otherwise(F.col("child"))
    staying = unary.join(few, "child").select(stay.alias("id")).distinct().withColumn("stays", F.lit(True))
    chained = (F.col("children") == 1) & F.col("parent").isNotNull() & F.col("stays").isNull()
    return state.join(staying, "id", "left").select(
        "id", "parent", "depth", *values, ((F.col("children") == 0) | chained).alias("gone"), F.when(chained, F.col("child.id")).alias("below")
    )


def _without(marked: DataFrame, values: list[str]) -> DataFrame:
    """The nodes that stay, with the values and the new parents that they get from those removed."""
    gone = marked.where("gone")
    gains = gone.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("id")).agg(*[F.sum(v).alias(f"{v}_gain") for v in values])
    moves = gone.where(F.col("below").isNotNull()).select(F.col("below").alias("id"), F.col("parent").alias("above"))
    return marked.where(~F.col("gone")).join(gains, "id", "left").join(moves, "id", "left").select(
        "id", F.coalesce("above", "parent").alias("parent"), "depth",
        *[(F.col(v) + F.coalesce(f"{v}_gain", F.lit(0))).alias(v) for v in values],
    )


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``id`` and the sum of each of ``values`` over the node and all below it.

    ``nodes`` has ``id`` (bigint, unique), ``parent`` (null for a root), ``depth`` (of the root
    0, one more for each step down) and the number columns ``values``, without nulls. There may be many trees.
    """
    left, rounds = nodes.select("id", "parent", "depth", *values), []
    while True:
        marked = written(_round(left, values), "contracted")
        rounds.append(marked.where("gone").select("id", *values, "below"))
        if marked.where(~F.col("gone")).isEmpty():
            break
        left = _without(marked, values)
    sums = written(reduce(DataFrame.unionByName, rounds), "removed")
    while not sums.where(F.col("below").isNotNull()).isEmpty():
        lower = sums.select(F.col("id").alias("below"), F.col("below").alias("next"), *[F.col(v).alias(f"{v}_below") for v in values])
        chained = sums.where(F.col("below").isNotNull()).join(lower, "below").select(
            "id", *[(F.col(v) + F.col(f"{v}_below")).alias(v) for v in values], F.col("next").alias("below")
        )
        sums = written(sums.where(F.col("below").isNull()).unionByName(chained), "expanded")
    return sums.drop("below")
