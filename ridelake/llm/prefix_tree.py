"""The tree of shared beginnings of conversations, and what sharing them saves.

Each distinct sequence of first turns is a node, below the node of the sequence without its last
turn. Where many conversations begin alike, a model need read that beginning only once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import written
from ridelake.llm.tree_sums import subtree_sums
from ridelake.operators.sequence import number_rows, running_sum

#: Conversation ids put into one text before hashing; a node's ids are never all in memory.
IDS_TOGETHER = 4096
_NUMBER = "decimal(38,0)"
_KEY = ["depth", "prefix"]


def _digest(role: Column, text: Column) -> Column:
    """A number of 28 digits for a turn; sums of it fit 38 digits for ten billion turns."""
    code = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    high, low = (F.conv(F.substring(code, at, 12), 16, 10).cast("bigint") % 10**14 for at in (1, 13))
    return (high.cast("decimal(14,0)") * F.lit(10**14).cast("decimal(15,0)") + low).cast("decimal(28,0)")


def prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``prefix`` (a number that tells the first ``depth`` turns), ``above`` (that of
    one turn less) and ``words`` of the last turn, for every beginning of every conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    light = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", _digest(role, text).alias("digest"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")
    )
    placed = number_rows(light, ["conv_id"], ["turn", "digest"], "place", keep=["conv_id", "digest", "words"])
    # The place counts too, so that the same turns in another order give another sum.
    own = F.md5(F.concat_ws(":", F.col("place") + 1, "digest"))
    high, low = (F.conv(F.substring(own, at, 12), 16, 10).cast("bigint") % 10**14 for at in (1, 13))
    placed = placed.withColumn("digest", (high.cast("decimal(14,0)") * F.lit(10**14).cast("decimal(15,0)") + low).cast("decimal(28,0)"))
    summed = running_sum(placed, ["conv_id"], "place", "digest", "prefix")
    return summed.select(
        "conv_id", (F.col("place") + 1).alias("depth"), F.col("prefix").cast(_NUMBER).alias("prefix"),
        (F.col("prefix") - F.col("digest")).cast(_NUMBER).alias("above"), "words",
    )


def _hashed(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each node, from the sorted blocks of its ids."""
    node, state, done = None, None, []
    for batch in blocks:
        for depth, prefix, ids in zip(*(batch.column(c).to_pylist() for c in (*_KEY, "ids")), strict=True):
            if (depth, prefix) == node:
                state.update(f",{ids}".encode())
            else:
                if state:
                    done.append((*node, state.hexdigest()))
                node, state = (depth, prefix), hashlib.sha256(ids.encode())
        yield _batch(done)
        done = []
    yield _batch([(*node, state.hexdigest())] if state else [])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    kinds = (pa.int64(), pa.decimal128(38, 0), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[*_KEY, "ends_sha256"])


def end_digests(lengths: DataFrame) -> DataFrame:
    """``ends_sha256`` of the ids of the conversations that end at each node: decimal, ascending, joined by commas."""
    block = F.floor(F.col("conv_id") / IDS_TOGETHER)
    joined = F.array_join(F.sort_array(F.collect_list("conv_id")), ",")
    blocks = lengths.groupBy(*_KEY, block.alias("block")).agg(joined.alias("ids"))
    return blocks.repartition(*_KEY).sortWithinPartitions(*_KEY, "block").mapInArrow(_hashed, f"depth bigint, prefix {_NUMBER}, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, from the empty one (depth 0).

    ``turns`` has ``conv_id`` (integer), ``turn``, ``role`` and ``text``; ``conversations`` may name
    further ``conv_id`` that have no turns. Returns, all bigint but the last:

    - ``conv_id``, the least conversation that begins so, and ``depth``, the number of turns
    - ``parent_conv_id``, the parent's ``conv_id``; null at depth 0
    - ``n_convs``, the conversations that begin so; ``n_children``; ``n_leaves``, the nodes without
      children in the subtree, itself included
    - ``saved_tokens``: over the subtree, the words of each node's last text times ``n_convs - 1``
    - ``ends_sha256``, a digest of the ids of the conversations that end here

    Turns are ordered by ``turn``, null first; equal ones by a digest of role and text. Null roles and
    texts are empty ones. Repeated rows are further turns. Rows without a ``conv_id`` are left out.
    Without conversations there are no rows. Texts may have any length and conversations any number of turns.
    """
    rows = written(prefixes(turns), "prefixes")
    members = rows.select("conv_id")
    if conversations is not None:
        members = members.unionByName(conversations.where(F.col("conv_id").isNotNull()).select("conv_id"))
    zero = F.lit(0).cast(_NUMBER)
    lengths = members.distinct().join(rows.groupBy("conv_id").agg(F.max(F.struct(*_KEY)).alias("end")), "conv_id", "left").select(
        "conv_id", F.coalesce("end.depth", F.lit(0)).cast("bigint").alias("depth"), F.coalesce("end.prefix", zero).alias("prefix")
    )
    lengths = written(lengths, "lengths")
    root = lengths.select("conv_id", F.lit(0).cast("bigint").alias("depth"), zero.alias("prefix"), F.lit(None).cast(_NUMBER).alias("above"), F.lit(0).alias("words"))
    nodes = rows.unionByName(root).groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("above").alias("above"), F.max("words").alias("words")
    )
    nodes = written(nodes.withColumn("id", F.monotonically_increasing_id()), "nodes")
    children = nodes.where(F.col("depth") > 0).groupBy((F.col("depth") - 1).alias("depth"), F.col("above").alias("prefix")).agg(F.count("*").alias("n_children"))
    upper = nodes.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("above"), F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(children, _KEY, "left").join(upper, ["depth", "above"], "left").select(
        "id", "parent", *_KEY, "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    tree = written(tree, "tree")
    sums = subtree_sums(tree, ["n_leaves", "saved_tokens"])
    found = tree.drop("n_leaves", "saved_tokens").join(sums, "id").join(end_digests(lengths), _KEY, "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
