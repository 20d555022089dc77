"""Helpers that the text operators share: table reading, folds, labelled samples, batches."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.session import new_work_dir
from ridelake.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def fold(key: Column, folds: int) -> Column:
    """The fold, 0 to ``folds - 1``, of a document: its key's checksum, the same on every run."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))


def unused_name(df: DataFrame, stem: str) -> str:
    """``stem``, or a name derived from it when ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    return stem if stem.lower() not in taken else f"{stem}_{uuid.uuid4().hex[:8]}"


def once(udf: Callable[..., Column]) -> Callable[..., Column]:
    """The function, kept from being copied into a filter on its result, where it would run again."""
    return udf.asNondeterministic()


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, keep: Column | None = None) -> DataFrame:
    """At most ``rows`` labelled documents as (doc_id, text, label), chosen by a hash of the id.

    ``keep`` restricts which ids may be chosen. Only the chosen ids, whose number is bounded,
    are broadcast. A document labelled twice counts with its larger label.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    if keep is not None:
        chosen = chosen.where(keep)
    chosen = (
        chosen.groupBy("doc_id").agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later jobs don't compute it again."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give freed memory back to the system. Python workers live on from one job to the next, and keep it otherwise."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Cut an Arrow column of texts into runs of about ``most_bytes``; a longer text stands alone.

    What the runs took is given back after the last one.
    """
    if not len(texts):
        return
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // most_bytes
    cuts = np.flatnonzero(np.diff(group)) + 1
    edges = [0, *cuts.tolist(), len(texts)]
    for a, b in zip(edges, edges[1:], strict=False):
        yield texts.slice(a, b - a)
    release_memory()
