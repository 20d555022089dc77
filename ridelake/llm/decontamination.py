"""Finds passages of benchmark items in training documents, also edited or paraphrased ones.

A seed is two pairs of adjacent words that stand close to one another, whatever lies between them.
Four words in this order are rare in other texts, and they outlast edits that leave no long run whole.
Passages of documents around seeds are joined with the items that hold them, and a local alignment of
words scores every such pair. Equal passages are aligned once, whatever the number of their documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.common import once, read, slices, written
from ridelake.llm.textblock import ALNUM, BASE, TextBlock, mix

#: Most words from the first pair of a seed to its second. Whatever words are exchanged, missing or added, an
#: alignment that reaches half the best score of an item of 11 words or more holds two pairs this close in both texts.
SEED_REACH = 7
#: Bits of the table that sifts runs of words; of one size whatever the number of items.
TABLE_BITS = 24
#: Share of an item's best possible alignment score from which a document counts as contaminated.
LEAST_SCORE = 0.5


def word_block(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes of the words in small letters, and the text each belongs to."""
    block = TextBlock(texts, lower=True)
    start, end, text_no = block.runs(ALNUM)
    return block.hashes(start, end), text_no, block.n


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment score, and where it ends in the passage.

    One for a word in common; less one for a word exchanged, missing or added.
    """
    steps = np.arange(1, len(passage) + 1)
    above, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        row = np.maximum(above[:-1] + np.where(passage == word, 1, -1), above[1:] - 1)
        row = np.maximum.accumulate(np.maximum(row, 0) + steps) - steps
        above = np.concatenate([[0], row])
        if len(row) and row.max() > best:
            best, end = int(row.max()), int(row.argmax()) + 1
    return best, end


def score_limit(item: np.ndarray, passage: np.ndarray) -> int:
    """A score that no alignment exceeds, found without aligning.

    An alignment covers one stretch of the passage, in which each word that the item lacks costs one.
    """
    sums = np.concatenate([[0], np.cumsum(np.where(np.isin(passage, item), 1, -1))])
    return int((sums - np.minimum.accumulate(sums)).max())


def seed_block(words: np.ndarray, text_no: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The seeds of a run of texts and the word at which each begins, for one distance of the pairs after the other."""
    pairs = mix(words[:-1] * np.uint64(BASE) + words[1:])
    for apart in range(2, SEED_REACH + 1):
        n = max(0, len(pairs) - apart)
        at = np.flatnonzero(text_no[:n] == text_no[apart + 1 : apart + 1 + n])
        yield mix(pairs[at] * np.uint64(BASE) + pairs[at + apart]), at


def _slots(seeds: np.ndarray) -> list[np.ndarray]:
    """Three places of each seed in the table; all are set for a seed of an item."""
    return [((seeds >> np.uint64(k)) & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64) for k in (64 - TABLE_BITS, 20, 0)]


def _known(seeds: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Positions of the seeds that the table may hold."""
    at = np.arange(len(seeds))
    for k in range(3):
        at = at[bits[_slots(seeds[at])[k]]]
    return at


def sieve(seeds: DataFrame) -> np.ndarray:
    """A table of bits with that of every seed set; each task sends one table of fixed size."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << TABLE_BITS, bool)
        for batch in batches:
            for places in _slots(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)):
                table[places] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(table).tobytes()], pa.binary())], names=["bits"])

    rows = seeds.select("seed").coalesce(4).mapInArrow(mark, "bits binary").collect()
    parts = [np.frombuffer(r.bits, np.uint8) for r in rows]
    return reduce(np.bitwise_or, parts, np.zeros(1 << (TABLE_BITS - 3), np.uint8))


def item_seeds(items: DataFrame) -> DataFrame:
    """``item_id``, ``words`` (hashes as bytes), ``n_words`` and ``seeds`` of each item."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for at in range(batch.num_rows):
                words, text_no, _ = word_block(batch.column("text").slice(at, 1))
                seeds = np.concatenate([x for x, _ in seed_block(words, text_no)])
                rows.append((words.tobytes(), len(words), np.unique(seeds).view(np.int64)))
            words, sizes, seeds = list(zip(*rows, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id"), pa.array(words, pa.binary()), pa.array(sizes, pa.int32()), pa.array(seeds, pa.list_(pa.int64()))],
                names=["item_id", "words", "n_words", "seeds"],
            )

    kept = items.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    return kept.mapInArrow(cut, "item_id bigint, words binary, n_words int, seeds array<bigint>")


def passages(docs: DataFrame, table: np.ndarray, reach: int) -> DataFrame:
    """Stretches of documents around seeds: ``doc_id``, ``first`` word, ``words``, ``seeds``.

    A stretch begins ``reach`` words before its first seed and ends as many after the beginning of its last;
    stretches that touch are one.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(table).astype(bool)
        for batch in batches:
            ids, rows, done = batch.column("doc_id").to_pylist(), [], 0
            for texts in slices(batch.column("text")):
                words, text_no, n = word_block(texts)
                found = [(seeds[hit], at[hit]) for seeds, at in seed_block(words, text_no) for hit in [_known(seeds, bits)]]
                seeds, at = (np.concatenate(x) for x in zip(*found, strict=True))
                order = np.argsort(at, kind="stable")
                seeds, at = seeds[order], at[order]
                begins = np.searchsorted(text_no, np.arange(n + 1))
                apart = np.flatnonzero((np.diff(at) > 2 * reach) | (np.diff(text_no[at]) > 0)) + 1
                for own, places in zip(np.split(seeds, apart), np.split(at, apart), strict=True):
                    if len(places):
                        text = int(text_no[places[0]])
                        a = max(int(places[0]) - reach, int(begins[text]))
                        b = min(int(places[-1]) + reach, int(begins[text + 1]))
                        rows.append((ids[done + text], a - int(begins[text]), words[a:b].tobytes(), np.unique(own).view(np.int64)))
                done += n
            columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "first", "words", "seeds"]
            )

    kept = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return kept.mapInArrow(cut, "doc_id bigint, first bigint, words binary, seeds array<bigint>")


def find_contamination(docs: DataFrame, items: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Pairs of a document (``doc_id``, ``text``) and an item (``item_id``, ``text``) that it holds.

    ``score`` is the share of the best possible alignment, ``end_word`` the word of the document
    at which the alignment ends. Items of under four words and null texts match nothing. A
    repeated id counts once, with its best score. No document that reaches half of the best score is
    missed, but for items of 4 to 10 words that are edited in most places.
    """
    items = written(item_seeds(items), "items")
    longest = items.agg(F.max("n_words")).first()[0] or 0
    # Every word that a passage has more than the item costs one, so an alignment has no more words than this.
    reach = longest + int((1 - least_score) * longest)
    seeds = items.select("item_id", F.explode("seeds").alias("seed"))
    found = passages(docs, sieve(seeds), reach).withColumn("passage", F.unhex(F.md5("words")))
    found = written(found, "passages")
    # Equal words have equal seeds.
    distinct = written(found.select("passage", "words", "seeds").dropDuplicates(["passage"]), "distinct-passages")
    pairs = distinct.select("passage", F.explode("seeds").alias("seed")).join(seeds, "seed").select("passage", "item_id").distinct()

    @F.arrow_udf("struct<score:double,end:bigint>")
    def score(wanted: pa.Array, given: pa.Array) -> pa.Array:
        scores, ends = [], []
        for a, b in zip(wanted.to_pylist(), given.to_pylist(), strict=True):
            item, passage = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            able = score_limit(item, passage) / max(1, len(item)) >= least_score
            best, end = align(item, passage) if able else (0, 0)
            scores.append(best / max(1, len(item)))
            ends.append(end)
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(ends, pa.int64())], names=["score", "end"])

    scored = (
        pairs.join(distinct.drop("seeds"), "passage")
        .join(items.select("item_id", F.col("words").alias("wanted")), "item_id")
        .select("passage", "item_id", once(score)("wanted", "words").alias("found"))
        .where(F.col("found.score") >= least_score)
    )
    return (
        found.select("doc_id", "first", "passage").join(scored, "passage")
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct(F.col("found.score").alias("score"), (F.col("first") + F.col("found.end")).alias("end_word"))).alias("best"))
        .select("doc_id", "item_id", "best.score", "best.end_word")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item and its score."""
    return find_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
