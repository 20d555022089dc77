"""Token counts of texts, without encoding the texts.

A text is cut wherever no token of the vocabulary holds the two characters next to the cut, so no
token can span it. Every distinct piece of the corpus is encoded once, and a document's count is
the sum over its pieces. Pieces that occur most often are looked up from a small table that every
task holds; all others meet their counts in a join.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.common import read, slices, written

VOCABULARY = "piece_bpe_32k.model"
#: The sign that stands for a blank in the vocabulary.
BLANK = "▁"
#: Most pieces, and most characters of one, in the table that every task holds: 25 MB at most.
COMMON_PIECES = 200_000
COMMON_LENGTH = 30
#: Distinct pieces that a task counts before it hands them on.
COUNTED_TOGETHER = 300_000


class Pieces:
    """Cuts texts where no token can span the cut, and counts the tokens of pieces."""

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [k for k in range(self.library.vocab_size()) if not (self.library.is_control(k) or self.library.is_unknown(k) or self.library.is_byte(k))]
        together = {t[k : k + 2] for t in map(self.library.id_to_piece, ids) for k in range(len(t) - 1)}
        if any("\n" in pair for pair in together) or len(self.library.encode("\n  \n")) < 4:
            raise ValueError(f"{path} joins or drops blanks and line breaks; tokens can't be summed by piece")
        known = sorted(set("".join(together)))
        #: The row and column of each character in ``joined``; 0 for those that no longer token holds.
        self.place = np.zeros(0x110000, np.uint16)
        self.place[[ord(c) for c in known]] = np.arange(1, len(known) + 1)
        self.joined = np.zeros((len(known) + 1,) * 2, bool)
        for a, b in together:
            self.joined[self.place[ord(a)], self.place[ord(b)]] = True

    def cut(self, text: str) -> list[str]:
        """The pieces of a text; the library puts a blank before every text that isn't empty."""
        if not text:
            return []
        text = BLANK + text.replace(" ", BLANK)
        place = self.place[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        edges = (np.flatnonzero(~self.joined[place[:-1], place[1:]]) + 1).tolist()
        return [text[a:b] for a, b in zip([0, *edges], [*edges, len(text)], strict=True)]

    def n_tokens(self, parts: list[str]) -> list[int]:
        """The number of tokens of each piece.

        A line break before the piece keeps it as it is; it and the blank that the library adds are two tokens.
        """
        return [len(ids) - 2 for ids in self.library.encode(["\n" + p for p in parts], num_threads=1)]


_pieces: dict[str, Pieces] = {}


def pieces(path: str) -> Pieces:
    """This process's pieces for a vocabulary file."""
    if path not in _pieces:
        _pieces[path] = Pieces(path)
    return _pieces[path]


def corpus_pieces(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``piece`` and ``often``, how often the texts have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, total = pieces(path), Counter()
        for batch in batches:
            for texts in slices(batch.column(0)):
                for one in texts.to_pylist():
                    total.update(own.cut(one or ""))
                if len(total) > COUNTED_TOGETHER:
                    yield _counted(total)
                    total.clear()
        yield _counted(total)

    return docs.select(text).mapInArrow(count, "piece string, n bigint").groupBy("piece").agg(F.sum("n").alias("often"))


def _counted(total: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], names=["piece", "n"])


def piece_frequencies(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``doc_id``, ``piece`` and ``n``, how often the document has it.

    Each document also has a row without a piece, whose ``n_bytes`` is the length of its text; it is 0 elsewhere.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = pieces(path).cut
        for batch in batches:
            done = 0
            for texts in slices(batch.column("text")):
                owner, found, often, sizes = [], [], [], []
                for k, one in enumerate(texts.to_pylist()):
                    own = Counter(cut(one or ""))
                    owner += [done + k] * (len(own) + 1)
                    found += [None, *own]
                    often += [0, *own.values()]
                    sizes += [len((one or "").encode()), *[0] * len(own)]
                done += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(owner)), pa.array(found, pa.string()), pa.array(often, pa.int64()), pa.array(sizes, pa.int64())],
                    names=["doc_id", "piece", "n", "n_bytes"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col(text).alias("text")).mapInArrow(count, f"doc_id {kind}, piece string, n bigint, n_bytes bigint")


def _length(path: str, piece: str) -> Column:
    @F.arrow_udf("bigint")
    def length(parts: pa.Array) -> pa.Array:
        return pa.array([n for part in slices(parts) for n in pieces(path).n_tokens(part.to_pylist())], pa.int64())

    return length(F.col(piece))


def count_tokens(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (of UTF-8) and ``n_tokens`` of every document, by the vocabulary file ``path``.

    Texts of any length count whole; a null or empty text has no tokens. Rows that share a
    ``doc_id``, or have none, count as one document: their numbers are summed. An empty table
    gives no rows. Other columns of ``docs`` play no part.
    """
    lengths = written(corpus_pieces(docs, path, text).withColumn("tokens", _length(path, "piece")), "piece-lengths")
    common = lengths.where(F.length("piece") <= COMMON_LENGTH).orderBy(F.desc("often"), "piece").limit(COMMON_PIECES)
    met = piece_frequencies(docs, path, text).join(F.broadcast(common.select("piece", "tokens")), "piece", "left")
    # What is already counted gets a key of its document, which no piece equals, so that it spreads over the tasks.
    rest = F.when(F.col("tokens").isNull() & F.col("piece").isNotNull(), F.col("piece"))
    own = F.concat(F.lit("="), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    summed = met.groupBy("doc_id", F.coalesce(rest, own).alias("piece")).agg(
        F.sum(F.col("n") * F.coalesce("tokens", F.lit(1))).alias("n"), F.sum("n_bytes").alias("n_bytes")
    )
    return summed.join(lengths.select("piece", "tokens"), "piece", "left").groupBy("doc_id").agg(
        F.sum("n_bytes").alias("n_bytes"), F.sum(F.col("n") * F.coalesce("tokens", F.lit(1))).alias("n_tokens")
    )


def token_counts(spark: SparkSession, data_dir: str, most: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``most`` tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return count_tokens(read(spark, data_dir, "documents"), path).withColumn("over_limit", F.col("n_tokens") > most)
