"""Token ids of documents in binary shards, with an index for access by document key.

A store is a folder of shards in ascending key order. ``<shard>.ids`` holds the ids of its
documents one after another, as little-endian unsigned integers of two or four bytes.
``<shard>.index.npz`` maps a key to its ids by a minimal perfect hash: the key's number leads to
a stored fingerprint and to where its ids begin and end. Each task writes files of its own
name and reports them; the list of shards, written last, names those of the tasks that counted.
"""

from __future__ import annotations

import io
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.common import read, slices
from ridelake.llm.perfect_hash import PerfectHash, fingerprints
from ridelake.session import new_work_dir

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
MOST_WORDS = 700_000
#: Byte-level vocabularies write the bytes that aren't printable in Latin-1 as characters from U+0100 on.
_UNPRINTED = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b)]
BYTE_LETTERS = {b: 0x100 + k for k, b in enumerate(_UNPRINTED)}
SHARDS_TYPE = "part int, name string, n_docs bigint, n_ids bigint, least bigint, most bigint, width bigint"


def _files(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that all tasks share, and the folder's path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


class WordEncoder:
    """Encodes texts with a tokenizer that drops blanks, meeting each word once.

    No token of such a tokenizer spans a blank, so a text's ids are those of its words in a row.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.width = np.dtype("<u2" if max(self.tokenizer.get_vocab().values(), default=0) < 1 << 16 else "<u4")
        self.words: dict[str, bytes] = {"": b""}
        self.plain = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
        self.marks = {m: self._whole([m])[0] for m in ("", ".", ",")}

    def _whole(self, words: list[str]) -> list[bytes]:
        """By all steps of the tokenizer."""
        made = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(x.ids, self.width).tobytes() for x in made]

    def learn(self, words: list[str]) -> None:
        """Remember the ids of new words.

        A word of Latin letters, or one with a full stop or comma behind it, goes straight to the
        tokenizer's merges: there the steps before them only make letters small and spell them in bytes.
        """
        rest, merge, known = [], self.tokenizer.model.tokenize, self.words
        for word in words:
            if not (found := self.plain.fullmatch(word)):
                rest.append(word)
                continue
            stem, mark = found.groups()
            if (ids := known.get(stem)) is None:
                spelled = stem.lower().encode()
                made = merge(spelled.decode("ascii") if spelled.isascii() else spelled.decode("latin-1").translate(BYTE_LETTERS))
                ids = known[stem] = np.array([x.id for x in made], self.width).tobytes()
            known[word] = ids + self.marks[mark]
        for k in range(0, len(rest), 20_000):
            part = rest[k : k + 20_000]
            known.update(zip(part, self._whole(part), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text, as they stand in a shard."""
        if len(self.words) > MOST_WORDS:
            self.words = {"": b""}
        cut = [text.split(" ") for text in texts]
        found = [list(map(self.words.get, parts)) for parts in cut]
        new = list({w for parts, ids in zip(cut, found, strict=True) if None in ids for w, x in zip(parts, ids, strict=True) if x is None})
        self.learn(new)
        return [
            b"".join(ids if None not in ids else map(self.words.__getitem__, parts))
            for parts, ids in zip(cut, found, strict=True)
        ]


_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


@dataclass(frozen=True)
class Shard:
    """One shard's keys in order, where the ids of each end, and its index."""

    keys: np.ndarray
    ends: np.ndarray
    hash: PerfectHash
    marks: np.ndarray
    order: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, ends: np.ndarray) -> Shard:
        """Of documents that share a key, the index leads to the first."""
        distinct, first = np.unique(keys, return_index=True)
        own = distinct.astype(np.uint64)
        hashed = PerfectHash.build(own)
        number = hashed.number(own)
        marks, order = np.zeros(len(own), np.uint32), np.zeros(len(own), np.int64)
        marks[number], order[number] = fingerprints(own), first
        return cls(keys, ends, hashed, marks, order)

    def save(self) -> bytes:
        out = io.BytesIO()
        np.savez(
            out, keys=self.keys, ends=self.ends, sizes=self.hash.sizes, marks=self.marks, order=self.order,
            bits=np.packbits(self.hash.bits), n_bits=len(self.hash.bits),
        )
        return out.getvalue()

    @classmethod
    def load(cls, raw: bytes) -> Shard:
        with np.load(io.BytesIO(raw)) as x:
            bits = np.unpackbits(x["bits"], count=int(x["n_bits"])).astype(bool)
            return cls(x["keys"], x["ends"], PerfectHash.load(x["sizes"], bits), x["marks"], x["order"])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Positions of the documents with these keys, -1 where there is none."""
        if not len(self.marks):
            return np.full(len(keys), -1)
        own = keys.astype(np.uint64)
        number = self.hash.number(own)
        known = (number >= 0) & (self.marks[number] == fingerprints(own))
        return np.where(known, self.order[number], -1)

    def span(self, at: int) -> tuple[int, int]:
        """Where the ids of the document at a position begin and end, counted in ids."""
        return int(self.ends[at - 1]) if at else 0, int(self.ends[at])


def write_tokens(docs: DataFrame, vocabulary: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of all documents (``doc_id``, ``text``) under ``folder``; return its shards.

    A null text has the end id only. Rows without a key are left out, since nothing could ask
    for them. Documents that share a key are all written, and the index leads to one of them.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _encoder(vocabulary)
        files, root = _files(folder)
        part, name = TaskContext.get().partitionId(), f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        end = np.array([end_id], own.width).tobytes()
        keys, sizes = [np.zeros(0, np.int64)], [0]
        out = None
        for batch in batches:
            keys.append(batch.column("doc_id").to_numpy(zero_copy_only=False))
            for texts in slices(batch.column("text"), 4 << 20):
                made = own.encode([t or "" for t in texts.to_pylist()])
                out = out or files.open_output_stream(f"{root}/{name}.ids")
                out.write(end.join([*made, b""]))
                sizes += [len(x) // own.width.itemsize + 1 for x in made]
        if out is None:
            return
        out.close()
        ids = np.concatenate(keys)
        with files.open_output_stream(f"{root}/{name}.index.npz") as index:
            index.write(Shard.build(ids, np.cumsum(sizes[1:])).save())
        row = {"part": part, "name": name, "n_docs": len(ids), "n_ids": sum(sizes), "least": int(ids[0]), "most": int(ids[-1]), "width": own.width.itemsize}
        yield pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("name", pa.string()), *((c, pa.int64()) for c in ("n_docs", "n_ids", "least", "most", "width"))]))

    files, root = _files(folder)
    files.create_dir(root, recursive=True)
    ordered = (
        docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(write, SHARDS_TYPE).write.parquet(f"{folder}/shards")
    return docs.sparkSession.read.schema(SHARDS_TYPE).parquet(f"{folder}/shards")


class TokenStore:
    """Reads a store. The list of shards, a row for each file, is held in memory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.shards = spark.read.schema(SHARDS_TYPE).parquet(f"{folder}/shards").orderBy("least", "part").collect()
        self.width = np.dtype(f"<u{self.shards[0].width if self.shards else 2}")
        self.most = np.array([s.most for s in self.shards], np.int64)
        self.loaded: dict[str, Shard] = {}

    def get(self, key: int) -> np.ndarray | None:
        """The ids of one document, or None: one index look-up and one read at an offset."""
        at = int(np.searchsorted(self.most, key))
        if at == len(self.shards):
            return None
        files, root = _files(self.folder)
        name = self.shards[at].name
        if name not in self.loaded:
            with files.open_input_stream(f"{root}/{name}.index.npz") as index:
                self.loaded[name] = Shard.load(index.read())
        found = int(self.loaded[name].find(np.array([key]))[0])
        if found < 0:
            return None
        begin, end = self.loaded[name].span(found)
        with files.open_input_file(f"{root}/{name}.ids") as ids:
            return np.frombuffer(ids.read_at((end - begin) * self.width.itemsize, begin * self.width.itemsize), self.width)

    def documents(self, spark: SparkSession) -> DataFrame:
        """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` of all documents.

        The checksum is that of the ids as little-endian unsigned 32-bit integers. Every key is
        looked up in its shard's index; copies of a key are read in order.
        """
        starts = np.concatenate([[0], np.cumsum([s.n_ids for s in self.shards])]).tolist()
        shards = [(s.name, start) for s, start in zip(self.shards, starts, strict=False)]
        folder, width = self.folder, self.width

        def read_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            files, root = _files(folder)
            for name, start in (shards[k] for batch in batches for k in batch.column("id").to_pylist()):
                with files.open_input_stream(f"{root}/{name}.index.npz") as index:
                    shard = Shard.load(index.read())
                at = shard.find(shard.keys)
                at = np.where(np.concatenate([[False], shard.keys[1:] == shard.keys[:-1]]), np.arange(len(at)), at)
                begin = np.where(at > 0, shard.ends[at - 1], 0)
                sizes, sums = shard.ends[at] - begin, []
                with files.open_input_file(f"{root}/{name}.ids") as ids:
                    for a, n in zip(begin.tolist(), sizes.tolist(), strict=True):
                        raw = np.frombuffer(ids.read_at(n * width.itemsize, a * width.itemsize), width)
                        sums.append(zlib.crc32(raw.astype("<u4").tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in (shard.keys, begin + start, sizes, sums)],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

        parts = spark.range(0, len(shards), 1, max(1, len(shards)))
        return parts.mapInArrow(read_shard, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of every document to shards, and read them back by key."""
    folder = new_work_dir(spark, "tokens")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    write_tokens(read(spark, data_dir, "documents"), vocabulary, folder)
    return TokenStore(spark, folder).documents(spark)
