"""Byte-level BPE encoding and decoding with a public rank file.

The merge table and the words live in DuckDB inside each Spark task. A recursive query joins
the token positions of every new word with the merge table and contracts the leftmost pair of
lowest rank, until no pair of any word can merge. Decoding joins token positions with the
vocabulary and puts the bytes together in order. Pieces a task has met before are not merged again.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.common import read, release_memory, slices, unused_name

RANKS = "byte_bpe_50k.tiktoken"
#: The split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that a Python worker remembers before it starts afresh.
MOST_PIECES = 1_000_000
#: Bytes of text encoded at a time.
BATCH_BYTES = 4 << 20

#: Pairs are (left id << 32 | right id); ``best`` is (rank << 32 | position) of the pair to merge.
#: The key keeps the last state of each word only.
ENCODE_SQL = """
with recursive step(word, ids) using key (word) as (
  select word, ids from words
  union all
  (with positions as (
     select word, (ids[pos]::bigint << 32) | ids[pos + 1] as pair, pos
     from (select word, ids, unnest(range(1, len(ids))) as pos from step)),
   best as (
     select word, min((merged::bigint << 32) | pos) as best from positions join merges using (pair) group by word)
   select word, ids[:(best & 4294967295) - 1] || [(best >> 32)::int] || ids[(best & 4294967295) + 2:]
   from step join best using (word))
)
select array_to_string(ids, ' ') as ids from step order by word
"""
DECODE_SQL = """
select text, unhex(string_agg(hex, '')) as raw
from (
  select text, hex
  from (select text, unnest(ids) as id, generate_subscripts(ids, 1) as pos from texts) join vocabulary using (id)
  order by text, pos)
group by text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


class Codec:
    """Encodes words and decodes ids by queries against one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], room: float = 1.0):
        self.ranks = ranks
        #: Share of the usual number of pieces that is remembered, and that a query gets at a time.
        self.room = room
        self.together = int(50_000 * room)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(PATTERN)
        self.pieces: dict[str, str] = {}
        self.decoded: dict[str, bytes] = {}
        #: One thread, so that rows reach an aggregate in the order of the subquery below it.
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "250MB"})
        pairs = [
            ((ranks[t[:k]] << 32) | ranks[t[k:]], r)
            for t, r in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks
        ]
        self._table("merges", {"pair": pa.array([p for p, _ in pairs], pa.int64()), "merged": pa.array([r for _, r in pairs], pa.int32())})
        self._table("vocabulary", {"id": pa.array(list(ranks.values()), pa.int32()), "hex": pa.array([t.hex() for t in ranks], pa.string())})

    def _table(self, name: str, columns: dict[str, pa.Array]) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"create or replace table {name} as select * from given")
        self.db.unregister("given")

    def merge(self, words: list[bytes]) -> list[str]:
        """The decimal ids of each word, by the recursive query."""
        offsets = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int32)
        ids = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        self._table("words", {"word": pa.array(np.arange(len(words)), pa.int32()), "ids": pa.ListArray.from_arrays(offsets, ids)})
        return self.db.execute(ENCODE_SQL).to_arrow_table().column("ids").to_pylist()

    def learn_pieces(self, pieces: list[str]) -> None:
        """Remember the ids of pieces that the pattern has split off."""
        todo = []
        for piece in pieces:
            if (rank := self.ranks.get(raw := piece.encode())) is not None:
                self.pieces[piece] = str(rank)
            else:
                todo.append((piece, raw))
        for k in range(0, len(todo), self.together):
            part = todo[k : k + self.together]
            self.pieces.update(zip([p for p, _ in part], self.merge([raw for _, raw in part]), strict=True))

    def encode(self, texts: list[str]) -> list[list[str]]:
        """The decimal ids of each text: a list with those of each piece, joined by blanks."""
        if len(self.pieces) > self.room * MOST_PIECES:
            self.pieces.clear()
            self.decoded.clear()
        cut = list(map(self.split.findall, texts))
        self.learn_pieces(list(set().union(*cut).difference(self.pieces)))
        return [list(map(self.pieces.__getitem__, parts)) for parts in cut]

    def decode(self, texts: list[list[str]]) -> list[bytes]:
        """The bytes of each list of stretches of ids, by the ordered aggregation; an unknown id adds nothing.

        Equal stretches are decoded once.
        """
        if len(self.decoded) > self.room * MOST_PIECES:
            self.decoded.clear()
        new = list(set().union(*texts).difference(self.decoded))
        for k in range(0, len(new), self.together):
            self._decode_new(new[k : k + self.together])
        return [b"".join(map(self.decoded.__getitem__, parts)) for parts in texts]

    def _decode_new(self, parts: list[str]) -> None:
        self.decoded.update(dict.fromkeys(parts, b""))
        self._table("texts", {"text": pa.array(np.arange(len(parts)), pa.int32()), "ids": _lists([_numbers(p) for p in parts])})
        found = self.db.execute(DECODE_SQL).to_arrow_table()
        for at, raw in zip(found.column("text").to_pylist(), found.column("raw").to_pylist(), strict=True):
            self.decoded[parts[at]] = raw


_codecs: dict[tuple[str, float], Codec] = {}


def codec(path: str, room: float = 1.0) -> Codec:
    """This process's codec for a rank file; the words it remembers serve later tasks too."""
    if (path, room) not in _codecs:
        _codecs[path, room] = Codec(read_ranks(path), room=room)
    return _codecs[path, room]


def encode(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the token ids of each whole text; a null text has none."""
    @F.arrow_udf("array<int>")
    def to_ids(texts: pa.Array) -> pa.Array:
        own = codec(ranks_path)
        out = [_numbers(" ".join(x)) for part in slices(texts, BATCH_BYTES) for x in own.encode([t or "" for t in part.to_pylist()])]
        return _lists(out)

    return docs.withColumn("ids", to_ids(F.col(text)))


def decode(ids: DataFrame, ranks_path: str, column: str = "ids") -> DataFrame:
    """``ids`` with ``decoded``, the bytes that the token ids stand for; null for null ids."""

    @F.arrow_udf("binary")
    def to_bytes(lists: pa.Array) -> pa.Array:
        own, out = codec(ranks_path), []
        for k in range(0, len(lists), 1_000):
            part = lists.slice(k, 1_000).to_pylist()
            # Stretches of a few ids repeat more often than whole sequences.
            cut = [[" ".join(map(str, x[a : a + 4])) for a in range(0, len(x), 4)] if x else [] for x in part]
            out += [None if x is None else raw for x, raw in zip(part, own.decode(cut), strict=True)]
        return pa.array(out, pa.binary())

    return ids.withColumn("decoded", to_bytes(F.col(column)))


def encode_exactly(docs: DataFrame, ranks_path: str, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs``, ``ids``, and ``exact``: whether decoding them gives the text back.

    Both are made in one pass, a megabyte of text at a time, and handed on before the next is
    read. The codec remembers fewer pieces than usual, since the ids take room too. A null text has no ids.
    """
    name = unused_name(docs, "_text")
    given = docs.select(*keep, F.col(text).alias(name))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers may still hold memory that earlier stages have freed.
        release_memory()
        own = codec(ranks_path, room=0.1)
        for batch in batches:
            done = 0
            for part in slices(batch.column(len(keep))):
                texts = [t or "" for t in part.to_pylist()]
                made = own.encode(texts)
                exact = [t.encode() == raw for t, raw in zip(texts, own.decode(made), strict=True)]
                rest = [batch.column(k).slice(done, len(part)) for k in range(len(keep))]
                done += len(part)
                yield pa.RecordBatch.from_arrays([*rest, _lists([_numbers(" ".join(x)) for x in made]), pa.array(exact, pa.bool_())], names=[*keep, "ids", "exact"])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema.fields[:-1]]
    return given.mapInArrow(code, ", ".join([*kinds, "ids array<int>", "exact boolean"]))


def _numbers(joined: str) -> np.ndarray:
    return np.fromstring(joined, np.int32, sep=" ")


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *values]))


def round_trip(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``docs`` with the length and digests of the encoded ids and of the bytes decoded from them.

    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by blanks) and ``decoded_sha256``. Ids
    and bytes don't leave the task. A null text counts as empty.
    """
    name = unused_name(docs, "_digests")

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def digest(texts: pa.Array) -> pa.Array:
        own, rows = codec(ranks_path), []
        for part in slices(texts, BATCH_BYTES):
            made = own.encode([t or "" for t in part.to_pylist()])
            for x, raw in zip(made, own.decode(made), strict=True):
                joined = " ".join(x)
                rows.append((joined.count(" ") + 1 if joined else 0, hashlib.sha256(joined.encode()).hexdigest(), hashlib.sha256(raw).hexdigest()))
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        kinds = (pa.int64(), pa.string(), pa.string())
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["n_tokens", "ids_sha256", "decoded_sha256"]
        )

    found = F.col(name)
    return docs.withColumn(name, digest(F.col(text))).withColumns(
        {c: found[c] for c in ("n_tokens", "ids_sha256", "decoded_sha256")}
    ).drop(name)


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    return round_trip(read(spark, data_dir, "documents").select("doc_id", "text"), default_ranks()).drop("text")
