"""Token counts against the public library on whole texts."""

from __future__ import annotations

import os
import random

import pytest

from ridelake.llm import token_counts

ODD = [None, "", " ", "\n\n", "  two  blanks ", "é 中文 🎉 ﬁ", "▁▁ sign", "<s> </s> <unk> <0x0A>", "a" * 50_000, "of the river " * 9_000, "of the river", "of the river"]
SCHEMA = "doc_id bigint, text string, piece string, n string, tokens int"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)


def test_counts_equal_the_library(spark, path):
    library = token_counts.pieces(path).library
    docs = spark.createDataFrame([(k, t, "taken", "taken", 1) for k, t in enumerate(ODD)], SCHEMA)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect()}
    assert got == {k: (len((t or "").encode()), len(library.encode(t or ""))) for k, t in enumerate(ODD)}
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_pieces_outside_the_common_table_count_too(spark, path, monkeypatch):
    monkeypatch.setattr(token_counts, "COMMON_PIECES", 1)
    docs = spark.createDataFrame([(1, "some river some stone"), (2, "river"), (None, "one"), (None, "two")], "doc_id bigint, text string")
    library = token_counts.pieces(path).library
    want = {1: len(library.encode("some river some stone")), 2: len(library.encode("river")), None: len(library.encode("one")) + len(library.encode("two"))}
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()} == want


def test_no_token_spans_a_cut(path):
    own, r = token_counts.pieces(path), random.Random(2)
    signs = " ▁\n\t<>s/ab the é中🎉\0\r　ﬁ①.,erhnoin"
    for _ in range(20_000):
        text = "".join(r.choice(signs) for _ in range(r.randrange(18)))
        assert sum(own.n_tokens(own.cut(text))) == len(own.library.encode(text)), text
