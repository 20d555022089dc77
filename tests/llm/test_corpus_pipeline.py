"""The stages of the corpus pipeline on a small corpus; all texts, addresses and numbers are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from ridelake.llm import byte_bpe

LETTERS = {"xx": "aeiou", "yy": "uoeia"}
STEMS = "river stone garden window market silver teacher autumn bridge candle forest harbour island journey kitchen".split()
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, n: int, lang: str = "xx") -> str:
    r = random.Random(seed)
    text = " ".join(r.choice(STEMS) + r.choice(["", "s", "ly", "ing"]) for _ in range(n))
    return text.translate(str.maketrans("aeiou", LETTERS[lang]))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Sixty clean documents, and some that each stage has to find."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {k: (prose(k, 80, lang), lang) for k in range(60) for lang in ["xx" if k % 2 else "yy"]}
    item = prose(900, 40)
    edited = " ".join("other" if k % 4 == 3 else w for k, w in enumerate(item.split()[:39])) + " " + item.split()[39]
    texts |= {
        100: (None, "xx"), 101: ("", None), 102: ("1234 5678", None),
        110: (texts[3][0], "xx"), 111: (texts[4][0].replace(" ", "  ", 3) + " more", None),
        120: (f"{prose(901, 60)} {edited} {prose(902, 60)}", "xx"), 121: (f"{prose(903, 60)} {item.upper()}", "xx"),
        130: (f"{prose(904, 60)} ann.b@mail.example.com {prose(905, 20)}", "xx"),
    }
    docs = [(k, t, lang, "s", len(t or "")) for k, (t, lang) in texts.items()]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_each_stage_finds_its_documents_and_keeps_the_others(spark, corpus):
    folder, texts = corpus
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "stage")
        assert docs.schema.names == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = set(range(60)) | {130}
    assert left == [clean | {110, 111, 120, 121}, clean | {120, 121}, clean, clean]
    got = {r.doc_id: r for r in docs.collect()}
    assert got[130].text == texts[130][0].replace("ann.b@mail.example.com", "[email]") and got[130].n_chars == len(got[130].text)
    assert all(got[k].text == texts[k][0] for k in range(60))


def test_the_whole_run_gives_ids_that_decode_to_the_text(spark, corpus):
    folder, texts = corpus
    out = byte_bpe.decode(corpus_pipeline.run(spark, folder), byte_bpe.default_ranks()).collect()
    assert {r.doc_id for r in out} == set(range(60)) | {130} and all(r.exact and r.n_tokens == len(r.ids) for r in out)
    assert all(bytes(r.decoded).decode() == texts[r.doc_id][0] for r in out if r.doc_id < 60)
