"""Edited passages of benchmark items, against aligning every document with every item. All texts are made up."""

from __future__ import annotations

import random

import pyarrow as pa

from ridelake.llm import decontamination


def edited(words: list[str], r: random.Random) -> list[str]:
    """Words exchanged, left out or added at even distances or at random."""
    step, kind, out = r.choice([2, 3, 4, 5, 7]), r.choice(["exchange", "leave out", "add", "any"]), []
    for k, word in enumerate(words):
        here = r.random() < 1 / step if kind == "any" else k % step == step - 1
        own = r.choice(["exchange", "leave out", "add"]) if kind == "any" else kind
        out += [word] if not here else {"exchange": [f"x{k}"], "leave out": [], "add": [word, f"x{k}"]}[own]
    return out


def test_every_passage_that_reaches_the_limit_is_found(spark):
    r = random.Random(5)
    items = [[f"w{r.randrange(400)}" for _ in range(r.randint(11, 60))] for _ in range(30)]
    texts = []
    for _ in range(600):
        around = [[f"w{r.randrange(400)}" for _ in range(r.randrange(80))] for _ in range(2)]
        texts.append(around[0] + edited(r.choice(items), r) + around[1])
    want = set()
    hashed = [decontamination.word_block(pa.array([" ".join(t)]))[0] for t in (*items, *texts)]
    for i, item in enumerate(hashed[: len(items)]):
        for d, text in enumerate(hashed[len(items) :]):
            if decontamination.score_limit(item, text) >= len(item) / 2 and decontamination.align(item, text)[0] >= len(item) / 2:
                want.add((d, i))
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id bigint, text string")
    bench = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id bigint, text string")
    got = decontamination.find_contamination(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and 300 < len(want) < 600


def test_every_fourth_word_exchanged(spark):
    item = [f"w{k}" for k in range(40)]
    text = " ".join("other" if k % 4 == 3 else w for k, w in enumerate(item[:39])) + " w39"
    docs = spark.createDataFrame([(1, text), (2, " ".join(reversed(item)))], "doc_id bigint, text string")
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id bigint, text string")
    assert [(r.doc_id, r.score) for r in decontamination.find_contamination(docs, bench).collect()] == [(1, 0.55)]
