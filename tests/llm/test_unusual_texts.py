"""Texts and addresses that once ended a job or were read wrong; all are made up for the tests."""

from __future__ import annotations

import hashlib
import json
import os
import re

from tokenizers import Tokenizer

from ridelake.llm import personal_data, quality_rules, secrets, token_files, url_filter


def test_long_runs_of_digits_are_no_addresses():
    assert personal_data.base_spans("7" * 1_000_000 + ".1.1.1") == []
    zeros = "0" * 50_000 + "10.0.0.255"
    assert personal_data.base_spans(zeros) == [(1, 0, len(zeros))]
    assert personal_data.valid(1, "1.2.3." + "9" * 10_000) is False


def test_columns_of_any_name_survive_redaction(spark):
    docs = spark.createDataFrame([(1, "from 10.0.0.255", "a", "b")], "doc_id int, text string, _covered string, _spans string")
    got = personal_data.redact(docs, personal_data.fit_tagger(docs)).collect()
    assert [tuple(r) for r in got] == [(1, "from [ip]", "a", "b")]


def test_redaction_is_one_python_step(spark, capsys):
    docs = spark.createDataFrame([(1, "from 10.0.0.255 to ann@mail.example.com"), (2, None), (3, "")], "doc_id int, text string")
    got = personal_data.redact(docs, personal_data.fit_tagger(docs))
    got.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert [r.text for r in got.orderBy("doc_id").collect()] == ["from [ip] to [email]", None, ""]


def test_the_verdict_stands_before_the_rule(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    assert quality_rules.apply_rules(docs, []).columns[-3:] == ["base_failed", "kept", "rule"]


def test_hosts_in_square_brackets(spark):
    urls = ["http://[2001:db8::1]/x", "https://u@[::ffff:1.2.3.4]:80", "http://a.b.com:80/x"]
    got = spark.createDataFrame([(u,) for u in urls], "u string").select(url_filter.url_keys(url_filter.F.col("u"))).collect()
    assert [r[0] for r in got] == [["[2001:db8::1]", "[2001:db8::1]/x"], ["[::ffff:1.2.3.4]"], ["a.b.com", "b.com", "a.b.com/x"]]


def test_places_of_thousands_of_secrets(spark):
    """The credentials are made up for the test."""
    text = "".join(f"é token={'q' * (k % 9)}{k:06d} " for k in range(5_000))
    want = [(m.start(), m.end(), hashlib.sha256(m.group(1).encode()).digest()) for m in re.finditer(r"token=(\w+)", text)]
    got = secrets.find_secrets(spark.createDataFrame([(text,), (None,), ("",)], "text string")).collect()
    assert [(s.start, s.end, bytes(s.value)) for s in got[0].secrets] == want
    assert [r.secrets for r in got[1:]] == [[], []]


def test_token_stores_know_the_width_of_their_ids(spark, scratch):
    """The vocabulary has made-up entries before its own, so that ids need more than two bytes."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY), encoding="utf-8") as file:
        given = json.load(file)
    added = {x["id"] for x in given["added_tokens"]}
    own = given["model"]["vocab"]
    given["model"]["vocab"] = {t: k if k in added else k + 70_000 for t, k in own.items()} | {f"made up {k}": k + 60_000 for k in range(10_000)}
    path = f"{scratch}/wide.json"
    with open(path, "w", encoding="utf-8") as file:
        json.dump(given, file)
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id bigint, text string")
    token_files.write_tokens(docs, path, f"{scratch}/store")
    store = token_files.TokenStore(spark, f"{scratch}/store")
    want = Tokenizer.from_file(path).encode("one two", add_special_tokens=False).ids
    assert store.get(1).tolist() == [*want, token_files.END_ID] and max(want) > 1 << 16
    assert store.get(2).tolist() == [token_files.END_ID]
