"""The text operators on small made-up rows, odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ridelake.llm import byte_bpe, decontamination, language, personal_data, quality_model, quality_rules, secrets, token_files
from ridelake.llm.perfect_hash import PerfectHash
from ridelake.llm.url_filter import filter_captures

WORDS = "river stone garden window market silver teacher autumn bridge candle forest harbour island journey kitchen".split()
SCHEMA = "doc_id bigint, text string, lang string, source string, ids string, score string, rule string, _counts int"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "s", "ly", "ing"]) for _ in range(n))


#: Null, empty, blank, long and repeated texts, and columns whose names the operators use themselves.
ODD = [None, "", " ", "\n\n", "a", "é 中 🎉", prose(1, 9000), prose(2, 40), prose(2, 40), "  two  blanks ", "x" * 300]


def rows(texts):
    return [(k, t, "en" if k % 2 else None, None, "taken", "taken", None, 1) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(rows(ODD), SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.default_ranks()


def test_bpe_ids_equal_the_public_library_and_decode_exactly(spark, odd_docs, no_docs, ranks):
    import tiktoken

    own = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    out = byte_bpe.decode(byte_bpe.encode(odd_docs, ranks), ranks).orderBy("doc_id").collect()
    assert [list(r.ids) for r in out] == [own.encode_ordinary(t or "") for t in ODD]
    assert [bytes(r.decoded) for r in out] == [(t or "").encode() for t in ODD]
    checked = byte_bpe.encode_exactly(odd_docs, ranks, ["doc_id", "score"]).orderBy("doc_id").collect()
    assert [r.ids for r in checked] == [r.ids for r in out] and all(r.exact for r in checked)
    digests = byte_bpe.round_trip(odd_docs, ranks).orderBy("doc_id").collect()
    assert [r.decoded_sha256 for r in digests] == [hashlib.sha256((t or "").encode()).hexdigest() for t in ODD]
    assert byte_bpe.round_trip(no_docs, ranks).count() == 0


def test_token_files_read_back_by_key(spark, odd_docs, no_docs, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    whole = Tokenizer.from_file(path)
    token_files.write_tokens(odd_docs, path, f"{scratch}/some")
    store = token_files.TokenStore(spark, f"{scratch}/some")
    want = [whole.encode(t or "", add_special_tokens=False).ids + [1] for t in ODD]
    assert [store.get(k).tolist() for k in range(len(ODD))] == want
    assert store.get(10**9) is None and store.get(-5) is None
    got = store.documents(spark).orderBy("doc_id").collect()
    assert [r.start for r in got] == np.concatenate([[0], np.cumsum([len(x) for x in want])[:-1]]).tolist()
    assert [r.ids_crc32 for r in got] == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in want]
    token_files.write_tokens(no_docs, path, f"{scratch}/none")
    assert token_files.TokenStore(spark, f"{scratch}/none").documents(spark).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(3).integers(0, 2**63, 20_000, dtype=np.uint64))
    assert sorted(PerfectHash.build(keys).number(keys)) == list(range(len(keys)))


def test_counts_equal_a_plain_reading(spark, odd_docs, no_docs):
    texts = {k: t or "" for k, t in enumerate(ODD)}
    for r in quality_rules.apply_rules(odd_docs.drop("rule"), []).collect():
        words = texts[r.doc_id].encode().split()
        lines = [x for x in texts[r.doc_id].split("\n") if x.encode().split()]
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(covered), len(lines) - len(set(lines)))
        assert r.word_chars == sum(len(w.decode()) for w in words)
    assert quality_rules.apply_rules(no_docs, []).count() == 0


def test_quality_operators_tell_held_out_rows(spark, no_docs):
    """Junk here is text of which every other word is a symbol."""
    texts = [prose(k, 30 + k % 50) if k % 3 else prose(k, 30).replace(" ", " ### ") for k in range(400)]
    docs = spark.createDataFrame(rows(texts), SCHEMA).select("doc_id", "text")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(300)] + [(None, 1), (5, None)], "doc_id bigint, quality int")
    model, rules = quality_model.fit(docs, labels), quality_rules.fit(docs, labels)
    later = docs.where("doc_id >= 300")
    assert all((r.score > 0.5) == (r.doc_id % 3 > 0) for r in quality_model.score(later, model).collect())
    assert all((r.rule == 0) == (r.doc_id % 3 > 0) for r in quality_rules.apply_rules(later, rules).collect())
    assert quality_model.score(docs, quality_model.fit(no_docs, labels.limit(0))).where("score between 0 and 1").count() == 400
    assert quality_rules.fit(no_docs, labels) == []


def test_languages_of_held_out_texts(spark, odd_docs, no_docs):
    def other(seed, n):
        return prose(seed, n).translate(str.maketrans("aeiou", "uoeia"))

    texts = [(k, prose(k, 60) if k % 2 else other(k, 60), "xx" if k % 2 else "yy") for k in range(80)]
    found = language.learn_dictionaries(spark.createDataFrame(texts, "doc_id bigint, text string, lang string"))
    test = spark.createDataFrame([(k, prose(k, 25) if k % 2 else other(k, 25), 0) for k in range(200, 240)], "doc_id bigint, text string, score int")
    assert all(r.lang_pred == ("xx" if r.doc_id % 2 else "yy") and not r.rejected for r in language.identify(test, found).collect())
    out = language.identify(odd_docs, found).orderBy("doc_id").collect()
    assert [r.lang_pred for r in out[:4]] == ["und"] * 4 and all(0 <= r.score <= 1 for r in out)
    assert language.learn_dictionaries(no_docs) == {}
    assert {r.lang_pred for r in language.identify(odd_docs, {}).collect()} == {"und"}


def test_contamination_finds_edited_passages(spark, odd_docs, no_docs):
    items = [(k, prose(100 + k, 40)) for k in range(5)] + [(5, None), (6, "too short"), (None, prose(9, 30))]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    words = items[2][1].split()
    edited = " ".join(w if k % 9 else "other" for k, w in enumerate(words))
    docs = [(0, prose(1, 300)), (1, prose(2, 100) + " " + items[1][1].upper() + "! " + prose(3, 100)), (2, prose(4, 50) + " " + edited), (3, None), (None, items[0][1])]
    got = decontamination.find_contamination(spark.createDataFrame(docs, "doc_id bigint, text string"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 1), (2, 2)}
    assert {r.item_id: r.end_word for r in got} == {1: 140, 2: 90}
    assert decontamination.find_contamination(no_docs, bench).count() == 0
    assert decontamination.find_contamination(odd_docs, bench.limit(0)).count() == 0


def test_contamination_finds_an_edited_passage_that_many_documents_share(spark):
    item = prose(200, 40)
    edited = " ".join("other" if k % 5 == 4 else w for k, w in enumerate(item.split()))
    texts = [item] + [f"{prose(300 + k, 50)} {edited} {prose(400 + k, 50)}" for k in range(20)] + [edited] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = decontamination.find_contamination(docs, spark.createDataFrame([(1, item)], "item_id bigint, text string")).collect()
    assert sorted(r.doc_id for r in got) == list(range(24))


def test_no_alignment_exceeds_the_score_limit():
    r = random.Random(3)
    for _ in range(500):
        item, passage = (np.array([r.randrange(9) for _ in range(r.randrange(15))], np.uint64) for _ in range(2))
        assert decontamination.align(item, passage)[0] <= decontamination.score_limit(item, passage)


def test_secrets_and_their_owners(spark, odd_docs, no_docs):
    """The credentials are made up for the test."""
    live, shared = "AKIA" + "Q7" * 10, "0123456789abcdef" * 2
    docs = [(1, f"é key {live}, again {live}", "a")] + [(k, f'token = "{shared}" token=abc', f"o{k}") for k in range(2, 6)]
    found = secrets.find_secrets(spark.createDataFrame(docs, "doc_id bigint, text string, source string"))
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in found.collect()}
    assert spans[1] == [("access", 6, 30), ("access", 38, 62)] and spans[2] == [("assign", 0, 41), ("hex", 9, 41)]
    counts = {r.doc_id: (r.n_live, r.n_examples) for r in secrets.live_secrets(found, found.doc_id, found.source).collect()}
    assert counts == {1: (2, 0)} | {k: (0, 2) for k in range(2, 6)}
    assert secrets.find_secrets(odd_docs).where("size(secrets) > 0").count() == 0
    assert secrets.find_secrets(no_docs).count() == 0


def test_personal_data_is_found_and_covered(spark, odd_docs, no_docs):
    """Addresses and numbers are made up for the test."""
    tagger = personal_data.fit_tagger(odd_docs)
    text = "é write to ann.b@mail.example.com or 10.0.0.255, card 4111 1111 1111 1111, +1 (098) 555-0174. v 4.0"
    docs = spark.createDataFrame([(1, text, 7), (2, None, 8)], "doc_id bigint, text string, personal int")
    assert [(r.text, r.personal) for r in personal_data.redact(docs, tagger).orderBy("doc_id").collect()] == [
        ("é write to [email] or [ip], card [card], [phone]. v 4.0", 7), (None, 8)
    ]
    assert personal_data.find_personal_data(odd_docs, tagger).where("size(personal) > 0").count() == 0
    assert personal_data.find_personal_data(no_docs, tagger).count() == 0
    chars, tags = personal_data.labelled_windows([prose(77, 200)], 300, seed=99)
    assert (tagger.decode(chars) == tags).mean() > 0.9


def test_url_lists_apply_at_the_time_of_the_fetch(spark):
    """Hosts and list entries are made up for the test."""
    changes = [("Bad.example", "block", "2024-01-01"), ("bad.example", "remove", "2024-06-01"), ("ok.bad.example", "allow", "2023-01-01"), ("fine.example/ads", "block", "2023-01-01"), (None, "block", "2023-01-01")]
    asked = [
        (1, "https://www.bad.example/x", "2024-03-01"), (2, "https://www.bad.example/x", "2024-06-01"), (3, "http://OK.bad.example", "2024-03-01"),
        (4, "//fine.example/ads/1?q", "2024-03-01"), (5, "http://fine.example/other", "2024-03-01"), (6, None, "2024-03-01"), (7, "http://bad.example", None), (8, "nonsense", "2023-12-31"),
    ]
    listed = spark.createDataFrame(changes, "key string, action string, at string").selectExpr("key", "action", "timestamp(at) at")
    captures = spark.createDataFrame(asked, "page_id bigint, url string, at string").selectExpr("page_id", "url", "timestamp(at) fetched_at")
    got = {r.page_id: r.blocked for r in filter_captures(captures, listed).collect()}
    assert got == {1: True, 2: False, 3: False, 4: True, 5: False, 6: False, 7: False, 8: False}
    assert filter_captures(captures.limit(0), listed).count() == 0
    assert filter_captures(captures, listed.limit(0)).where("blocked").count() == 0


def test_url_lists_tell_folders_by_letter_case(spark):
    """Hosts and list entries are made up for the test."""
    listed = spark.sql("select 'Fine.example/Ads' key, 'block' action, timestamp('2023-01-01') at")
    captures = spark.sql("select page_id, url, timestamp('2024-01-01') fetched_at from values (1, 'http://FINE.example/Ads/1'), (2, 'http://fine.example/ads/1') t(page_id, url)")
    assert {r.page_id: r.blocked for r in filter_captures(captures, listed).collect()} == {1: True, 2: False}
