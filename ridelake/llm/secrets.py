"""Secrets in texts, and whether they look live.

Candidates are found by pattern. How many repositories and owners hold the same value then
tells credentials of one owner from examples that are copied about.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.common import read, written

#: Kind, pattern, least length of its value and the group that holds the value; leftmost matches, none overlap.
BASE_KINDS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    ("access", r"AKIA[A-Z0-9]+", 20, 0),
    ("hex", r"[0-9a-f]{24,}", 24, 0),
)
#: Published formats of service tokens and key files.
MORE_KINDS = (
    ("key", r"gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", 12, 0),
)
#: A value that this many owners hold is an example.
EXAMPLE_OWNERS = 3
#: Matches placed one after the other; the blocks of a text are then shifted as a whole.
BLOCK = 100


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, number: int, kind: str, pattern: str, least: int, group: int) -> Column:
    """Array of (start, number, kind, end, value) of the matches of ``pattern``, in code points.

    What lies between matches gives their places. It is looked up only in texts with a match.
    ``value`` is a digest, so that no credential is stored where the result is.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    each = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), found.alias("match"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,match:string>>").alias("out"))

    def place(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        return F.struct(
            end.alias("at"),
            F.when(x["match"].isNull(), state["out"]).otherwise(
                F.concat(state["out"], F.array(F.struct(start.alias("start"), end.alias("end"), x["match"].alias("match"))))
            ).alias("out"),
        )

    def value(x: Column) -> Column:
        return F.regexp_extract(x["match"], pattern, group) if group else x["match"]

    def shifted(blocks: Column) -> Column:
        begins = F.aggregate(blocks, F.array(F.lit(0)), lambda s, b: F.concat(s, F.array(F.element_at(s, -1) + b["at"])))
        return _bound(begins, lambda at: F.flatten(F.transform(blocks, lambda b, k: F.transform(b["out"], lambda x: F.struct(
            (x["start"] + at[k]).alias("start"), (x["end"] + at[k]).alias("end"), x["match"].alias("match")
        )))))

    blocks = _bound(each, lambda e: F.transform(
        F.sequence(F.lit(1), F.size(e), F.lit(BLOCK)), lambda k: F.aggregate(F.slice(e, k, BLOCK), begin, place)
    ))
    placed = _bound(blocks, shifted)
    kept = F.filter(placed, lambda x: F.length(value(x)) >= least)
    out = F.transform(kept, lambda x: F.struct(
        x["start"].alias("start"), F.lit(number).alias("number"), F.lit(kind).alias("kind"), x["end"].alias("end"), F.unhex(F.sha2(value(x), 256)).alias("value")
    ))
    return F.when(text.rlike(pattern), out).otherwise(
        F.array().cast("array<struct<start:int,number:int,kind:string,end:int,value:binary>>")
    )


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``, all candidates ordered by start, then kind; a null text has none."""
    whole = F.coalesce(F.col(text), F.lit(""))
    kinds = [matches(whole, k, *kind) for k, kind in enumerate((*BASE_KINDS, *MORE_KINDS))]
    return docs.withColumn("secrets", F.array_sort(F.concat(*kinds)))


def ownership(found: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """How many distinct repositories and owners hold each ``value``."""
    values = found.select(
        F.explode("secrets.value").alias("value"), F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
        F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
    )
    by_owner = values.distinct().groupBy("value", "owner").agg(F.count("*").alias("n"))
    return by_owner.groupBy("value").agg(F.sum("n").alias("repositories"), F.count("*").alias("owners"))


def live_secrets(found: DataFrame, repository: Column, owner: Column, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """``doc_id``, ``n_live`` and ``n_examples`` of the documents that hold secrets."""
    counts = ownership(found, repository, owner)
    held = found.select("doc_id", F.explode("secrets.value").alias("value"))
    example = F.col("owners") >= example_owners
    return held.join(counts, "value").groupBy("doc_id").agg(
        F.count_if(~example).alias("n_live"), F.count_if(example).alias("n_examples")
    )


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("bigint")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document, and how many of them look live.

    A document counts as a repository of its own, and its source as the owner.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    found = written(find_secrets(docs).select("doc_id", "source", "secrets"), "secrets")
    live = live_secrets(found, F.col("doc_id"), F.col("source"))
    base = F.filter("secrets", lambda x: x["number"] < len(BASE_KINDS))
    count = {f"n_{kind}": _count(kind) for kind, *_ in BASE_KINDS}
    return found.join(live, "doc_id", "left").select(
        "doc_id", *(c.alias(k) for k, c in count.items()), F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_examples", F.lit(0)).alias("n_examples"),
    )
