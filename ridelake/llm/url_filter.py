"""Filters web captures by dated lists of hosts and addresses.

A list is a record of changes: from some time on, an entry blocks, allows or is gone. The
changes become intervals in which an entry holds, cut at the ends of fixed spans of time. A
capture is joined with the entries for its host, the domains above it and the folders of its
address, in the span of its fetch time, so each meets few rows however long a list's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Length of a span, in seconds.
SPAN_SECONDS = 90 * 86_400
#: Parts into which the captures of one key are dealt; a list's entries are copied to each.
PARTS = 8
_URL = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:\[]+)(?::[0-9]*)?([^?#]*)"


def _span(at: Column) -> Column:
    return F.floor(F.unix_seconds(at) / SPAN_SECONDS)


def url_keys(url: Column) -> Column:
    """What a list may name of an address: its host, every domain above it, and its folders.

    ``https://a.b.com/x/y?z`` gives ``a.b.com``, ``b.com``, ``a.b.com/x`` and ``a.b.com/x/y``. An
    address without a host gives nothing.
    """
    host = F.rtrim(F.lower(F.regexp_extract(url, _URL, 1)), F.lit("."))
    labels = F.when(host.startswith("["), F.array(host)).otherwise(F.split(host, r"\."))
    folders = F.filter(F.split(F.regexp_extract(url, _URL, 2), "/"), lambda x: x != "")
    n = F.greatest(F.size(labels) - 1, F.lit(1))
    domains = F.transform(F.sequence(F.lit(1), n), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    paths = F.transform(
        F.when(F.size(folders) > 0, F.sequence(F.lit(1), F.size(folders))).otherwise(F.array().cast("array<int>")),
        lambda k: F.concat(host, F.lit("/"), F.array_join(F.slice(folders, 1, k), "/")),
    )
    return F.when(host != "", F.concat(domains, paths)).otherwise(F.array().cast("array<string>"))


def validity(changes: DataFrame, until: Column) -> DataFrame:
    """Intervals (``key``, ``action``, ``since``, ``till``, ``span``) from a list's changes.

    ``changes`` has ``key``, ``action`` (``block``, ``allow`` or ``remove``) and ``at``. Each change
    holds until the next one for its key, the last one up to ``until``. Of changes at the same
    time the one first by name counts. Rows with a null key, action or time are left out.
    Letter case counts in the folders of a key, but not in its host.
    """
    known = changes.where(F.col("key").isNotNull() & F.col("action").isNotNull() & F.col("at").isNotNull())
    key = F.concat(F.lower(F.substring_index("key", "/", 1)), F.regexp_extract("key", "(?s)/.*", 0))
    known = known.groupBy(key.alias("key"), "at").agg(F.min("action").alias("action"))
    following = F.lead("at").over(Window.partitionBy("key").orderBy("at"))
    rows = known.select("key", "action", F.col("at").alias("since"), F.coalesce(following, until).alias("till"))
    rows = rows.where(F.col("action").isin("block", "allow") & (F.col("since") < F.col("till")))
    return rows.withColumn("span", F.explode(F.sequence(_span(F.col("since")), _span(F.col("till")))))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Judge each capture (``page_id``, ``url``, ``fetched_at``) by the entries in force when it was fetched.

    Returns the captures with ``entry`` and ``action``, those of the longest entry that applies, and
    ``blocked``. Without an entry, an address or a time they are null and the capture isn't
    blocked. Captures equal in all three columns count once.
    """
    last = captures.agg(F.max("fetched_at")).first()[0]
    until = F.lit(last).cast("timestamp") + F.expr("interval 1 second")
    entries = validity(changes, until).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    asked = captures.select("page_id", "url", "fetched_at").withColumns({
        "key": F.explode_outer(url_keys(F.col("url"))), "span": _span(F.col("fetched_at")),
        "part": F.pmod(F.hash("page_id"), F.lit(PARTS)),
    })
    in_force = (F.col("fetched_at") >= F.col("since")) & (F.col("fetched_at") < F.col("till"))
    met = asked.alias("a").join(
        entries.alias("e"),
        (F.col("a.key") == F.col("e.key")) & (F.col("a.span") == F.col("e.span")) & (F.col("a.part") == F.col("e.part")) & in_force,
        "left",
    )
    best = F.max(F.when(F.col("e.key").isNotNull(), F.struct(F.length("e.key").alias("size"), F.col("e.key").alias("entry"), F.col("action"))))
    return met.groupBy("page_id", "url", "fetched_at").agg(best.alias("best")).select(
        "page_id", "url", "fetched_at", "best.entry", "best.action",
        F.coalesce(F.col("best.action") == "block", F.lit(False)).alias("blocked"),
    )
