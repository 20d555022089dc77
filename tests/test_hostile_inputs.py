"""Inputs that must not end a job, and copies, headers and points that come late. All mails, files and tracks are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from ridelake.operators import mail as ml

T0 = dt.datetime(2024, 5, 1, 8, 0, tzinfo=dt.timezone.utc)


def test_long_and_nested_senders(spark):
    values = {
        f'"{"a b" * 350_000}" <ann@x.org>': "ann@x.org",
        f"ann@x.org ({'(' * 50_000}{')' * 50_000})": "ann@x.org",
        "ann@x.org (a(b(c(d(e(f))))))": "ann@x.org",
        "ann@x.org" + " " * 300_000 + "(x)": "ann@x.org",
        '"<no> \\" one"@x.org (me)': '"<no> \\" one"@x.org',
        "(" * 1000: None,
    }
    raws = [(k, T0, f"Subject: x\r\nFrom: {v}\r\n\r\nhello".encode()) for k, v in enumerate(values)]
    got = ml.messages_with_sender(spark.createDataFrame(raws, "uid bigint, received_at timestamp, raw binary")).orderBy("uid")
    assert [r.sender for r in got.collect()] == list(values.values())


@pytest.mark.parametrize("end", ["\r\n", "\n"])
def test_attached_messages_are_cut_out_as_sent(spark, end):
    inner = end.join(["Subject:no blank", "X: a", "", "text", ""])
    raw = end.join([
        "From: a@x.org", 'Content-Type: multipart/mixed; boundary="b"', "", "before", "--b", "", "first", "--b",
        "Content-Type: message/rfc822", 'Content-Disposition: attachment; filename="m.eml"', "", inner, "--b--", "after",
    ]).encode()
    parts = ml.explode_parts(spark.createDataFrame([(1, T0, raw)], "uid bigint, received_at timestamp, raw binary")).collect()
    assert [bytes(p.content) for p in parts if p.filename == "m.eml"] == [inner.encode()]


def land(folder: str, name: str, k: int, table: pa.Table) -> None:
    """Add a file to a landing folder, later than the ones before."""
    os.makedirs(os.path.join(folder, name), exist_ok=True)
    made = os.path.join(folder, f"{name}-{k}.parquet")
    pq.write_table(table, made)
    os.utime(made, (1_700_000_000 + 60 * k,) * 2)
    os.rename(made, os.path.join(folder, name, f"part-{k}.parquet"))


def header(k: int) -> tuple:
    return (f"w{k}", f"o{k}@x.org", f"workout-{k}.gpx", "cycling", "ride", 0.0, 0.0, 10000.0, 0.0, "{}")
