"""Mails and GPX documents of unusual but valid form. All of them are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridelake.operators import mail

TRACK = '<trk><trkseg><trkpt lat="1" lon="2"/></trkseg></trk>'
PREFIXED = (
    '<g:gpx xmlns:g="http://www.topografix.com/GPX/1/1" creator="Cadenza"><g:metadata><g:desc>d</g:desc></g:metadata>'
    '<g:trk><g:trkseg><g:trkpt lat="1" lon="2"/></g:trkseg></g:trk></g:gpx>'
)


def test_senders(spark):
    cases = {
        '"Ann <x>" <ann@b.example>': "ann@b.example",
        "ann@b.example (Ann (home))": "ann@b.example",
        "ann@b.example (Ann)": "ann@b.example",
        "Ann <ann@b.example>": "ann@b.example",
        '"ann lee"@b.example': '"ann lee"@b.example',
        "nobody": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "f string")
    assert {r.f: r.s for r in df.select("f", mail.sender(F.col("f")).alias("s")).collect()} == cases


@pytest.mark.parametrize("end", ["\r\n", "\n"])
def test_attached_message_keeps_its_bytes(spark, end):
    inner = end.join(["From: Bo <bo@b.example>", "Subject: a long subject " + "x" * 90, "", "From here", "Schöne Grüße", ""])
    head = ["From: ann@b.example", "Content-Type: multipart/mixed; boundary=q", ""]
    attached = ["--q", "Content-Type: message/rfc822", 'Content-Disposition: attachment; filename="m.eml"', "", inner]
    unnamed = ["--q", "Content-Type: text/plain", 'Content-Disposition: attachment; filename=""', "", "text", "--q--", ""]
    raw = end.join([*head, *attached, *unnamed]).encode("latin-1")
    df = spark.createDataFrame([(1, bytearray(raw))], "uid long, raw binary").withColumn("received_at", F.current_timestamp())
    kept = mail.candidate_attachments(df).collect()
    assert [(r.owner, r.filename) for r in kept] == [("ann@b.example", "m.eml")]
    assert bytes(kept[0].content) == inner.encode("latin-1")
    sizes = {r.part_no: r.n_bytes for r in mail.explode_parts(df).collect()}
    assert sizes[0] is None and sizes[1] == len(inner.encode("latin-1"))
