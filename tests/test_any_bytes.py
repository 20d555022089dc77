"""Mails and files whose bytes aren't UTF-8 don't stop a job. All of them are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridelake.operators import mail


def test_sender_of_a_latin1_mail(spark):
    raw = "From: Ann <ann@example.net>\r\nSubject: x\r\n\r\nSchöne Grüße".encode("latin-1")
    df = spark.createDataFrame([(bytearray(raw),)], "raw binary")
    assert df.select(mail.from_header(F.col("raw")).alias("f")).first().f == "Ann <ann@example.net>"
