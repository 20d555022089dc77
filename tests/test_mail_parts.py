"""The inventory of MIME parts against a plain walk of every message in one process."""

from __future__ import annotations

import datetime as dt
import email
from email import policy

import pyarrow as pa

from ridelake.operators.mail import _mime_walker
from ridelake.plans import mail
from ridelake.sources.tables import read_table


def test_every_part_of_every_message(spark, sf001):
    wanted = set()
    for row in read_table(spark, sf001, "mail_messages").collect():
        for k, part in enumerate(email.message_from_bytes(bytes(row.raw), policy=policy.default).walk()):
            size = None if part.is_multipart() else len(part.get_payload(decode=True))
            wanted.add((row.uid, k, part.get_content_maintype(), part.get_content_disposition(), part.get_filename(), size))
    got = mail.attachment_explode(spark, sf001).collect()
    assert len(got) == len(wanted)
    assert {(r.uid, r.part_no, r.maintype, r.disposition, r.filename, r.n_bytes) for r in got} == wanted


def test_parts_are_handed_on_in_small_batches():
    # Messages made up for the test; the second has no sender.
    raws = [b"Content-Disposition: attachment; filename=a.gpx\r\n\r\n" + b"x" * 1000] * 50
    columns = {"uid": list(range(50)), "received_at": [dt.datetime(2024, 5, 1, tzinfo=dt.UTC)] * 50, "raw": raws, "sent_by": ["A <a@x.org>", "nobody"] * 25}
    batches = list(_mime_walker("sent_by", most_bytes=5000)([pa.RecordBatch.from_pydict(columns)]))
    assert max(batch.num_rows for batch in batches) == 5
    rows = [row for batch in batches for row in batch.to_pylist()]
    assert [(row["uid"], row["owner"], row["content"]) for row in rows] == [(uid, "a@x.org", b"x" * 1000) for uid in range(0, 50, 2)]


def test_senders_are_read_once_for_each_message(spark, sf001, capsys):
    _, rejected = mail.stage_attachments(read_table(spark, sf001, "mail_messages"))
    for found in (rejected, mail.mail_rejects(spark, sf001)):
        found.explain()
        assert capsys.readouterr().out.count("ArrowEvalPython") == 1
