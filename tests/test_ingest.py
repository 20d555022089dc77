"""GPX and mail ingest: parsing edge cases, rejects, first-copy rules,
deterministic ids and replays that add nothing."""

from __future__ import annotations

import datetime as dt
from email.message import EmailMessage

import pytest
from pyspark.sql import functions as F
from ridelake.operators import mail as ml
from ridelake.plans import mail as M
from ridelake.sources.tables import GPX_FILES, MAIL_MESSAGES


def doc(points, creator="Cadenza", desc="<metadata><desc>Ride</desc></metadata>", ns=True, version="1.1"):
    # Made-up GPX documents for the tests.
    xmlns = f' xmlns="http://www.topografix.com/GPX/1/1"' if ns else ""
    segs = []
    for seg in points:
        pts = "".join(
            f'<trkpt lat="{la}" lon="{lo}">' + (f"<ele>{e}</ele>" if e is not None else "")
            + (f"<time>{t}</time>" if t is not None else "") + (extra or "") + "</trkpt>"
            for la, lo, e, t, extra in seg
        )
        segs.append(f"<trkseg>{pts}</trkseg>")
    return (
        f'<?xml version="1.0" encoding="UTF-8"?>\n<gpx version="{version}" creator="{creator}"{xmlns}>{desc}'
        f"<trk>{''.join(segs)}</trk></gpx>"
    ).encode()


FLAT = [
    (45.5, 9.2, 10, "2024-01-01T10:00:00Z", "<extensions><speed>3.5</speed></extensions>"),
    (45.501, 9.2, 10, "2024-01-01T10:00:10Z", None),
    (45.50101, 9.2, 10, "2024-01-01T10:01:10Z", "<speed>0.1</speed>"),
    (45.50101, 9.2, 10, "2024-01-01T11:02:10+01:00", None),
]


def files_df(spark, rows):
    return spark.createDataFrame(rows, GPX_FILES)


def t(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture()
def sample_files(spark):
    return files_df(
        spark,
        [
            ("in/ann@x.org_workout-1.gpx", t("2024-01-02T00:00:00"), doc([FLAT])),
            ("in/late/ann@x.org_workout-1.gpx", t("2024-01-03T00:00:00"), doc([FLAT], desc="<desc>other</desc>")),
            ("in/bob@x.org_ride.gpx", t("2024-01-02T00:00:00"), doc([FLAT])),
            ("in/bob@x.org_workout-2_workout-3.gpx", t("2024-01-02T00:00:00"), doc([FLAT, FLAT[:1]])),
            ("in/cy@x.org_workout-4.gpx", t("2024-01-02T00:00:00"), doc([FLAT], creator="Other")),
            ("in/cy@x.org_workout-5.gpx", t("2024-01-02T00:00:00"), b"<gpx creator='Cadenza'><trk>"),
            ("in/cy@x.org_workout-6.gpx", t("2024-01-02T00:00:00"), doc([FLAT], desc="")),
            ("in/cy@x.org_workout-7.gpx", t("2024-01-02T00:00:00"), doc([[(45.5, 9.2, None, "2024-01-01T10:00:00Z", None)]])),
            ("in/cy@x.org_workout-8.gpx", t("2024-01-02T00:00:00"), doc([[(float("nan"), 9.2, 1, "2024-01-01T10:00:00Z", None)]])),
            ("in/cy@x.org_workout-9.gpx", t("2024-01-02T00:00:00"), "﻿".encode() + doc([FLAT], ns=False, version="1.0", desc="<desc></desc>")),
            ("in/cy@x.org_workout-10.GPX", t("2024-01-02T00:00:00"), doc([FLAT])),
            ("in/dee@x.org_workout-11.gpx", t("2024-01-02T00:00:00"), doc([], desc="<desc>empty</desc>")),
        ],
    )


def mime(sender, parts, uid):
    # Made-up mail for the tests.
    m = EmailMessage()
    if sender is not None:
        m["From"] = sender
    m["To"] = "tracks@inbox.test"
    m.set_content("Shared from my phone")
    for name, payload, disposition in parts:
        m.add_attachment(payload, maintype="application", subtype="gpx+xml", filename=name, disposition=disposition)
    return (uid, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=uid), m.as_bytes())


def test_sender_rules(spark):
    rows = [
        (1, "Ann Lee <ann@example.org>"), (2, "<ann@example.org>"), (3, "ann@example.org (Ann)"),
        (4, "ann@example.org"), (5, None), (6, "Ann Lee"), (7, '"Lee, Ann" <Ann@Example.org>'),
    ]
    raws = [(u, dt.datetime(2024, 1, 1), (f"From: {f}\r\n" if f else "") .encode() + b"Subject: x\r\n\r\nbody") for u, f in rows]
    df = spark.createDataFrame(raws, MAIL_MESSAGES)
    got = {r.uid: (r.sender, r.reason) for r in ml.messages_with_sender(df).collect()}
    assert got[1][0] == got[2][0] == got[3][0] == got[4][0] == "ann@example.org"
    assert got[5] == (None, "no_from")
    assert got[6] == (None, "no_sender")
    assert got[7][0] == "Ann@Example.org"


def test_mail_staging_first_copy(spark, scratch):
    g1 = doc([FLAT])
    g2 = doc([FLAT], desc="<desc>changed</desc>")
    msgs = [
        mime("Ann <ann@x.org>", [("workout-1.gpx", g1, "attachment")], 1),
        mime("ann@x.org", [("workout-1.gpx", g2, "attachment"), ("workout-2.gpx", g1, "inline")], 2),
        mime(None, [("workout-3.gpx", g1, "attachment")], 3),
    ]
    df = spark.createDataFrame(msgs, MAIL_MESSAGES)
    kept, rejected = M.stage_attachments(df)
    k = {(r.owner, r.filename): (r.uid, r.part_no, bytes(r.content)) for r in kept.collect()}
    assert set(k) == {("ann@x.org", "workout-1.gpx"), ("ann@x.org", "workout-2.gpx")}
    assert k[("ann@x.org", "workout-1.gpx")][:1] == (1,)
    assert k[("ann@x.org", "workout-1.gpx")][2] == g1
    assert [(r.uid, r.reason) for r in rejected.collect()] == [(3, "no_from")]
    parts = ml.explode_parts(df).where("uid = 2").orderBy("part_no").collect()
    assert [p.part_no for p in parts] == [0, 1, 2, 3]
    assert parts[0].maintype == "multipart" and parts[0].n_bytes is None
    assert parts[3].disposition == "inline" and parts[3].n_bytes == len(g1)


def test_eml_folder_and_message_filter(spark, scratch):
    import os

    g1 = doc([FLAT])
    msgs = [mime("Ann <ann@x.org>", [("workout-1.gpx", g1, "attachment")], 1),
            mime("bob@x.org", [("workout-2.gpx", g1, "attachment")], 2)]
    folder = os.path.join(scratch, "mail")
    os.makedirs(folder)
    for uid, _, raw in msgs:
        with open(os.path.join(folder, f"m{uid}.eml"), "wb") as fh:
            fh.write(raw)
    df = M.eml_folder(spark, folder)
    assert df.count() == 2
    kept, _ = M.stage_attachments(df, message_filter=F.col("sender") == "bob@x.org")
    assert [(r.owner, r.filename) for r in kept.collect()] == [("bob@x.org", "workout-2.gpx")]


@pytest.mark.parametrize(
    "job,sql", [(M.sender_address, M.SENDER_ADDRESS_SQL), (M.mail_rejects, M.MAIL_REJECTS_SQL)],
    ids=["sender_address", "mail_rejects"],
)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_header_queries_match_sql(spark, request, folder, job, sql):
    from tests.oracle import assert_same_rows

    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)
