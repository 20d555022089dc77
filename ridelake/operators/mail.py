"""Exported mail: MIME parts, sender addresses and owner-tagged attachments.

Spark has no MIME reader, so the walk over each message's MIME tree runs in
Python tasks with the standard ``email`` package, one Arrow batch of messages
at a time (``mapInArrow``); senders are read in Python too, since patterns overflow the stack on long headers.
Filtering, first-copy selection and the join with stored workouts are
DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("part_no", T.IntegerType()),
        T.StructField("maintype", T.StringType()),
        T.StructField("disposition", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


#: Bytes of parts that a task gathers before it hands them on.
PARTS_TOGETHER = 1 << 22


def _mime_walker(from_value: str | None = None, most_bytes: int = PARTS_TOGETHER):
    """Build the per-partition MIME walk. With ``from_value``, the column of From values, every part
    gets its sender as ``owner``, and messages without one are passed over.

    Messages are read one at a time, and their parts handed on once they hold ``most_bytes``.

    The function is created here (not at module level) so that it travels to
    the Python workers by value and needs no import of this package there.
    """

    import re

    def filename_of(part):
        from email.header import decode_header, make_header
        from email.utils import collapse_rfc2231_value

        name = part.get_filename()
        if name is None:
            name = part.get_param("name")
            if isinstance(name, tuple):
                name = collapse_rfc2231_value(name)
        if name is None:
            return None
        try:
            return str(make_header(decode_header(name)))
        except Exception:
            return name

    def cut(part, body):
        """The raw bytes of each part inside a multipart body, between the lines that part them."""
        line = re.compile(rb"(?m)^--" + re.escape((part.get_boundary() or "").encode("latin-1", "replace")) + rb"(--)?[ \t]*\r?$")
        found = []
        for at in line.finditer(body):
            if found and found[-1][1] is None:
                found[-1][1] = at.start() - (2 if body[: at.start()].endswith(b"\r\n") else 1)
            if at[1]:
                break
            found.append([at.end() + 1, None])
        return [body[a : len(body) if b is None else max(a, b)] for a, b in found]

    def with_bodies(part, raw):
        """Every part, in the order of ``walk``, with the bytes after its headers as they were sent, if they can be told."""
        body = None
        if raw is not None:
            blank = re.search(rb"(?m)^\r?\n", raw)
            body = raw[blank.end() :] if blank else b""
        yield part, body
        inner = part.get_payload() if part.is_multipart() else []
        raws = [body] if body is None or part.get_content_maintype() != "multipart" else cut(part, body)
        for k, one in enumerate(inner):
            yield from with_bodies(one, raws[k] if len(raws) == len(inner) else None)

    def walk(batches: Iterator) -> Iterator:
        import email
        import email.policy

        import pyarrow as pa

        schema = pa.schema(
            [
                ("uid", pa.int64()),
                ("received_at", pa.timestamp("us", tz="UTC")),
                ("part_no", pa.int32()),
                ("maintype", pa.string()),
                ("disposition", pa.string()),
                ("filename", pa.string()),
                ("n_bytes", pa.int64()),
                ("content", pa.binary()),
                *([("owner", pa.string())] if from_value else []),
            ]
        )
        for batch in batches:
            cols, held = {k: [] for k in schema.names}, 0
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                raw = row["raw"]
                if from_value:
                    row["owner"] = None if row[from_value] is None else bare_address(row[from_value])
                    if row["owner"] is None:
                        continue
                msg = email.message_from_bytes(raw or b"", policy=email.policy.compat32)
                for part_no, (part, body) in enumerate(with_bodies(msg, raw)):
                    multipart = part.get_content_maintype().lower() == "multipart"
                    if multipart:
                        payload = None
                    elif part.is_multipart():
                        payload = body if body is not None else b"".join(inner.as_bytes() for inner in part.get_payload())
                    else:
                        payload = part.get_payload(decode=True) or b""
                    cols["part_no"].append(part_no)
                    cols["maintype"].append(part.get_content_maintype().lower())
                    disposition = part.get_content_disposition()
                    cols["disposition"].append(disposition if disposition in ("attachment", "inline") else None)
                    cols["filename"].append(filename_of(part))
                    cols["n_bytes"].append(None if multipart else len(payload))
                    cols["content"].append(payload)
                    for c in ("uid", "received_at", *(["owner"] if from_value else [])):
                        cols[c].append(row[c])
                    held += len(payload or b"")
                    if held >= most_bytes:
                        yield pa.RecordBatch.from_pydict(cols, schema=schema)
                        cols, held = {k: [] for k in schema.names}, 0
            # The messages are let go before the next ones are read.
            del batch
            yield pa.RecordBatch.from_pydict(cols, schema=schema)

    return walk


def explode_parts(messages: DataFrame, from_value: str | None = None) -> DataFrame:
    """One row per MIME part of every message (``uid``, ``received_at``, ``raw`` in).

    ``from_value`` names a column with the messages' From values: parts then have their sender as
    ``owner``, and messages without a sender are left out.
    """
    given, found = ([from_value], [T.StructField("owner", T.StringType())]) if from_value else ([], [])
    return messages.select("uid", "received_at", "raw", *given).mapInArrow(_mime_walker(from_value), T.StructType([*PART_SCHEMA, *found]))


def from_header(raw: Column) -> Column:
    """The raw value of the first From header (unfolded, trimmed); null when absent."""
    text = raw.cast("string")
    head = F.regexp_extract(text, r"(?s)^(.*?)\r?\n\r?\n", 1)
    head = F.when(head == "", text).otherwise(head)
    unfolded = F.regexp_replace(head, r"\r?\n[ \t]+", " ")
    return F.when(unfolded.rlike(r"(?im)^From:"), F.btrim(F.regexp_extract(unfolded, r"(?im)^From:([^\n]*)", 1), F.lit(" \t\r")))


def bare_address(value: str) -> str | None:
    """The address in a From header's value, read in one pass however long or nested it is."""
    import re

    # Brackets inside quotes don't count.
    bracket = re.search(r"<([^<>]*)>", re.sub(r'"(?:[^"\\]|\\.)*+"', lambda quoted: "_" * len(quoted[0]), value))
    if bracket:
        address = value[bracket.start(1) : bracket.end(1)]
    else:
        address, open_ones = value.rstrip(), 0
        for at in range(len(address) - 1, -1, -1) if address.endswith(")") else ():
            open_ones += {")": 1, "(": -1}.get(address[at], 0)
            if not open_ones:
                address = address[:at]
                break
    return address.strip(" ") if "@" in address else None


def sender(from_value: Column) -> Column:
    """Bare sender address: inside ``<...>`` if present, else the value without a
    trailing ``(comment)`` and surrounding blanks; null unless it holds an '@'."""

    @F.arrow_udf("string")
    def address(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else bare_address(v) for v in values.to_pylist()], pa.string())

    # Else a filter on the sender would read it a second time, in a Python worker of its own.
    return address.asNondeterministic()(from_value)


def messages_with_sender(messages: DataFrame) -> DataFrame:
    """Messages with ``from_header``, ``sender`` and a reject ``reason`` (null if fine)."""
    fh = from_header(F.col("raw"))
    return (
        messages.withColumn("from_header", fh)
        .withColumn("sender", sender(F.col("from_header")))
        .withColumn(
            "reason",
            F.when(F.col("from_header").isNull(), F.lit("no_from")).when(F.col("sender").isNull(), F.lit("no_sender")),
        )
    )


def candidate_attachments(messages: DataFrame) -> DataFrame:
    """Attachment parts of messages with a sender: non-multipart, with a disposition
    and a file name. Columns: owner, filename, uid, part_no, received_at, content."""
    # The walk tells the sender as well, so a task needs one Python worker and not two.
    return (
        explode_parts(messages.withColumn("from_header", from_header(F.col("raw"))), "from_header")
        .where((F.col("maintype") != "multipart") & F.col("disposition").isNotNull() & (F.col("filename") != ""))
        .select("owner", "filename", "uid", "part_no", "received_at", "content")
    )


def arrival() -> Column:
    """Order in which copies of an attachment arrived: by time, message and place in the message."""
    place = F.concat_ws(":", F.lpad(F.col("uid").cast("string"), 20, "0"), F.lpad(F.col("part_no").cast("string"), 10, "0"))
    return F.struct(F.col("received_at").alias("at"), place.alias("place"))


def first_copies(cands: DataFrame) -> DataFrame:
    """First part per (owner, filename) by (received_at, uid, part_no), with its staged name.

    It is chosen without the parts' bytes; only those of the chosen ones are then brought along.
    """
    order = ["received_at", "uid", "part_no"]
    first = cands.groupBy("owner", "filename").agg(F.min(F.struct(*order)).alias("f")).select("owner", "filename", "f.*")
    return cands.join(first, ["owner", "filename", *order], "left_semi").select(
        "owner",
        "filename",
        F.concat(F.col("owner"), F.lit("_"), F.col("filename")).alias("staged_name"),
        "uid",
        "part_no",
        "received_at",
        "content",
    )
