"""Mail jobs: MIME inventory, senders, rejects, attachment staging and the
end-to-end load from raw mail to stored workouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import mail as ml
from ridelake.operators.load import not_before
from ridelake.plans.files import load_batch
from ridelake.session import new_work_dir
from ridelake.sources.store import WorkoutStore
from ridelake.sources.tables import read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mail_messages")


def eml_folder(spark: SparkSession, folder: str, pattern: str = "*.eml") -> DataFrame:
    """Messages exported as one RFC 822 file each, as ``(uid, received_at, raw)``.

    ``uid`` is a 64-bit hash of the file path and ``received_at`` the file's
    modification time. The binary file source skips empty files and names
    starting with ``_`` or ``.``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return files.select(
        F.xxhash64("path").alias("uid"), F.col("modificationTime").alias("received_at"), F.col("content").alias("raw")
    )


def attachment_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every MIME part of every message with its type, disposition, name and size."""
    parts = ml.explode_parts(_messages(spark, data_dir))
    return parts.select("uid", "part_no", "maintype", "disposition", "filename", "n_bytes")


def sender_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw From value and bare sender address of every message."""
    m = ml.messages_with_sender(_messages(spark, data_dir).select("uid", "raw"))
    return m.select("uid", "from_header", "sender")


def mail_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages refused whole for a missing or address-less sender."""
    m = ml.messages_with_sender(_messages(spark, data_dir).select("uid", "raw"))
    return m.where(F.col("reason").isNotNull()).select("uid", "from_header", "reason")


def attachment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sender and file-name collisions: parts, distinct contents and the kept part."""
    c = ml.candidate_attachments(_messages(spark, data_dir))
    order = F.struct("received_at", "uid", "part_no")
    return c.groupBy("owner", "filename").agg(
        F.count(F.lit(1)).alias("n_parts"),
        F.countDistinct(F.sha2(F.col("content"), 256)).alias("n_contents"),
        F.min_by(F.struct("uid", "part_no"), order).alias("k"),
    ).where("n_parts >= 2").select(
        "owner", "filename", "n_parts", "n_contents", F.col("k.uid").alias("kept_uid"), F.col("k.part_no").alias("kept_part_no")
    )


def stage_attachments(
    messages: DataFrame, staged_keys: DataFrame | None = None, message_filter: F.Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """(kept attachments, rejected messages) of a set of messages.

    ``staged_keys`` (owner, filename, arrival) are not staged again, unless a copy
    is found that arrived earlier. ``message_filter`` selects messages by ``uid``, ``received_at``,
    ``from_header`` or ``sender`` (default: all messages).
    """
    if message_filter is not None:
        picked = ml.messages_with_sender(messages).where(message_filter).select("uid")
        messages = messages.join(picked, "uid", "left_semi")
    cands = ml.candidate_attachments(messages)
    if staged_keys is not None:
        cands = not_before(cands.withColumn("arrival", ml.arrival()), staged_keys).drop("arrival")
    kept = ml.first_copies(cands)
    rejected = (
        ml.messages_with_sender(messages.select("uid", "raw"))
        .where(F.col("reason").isNotNull())
        .select("uid", "from_header", "reason")
    )
    return kept, rejected


def mail_attachment_staging(spark: SparkSession, data_dir: str, staging_dir: str | None = None) -> DataFrame:
    """Stage the first copy of every (sender, file name) attachment; write kept
    attachments and rejected messages to a staging folder and return the kept rows."""
    out = staging_dir or new_work_dir(spark, "mail_staging")
    kept, rejected = stage_attachments(_messages(spark, data_dir))
    kept.select("owner", "filename", "staged_name", "uid", "part_no", "received_at", "content").write.mode(
        "errorifexists"
    ).parquet(f"{out}/attachments")
    rejected.write.mode("errorifexists").parquet(f"{out}/rejected_messages")
    staged = spark.read.parquet(f"{out}/attachments")
    return staged.select("owner", "filename", "staged_name", "uid", "part_no", "content")


def attachment_candidates(staged: DataFrame) -> DataFrame:
    """Staged attachments as load candidates ordered by (received_at, uid, part_no)."""
    return staged.select(
        F.concat(F.lit("mail:"), F.col("uid").cast("string"), F.lit(":"), F.col("part_no").cast("string")).alias("source"),
        F.col("staged_name").alias("base_name"),
        "content",
        ml.arrival().alias("arrival"),
    )


def mail_to_store(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Stage mail attachments and load them into a new store over the stored
    tables; return the newly stored headers."""
    root = store_root or new_work_dir(spark, "mail_store")
    kept, rejected = stage_attachments(_messages(spark, data_dir))
    kept.write.mode("overwrite").parquet(f"{root}/staged/batch_id=0")
    rejected.write.mode("overwrite").parquet(f"{root}/rejected_messages/batch_id=0")
    staged = spark.read.parquet(f"{root}/staged/batch_id=0")
    store = WorkoutStore(spark, root, base_dir=data_dir)
    load_batch(store, attachment_candidates(staged), 0)
    return store.added_headers()


# ---------------------------------------------------------------------------
# Plain-SQL statements of the header-based queries (RE2-style regular expressions).

_FROM_SQL = r"""
WITH m AS (SELECT uid, decode(raw) AS text FROM mail_messages),
h AS (
  SELECT uid, regexp_replace(coalesce(nullif(regexp_extract(text, '(?s)^(.*?)\r?\n\r?\n', 1), ''), text),
                             '\r?\n[ \t]+', ' ', 'g') AS head
  FROM m),
f AS (
  SELECT uid, CASE WHEN regexp_matches(head, '(?im)^From:')
                   THEN regexp_extract(head, '(?im)^From:[ \t]*(.*?)[ \t\r]*$', 1) END AS from_header
  FROM h),
s AS (
  SELECT uid, from_header,
    CASE WHEN regexp_matches(from_header, '<[^<>]*>') THEN trim(regexp_extract(from_header, '<([^<>]*)>', 1))
         ELSE trim(regexp_replace(from_header, '\([^()]*\)\s*$', '')) END AS addr
  FROM f)"""

SENDER_ADDRESS_SQL = _FROM_SQL + """
SELECT uid, from_header, CASE WHEN contains(addr, '@') THEN addr END AS sender FROM s"""

MAIL_REJECTS_SQL = _FROM_SQL + """
SELECT uid, from_header, CASE WHEN from_header IS NULL THEN 'no_from' ELSE 'no_sender' END AS reason
FROM s WHERE from_header IS NULL OR NOT contains(addr, '@')"""
