"""The GPX load: from candidate files to header rows, point rows and rejects.

Candidates are rows ``(source, base_name, content, arrival)`` where
``source`` identifies the file, ``base_name`` is ``<owner>_workout-<rest>``
and ``arrival`` orders copies of the same workout (earliest wins). The rules:

1. only base names ending ``.gpx`` count; a name without ``_workout-`` is
   rejected as ``bad_name``;
2. files whose (owner, filename) is already stored, or of which an earlier copy was
   tried, are skipped unparsed;
3. of the remaining copies of a key only the earliest is tried;
4. it is rejected when unreadable, from another creator, without a
   description, or with a point lacking time or elevation or with a
   non-finite coordinate;
5. otherwise it becomes one header (deterministic id, type ``cycling``,
   data ``{}``, moving statistics from its points) and its points.

Nothing is written here; ``ridelake.sources.store`` writes the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators import gpx
from ridelake.operators.steps import DEFAULT_STOPPED_KMH, moving_stats


@dataclass
class LoadResult:
    """Headers, points and rejects of one load, the copies it tried, and the parsed files they share."""

    headers: DataFrame
    points: DataFrame
    rejects: DataFrame
    tried: DataFrame
    parsed: DataFrame

    def release(self) -> None:
        self.parsed.unpersist()


def named(cands: DataFrame) -> DataFrame:
    """Candidates with ``owner``, ``filename`` and ``is_gpx`` from their base name."""
    parts = gpx.split_name(F.col("base_name"))
    return cands.withColumn("owner", parts["owner"]).withColumn("filename", parts["filename"]).withColumn(
        "is_gpx", parts["is_gpx"]
    )


def not_before(cands: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """The candidates of which no copy is stored, or only one that arrived later."""
    same = (F.col("c.owner") == F.col("s.owner")) & (F.col("c.filename") == F.col("s.filename"))
    if "arrival" in stored_keys.columns:
        same = same & (F.col("s.arrival").isNull() | (F.col("s.arrival") <= F.col("c.arrival")))
    return cands.alias("c").join(stored_keys.alias("s"), same, "left_anti")


def load(
    cands: DataFrame,
    stored_keys: DataFrame,
    creator: str = gpx.DEFAULT_CREATOR,
    stopped_kmh: float = DEFAULT_STOPPED_KMH,
) -> LoadResult:
    """Apply the load rules to candidate files against what is stored.

    ``stored_keys`` has ``owner``, ``filename`` and maybe ``arrival``: a candidate that arrived
    earlier than a stored copy is tried all the same.
    """
    c = named(cands).where(F.col("is_gpx"))
    bad_names = c.where(F.col("owner").isNull()).select(
        "source", F.lit(None).cast("string").alias("owner"), F.lit(None).cast("string").alias("filename"),
        F.lit("bad_name").alias("reason"),
    )
    fresh = not_before(c.where(F.col("owner").isNotNull()), stored_keys)
    # The earliest copy per key is chosen without its bytes, which only the chosen ones then bring along.
    first = fresh.groupBy("owner", "filename").agg(F.min(F.struct("arrival", "source")).alias("f")).select(
        "owner", "filename", "f.arrival", "f.source"
    )
    first = c.select("owner", "filename", "arrival", "source", "content").join(first, ["owner", "filename", "arrival", "source"], "left_semi")
    first = first.dropDuplicates(["owner", "filename"])
    parsed = gpx.parse(first).withColumn(
        "reason", gpx.reject_reason(F.lit(True), F.col("parsed"), F.col("gpx"), creator)
    ).drop("content")
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)

    rejects = bad_names.unionByName(
        parsed.where(F.col("reason").isNotNull()).select("source", "owner", "filename", "reason")
    )
    ok = parsed.where(F.col("reason").isNull()).withColumn("id", gpx.workout_id(F.col("owner"), F.col("filename")))
    points = gpx.explode_points(ok.withColumnRenamed("id", "training_id"), ["training_id", "gpx"]).drop("gpx")
    stats = moving_stats(points, stopped_kmh)
    zero = F.lit(0.0)
    headers = ok.join(stats.withColumnRenamed("training_id", "id"), "id", "left").select(
        "id",
        "owner",
        "filename",
        F.lit("cycling").alias("type"),
        gpx.description(F.col("gpx")).alias("description"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("moving_time", "stopped_time", "moving_distance", "stopped_distance")],
        F.lit("{}").alias("data"),
    )
    return LoadResult(
        headers=headers, points=points, rejects=rejects, tried=parsed.select("owner", "filename", "arrival"), parsed=parsed
    )
