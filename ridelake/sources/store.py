"""A workout store of headers, points and rejects, added to in numbered batches.

Every batch tries the first copy it has of each (owner, file name). A later batch may bring a copy
that arrived earlier; that copy then counts, and the header, points or reject of the other no longer do.
So the store holds the same whatever the order in which files come.

A batch writes its headers last, and only batches with headers are read, so one
that failed half-way is invisible until it is replayed. Replaying a batch writes the same rows in the same
place, because the load is deterministic and looks only at earlier batches for what is stored.
An optional base folder holds tables stored before the store existed (``training`` and ``training_data``); it is only read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.skew import join_on_workout
from ridelake.sources.runs import RUNS_TOGETHER, RunTable
from ridelake.sources.tables import REJECTS, TRAINING, TRAINING_DATA, read_table

_BATCH = "batch_id"
_POINT = ["training_id", "track_no", "segment_no", "point_no"]
#: When and from where a copy came; the least counts.
ARRIVAL = "arrival struct<at:timestamp,place:string>"


def _ddl(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def _sorted_points(points: DataFrame) -> DataFrame:
    """Range partitioning on the point's key spreads even one huge workout over
    many files, each sorted for fast lookups by workout."""
    return points.repartitionByRange(*_POINT).sortWithinPartitions(*_POINT)


class WorkoutStore:
    """Header, point and reject tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, base_dir: str | None = None):
        self.spark, self.base_dir, root = spark, base_dir, root.rstrip("/")
        batch = f"{_BATCH} bigint"
        self.header_runs = RunTable(spark, f"{root}/training", f"{_ddl(TRAINING)}, {batch}")
        self.point_runs = RunTable(spark, f"{root}/training_data", f"{_ddl(TRAINING_DATA)}, {batch}")
        self.reject_runs = RunTable(spark, f"{root}/rejects", f"{_ddl(REJECTS)}, {batch}")
        self.tried_runs = RunTable(spark, f"{root}/tried", f"owner string, filename string, {ARRIVAL}, {batch}")

    def _counting(self, before: int | None = None) -> DataFrame:
        """The copy that counts of each (owner, filename): when it arrived, and its batch."""
        last = self.header_runs.last_batch() if before is None else before - 1
        tried = self.tried_runs.read(-1 if last is None else last)
        first = tried.groupBy("owner", "filename").agg(F.min(F.struct("arrival", _BATCH)).alias("first"))
        return first.select("owner", "filename", "first.arrival", f"first.{_BATCH}")

    # -- merging of runs ----------------------------------------------------

    def _merges(self) -> list[tuple[RunTable, Callable[[DataFrame], DataFrame]]]:
        return [
            (self.point_runs, _sorted_points), (self.reject_runs, lambda rows: rows.coalesce(8)),
            (self.tried_runs, lambda rows: rows.coalesce(8)), (self.header_runs, lambda rows: rows.coalesce(8)),
        ]

    def settle(self, batch_id: int, together: int = RUNS_TOGETHER) -> None:
        """Merge runs of batches of one length once ``together`` of them have come together."""
        for table, combine in self._merges():
            table.settle(batch_id, combine, together)

    def compact(self, upto: int) -> None:
        """Merge all batches up to ``upto`` into one run."""
        for table, combine in self._merges():
            table.merge_all(upto, combine)

    # -- readers -------------------------------------------------------------

    def _added(self) -> DataFrame:
        return self.header_runs.read().join(self._counting().drop("arrival"), ["owner", "filename", _BATCH], "left_semi")

    def added_headers(self) -> DataFrame:
        """Headers added by the store's batches."""
        return self._added().select(*TRAINING.fieldNames())

    def headers(self) -> DataFrame:
        """All stored headers: the base table plus every written batch."""
        if self.base_dir is None:
            return self.added_headers()
        return read_table(self.spark, self.base_dir, "training").unionByName(self.added_headers())

    def added_points(self) -> DataFrame:
        """Points of the headers that the store's batches added."""
        last = self.header_runs.last_batch()
        points = self.point_runs.read(-1 if last is None else last)
        own = self._added().select(F.col("id").alias("training_id"), _BATCH)
        return join_on_workout(points, own, "left_semi", keys=("training_id", _BATCH)).select(*TRAINING_DATA.fieldNames())

    def points(self) -> DataFrame:
        """All stored points: the base table plus those added."""
        if self.base_dir is None:
            return self.added_points()
        return read_table(self.spark, self.base_dir, "training_data").unionByName(self.added_points())

    def rejects(self) -> DataFrame:
        """Files refused by the store's batches, with the batch and the reason."""
        last = self.header_runs.last_batch()
        rejects = self.reject_runs.read(-1 if last is None else last)
        counting = self._counting().select("owner", "filename", _BATCH)
        tried = rejects.join(counting, ["owner", "filename", _BATCH], "left_semi")
        return rejects.where(F.col("owner").isNull()).unionByName(tried.select(rejects.columns))

    def tried_keys(self, before: int | None = None) -> DataFrame:
        """``owner``, ``filename`` and ``arrival`` of all that is stored, or was tried and refused, before
        batch ``before``. Keys of the base table have no arrival: no copy overrules them."""
        keys = self._counting(before).drop(_BATCH)
        if self.base_dir is None:
            return keys
        base = read_table(self.spark, self.base_dir, "training").select("owner", "filename").distinct()
        return keys.join(base, ["owner", "filename"], "left_anti").unionByName(base, allowMissingColumns=True)

    def write_batch(self, batch_id: int, headers: DataFrame, points: DataFrame, rejects: DataFrame, tried: DataFrame) -> None:
        """Write one batch: its headers, which make it visible, come last."""
        batch = F.lit(batch_id).cast("bigint").alias(_BATCH)
        self.point_runs.write(batch_id, _sorted_points(points.select(*TRAINING_DATA.fieldNames(), batch)))
        self.reject_runs.write(batch_id, rejects.select(*REJECTS.fieldNames(), batch))
        self.tried_runs.write(batch_id, tried.select("owner", "filename", "arrival", batch))
        self.header_runs.write(batch_id, headers.select(*TRAINING.fieldNames(), batch))
