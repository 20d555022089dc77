"""Store maintenance: orphans, constraint audit, cascading deletes, point-table
cleanup and duplicate detection.

The stored tables cannot enforce the keys of the original relational schema
(primary key on ``training.id``, foreign key with cascading delete from
``training_data.training_id``, not-null and length limits), so these jobs
check and repair them. Rewrites never touch their inputs: they write a new
version of a table to a new location and return it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.skew import join_on_workout, with_header_only, without_header
from ridelake.operators.steps import POINT_KEYS
from ridelake.session import new_work_dir
from ridelake.sources.tables import TRAINING, TRAINING_DATA, read_table, training, training_data

# Column limits of the original header table.
MAX_OWNER_CHARS = 255
MAX_TYPE_CHARS = 255


def orphans(points: DataFrame, headers: DataFrame) -> DataFrame:
    """Point sets whose workout id has no header."""
    return (
        without_header(points, headers)
        .groupBy("training_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("t").alias("first_t"), F.max("t").alias("last_t"))
    )


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point sets whose workout header is missing."""
    return orphans(training_data(spark, data_dir), training(spark, data_dir))


def constraint_violations(headers: DataFrame, points: DataFrame) -> DataFrame:
    """Every distinct violation of the original schema's constraints."""
    null_int = F.lit(None).cast("int")
    h_rules = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in TRAINING.fieldNames()]
    h_rules += [
        F.when(F.length("owner") > MAX_OWNER_CHARS, F.lit("owner_too_long")),
        F.when(F.length("type") > MAX_TYPE_CHARS, F.lit("type_too_long")),
    ]
    h = headers.select(
        F.col("id").alias("training_id"), F.explode(F.array(*h_rules)).alias("rule")
    ).where(F.col("rule").isNotNull())
    dup = (
        headers.groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select(F.col("id").alias("training_id"), F.lit("duplicate_id").alias("rule"))
    )
    header_v = h.unionByName(dup).select(
        F.lit("training").alias("table_name"),
        "training_id",
        null_int.alias("track_no"),
        null_int.alias("segment_no"),
        null_int.alias("point_no"),
        "rule",
    )

    def finite(c: str) -> F.Column:
        return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))

    bad_coord = ~(
        finite("lat") & finite("lon") & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    ) & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    p_rules = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in ("training_id", "t", "lat", "lon", "elevation")]
    p_rules.append(F.when(bad_coord, F.lit("bad_coordinate")))
    point_v = points.select(
        F.lit("training_data").alias("table_name"),
        "training_id",
        "track_no",
        "segment_no",
        "point_no",
        F.explode(F.array(*p_rules)).alias("rule"),
    ).where(F.col("rule").isNotNull())
    return header_v.unionByName(point_v).distinct()


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored tables against the original schema's constraints."""
    return constraint_violations(training(spark, data_dir), training_data(spark, data_dir))


def remove_workouts(
    headers: DataFrame, points: DataFrame, deletes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Headers and points that remain after removing the requested workouts.

    Points of removed workouts go with them; orphan points of ids that were
    never stored stay as they are, repeats included.
    """
    removed = headers.select("id").join(
        deletes.select(F.col("training_id").alias("id")).distinct(), "id", "left_semi"
    )
    keep_headers = headers.join(removed, "id", "left_anti")
    keep_points = join_on_workout(points, removed.select(F.col("id").alias("training_id")), "left_anti")
    return keep_headers, keep_points


def cascade_delete(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove requested workouts and all their points; write both remaining
    tables to a new location and return the remaining headers from there."""
    out = out_dir or new_work_dir(spark, "cascade_delete")
    headers, points = remove_workouts(
        training(spark, data_dir), training_data(spark, data_dir), read_table(spark, data_dir, "training_deletes")
    )
    points.repartitionByRange(*POINT_KEYS).sortWithinPartitions(*POINT_KEYS).write.mode("errorifexists").parquet(
        f"{out}/training_data"
    )
    headers.write.mode("errorifexists").parquet(f"{out}/training")
    return spark.read.schema(TRAINING).parquet(f"{out}/training")


def cleanup_points(headers: DataFrame, points: DataFrame) -> DataFrame:
    """Distinct points whose workout has a header."""
    return with_header_only(points, headers).distinct()


def point_store_cleanup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the point table without repeated rows and orphan points.

    The new version is clustered by workout (range-partitioned on the point
    key and sorted within files), so a lookup of one workout reads few row
    groups. The numbers of dropped repeated and orphan rows are written next
    to it as ``cleanup_report``. Returns the new point table.
    """
    out = out_dir or new_work_dir(spark, "point_store_cleanup")
    headers = training(spark, data_dir)
    points = training_data(spark, data_dir)
    clean = cleanup_points(headers, points)
    clean.repartitionByRange(*POINT_KEYS).sortWithinPartitions(*POINT_KEYS).write.mode("errorifexists").parquet(
        f"{out}/training_data"
    )
    written = spark.read.schema(TRAINING_DATA).parquet(f"{out}/training_data")
    ids = headers.select(F.col("id").alias("training_id"), F.lit(True).alias("has_header")).distinct()
    totals = join_on_workout(points.select(*POINT_KEYS), ids, "left").agg(
        F.count(F.lit(1)).alias("input_rows"), F.count("has_header").alias("with_header")
    ).first()
    output_rows = written.count()
    report = spark.createDataFrame(
        [(totals["input_rows"], totals["input_rows"] - totals["with_header"],
          totals["with_header"] - output_rows, output_rows)],
        "input_rows long, orphan_rows long, repeated_rows long, output_rows long",
    )
    report.write.mode("errorifexists").json(f"{out}/cleanup_report")
    return written


def duplicate_groups(points: DataFrame) -> DataFrame:
    """Workouts stored under several ids with identical recorded points.

    A workout's content is its set of distinct (track_no, segment_no,
    point_no, t, lat, lon, elevation) tuples. Each workout gets an
    order-independent fingerprint (tuple count plus two 64-bit sums of
    per-tuple hashes), computed by partial aggregation; workouts sharing a
    fingerprint are candidates, and the candidates are confirmed exactly by
    joining their tuples on the fingerprint group, so a hash collision can
    never merge different contents.
    """
    cols = ["track_no", "segment_no", "point_no", "t", "lat", "lon", "elevation"]
    tuples = points.select("training_id", *cols).distinct()
    h1 = F.xxhash64(*cols)
    h2 = F.xxhash64(F.lit("second"), *cols)
    prints = tuples.groupBy("training_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(h1.cast("decimal(38,0)")).alias("s1"), F.sum(h2.cast("decimal(38,0)")).alias("s2")
    )
    cand_groups = prints.groupBy("n", "s1", "s2").agg(
        F.min("training_id").alias("rep"), F.count(F.lit(1)).alias("k")
    ).where("k > 1")
    members = prints.join(cand_groups, ["n", "s1", "s2"], "inner").select("training_id", "rep", "n")
    # Exact check: every tuple of a member must also be a tuple of its group's
    # representative; with equal counts that makes the sets equal.
    mt = join_on_workout(tuples, members, "inner")
    reps = members.select(F.col("rep").alias("training_id")).distinct()
    rt = join_on_workout(tuples, reps, "left_semi").withColumnRenamed("training_id", "rep")
    matched = mt.join(rt, ["rep", *cols], "left_semi").groupBy("training_id", "rep", "n").agg(
        F.count(F.lit(1)).alias("m")
    )
    confirmed = matched.where(F.col("m") == F.col("n")).select("training_id", "rep")
    return confirmed.groupBy("rep").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1").join(
        confirmed, "rep"
    ).select("training_id", F.col("rep").alias("group_id"), "group_size")


def duplicate_track_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workouts stored more than once under different ids with identical points."""
    return duplicate_groups(training_data(spark, data_dir))


# ---------------------------------------------------------------------------
# Plain-SQL statements of the same queries.

ORPHAN_CHECK_SQL = """
SELECT training_id, count(*) AS n_rows, min(t) AS first_t, max(t) AS last_t
FROM training_data WHERE training_id NOT IN (SELECT id FROM training WHERE id IS NOT NULL)
GROUP BY training_id"""

CASCADE_DELETE_SQL = """
SELECT * FROM training WHERE id NOT IN (SELECT training_id FROM training_deletes WHERE training_id IS NOT NULL)"""

POINT_STORE_CLEANUP_SQL = """
SELECT DISTINCT * FROM training_data WHERE training_id IN (SELECT id FROM training)"""

DUPLICATE_TRACK_CONTENT_SQL = """
WITH c AS (
  SELECT training_id, string_agg(CAST(track_no AS VARCHAR) || ',' || CAST(segment_no AS VARCHAR) || ','
           || CAST(point_no AS VARCHAR) || ',' || CAST(epoch_us(t) AS VARCHAR) || ',' || CAST(lat AS VARCHAR)
           || ',' || CAST(lon AS VARCHAR) || ',' || CAST(elevation AS VARCHAR), ';'
           ORDER BY track_no, segment_no, point_no, t, lat, lon, elevation) AS content
  FROM (SELECT DISTINCT training_id, track_no, segment_no, point_no, t, lat, lon, elevation FROM training_data)
  GROUP BY training_id),
g AS (SELECT content, min(training_id) AS group_id, count(*) AS group_size FROM c GROUP BY content HAVING count(*) > 1)
SELECT c.training_id, g.group_id, g.group_size FROM c JOIN g USING (content)"""

CONSTRAINT_CHECK_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'training' AS table_name, id AS training_id, NULL::INTEGER AS track_no, NULL::INTEGER AS segment_no,
         NULL::INTEGER AS point_no, 'duplicate_id' AS rule
  FROM training GROUP BY id HAVING count(*) > 1
  UNION ALL
  SELECT 'training', id, NULL, NULL, NULL, r FROM (
    SELECT id, unnest([
      CASE WHEN id IS NULL THEN 'null_id' END, CASE WHEN owner IS NULL THEN 'null_owner' END,
      CASE WHEN filename IS NULL THEN 'null_filename' END, CASE WHEN type IS NULL THEN 'null_type' END,
      CASE WHEN description IS NULL THEN 'null_description' END,
      CASE WHEN moving_time IS NULL THEN 'null_moving_time' END,
      CASE WHEN stopped_time IS NULL THEN 'null_stopped_time' END,
      CASE WHEN moving_distance IS NULL THEN 'null_moving_distance' END,
      CASE WHEN stopped_distance IS NULL THEN 'null_stopped_distance' END,
      CASE WHEN data IS NULL THEN 'null_data' END,
      CASE WHEN length(owner) > 255 THEN 'owner_too_long' END,
      CASE WHEN length(type) > 255 THEN 'type_too_long' END]) AS r FROM training) WHERE r IS NOT NULL
  UNION ALL
  SELECT 'training_data', training_id, track_no, segment_no, point_no, r FROM (
    SELECT training_id, track_no, segment_no, point_no, unnest([
      CASE WHEN training_id IS NULL THEN 'null_training_id' END, CASE WHEN t IS NULL THEN 'null_t' END,
      CASE WHEN lat IS NULL THEN 'null_lat' END, CASE WHEN lon IS NULL THEN 'null_lon' END,
      CASE WHEN elevation IS NULL THEN 'null_elevation' END,
      CASE WHEN lat IS NOT NULL AND lon IS NOT NULL AND NOT (isfinite(lat) AND isfinite(lon)
             AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) THEN 'bad_coordinate' END]) AS r
    FROM training_data) WHERE r IS NOT NULL)"""
