"""Reports over workout summaries: per-owner totals, training load, pace
percentiles, place transitions, calories and owner aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.timecols import utc_date, utc_month
from ridelake.operators import steps as st
from ridelake.operators import summary as sm
from ridelake.plans.workouts import TRAINING_INFO_SQL, WORKOUT_ASCENT_SQL
from ridelake.sources.tables import read_table, training, training_data

_SUMMARIES_SQL = TRAINING_INFO_SQL.replace("FROM s ORDER BY start_time, training_id", "FROM s")


def _summaries_with_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    tr = training(spark, data_dir)
    s = sm.summarize(tr, training_data(spark, data_dir))
    owners = tr.select(F.col("id").alias("training_id"), "owner")
    return s.join(owners, "training_id", "inner")


def owner_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workouts, kilometres and elapsed seconds per owner and UTC month."""
    s = _summaries_with_owner(spark, data_dir)
    return s.groupBy("owner", utc_month("start_time").alias("month")).agg(
        F.count(F.lit(1)).alias("n_workouts"),
        F.sum("distance").cast("decimal(29,2)").alias("total_km"),
        F.sum("duration_s").cast("long").alias("total_duration_s"),
    )


def place_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workouts and kilometres per (start place, end place)."""
    s = sm.summarize(training(spark, data_dir), training_data(spark, data_dir))
    return s.groupBy("start_location", "end_location").agg(
        F.count(F.lit(1)).alias("n_workouts"), F.sum("distance").cast("decimal(29,2)").alias("total_km")
    )


def owner_rolling_7day_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling seven-day workout count and kilometres per owner and start day.

    Workouts are first reduced to one row per (owner, day), so the window per
    owner sees at most one row per calendar day whatever the number of rides.
    """
    s = _summaries_with_owner(spark, data_dir)
    daily = s.groupBy("owner", utc_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("distance").alias("km")
    )
    day_no = F.unix_date("day")
    w = Window.partitionBy("owner").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "owner",
        "day",
        F.sum("n").over(w).cast("long").alias("n_7d"),
        F.sum("km").over(w).cast("decimal(29,2)").alias("km_7d"),
    )


def approx_pace_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile pace per owner (quantile sketches
    merged map-side; rank error at most n / accuracy)."""
    s = _summaries_with_owner(spark, data_dir).where(F.col("pace_kmh").isNotNull())
    pace = F.col("pace_kmh").cast("double")
    agg = s.groupBy("owner").agg(
        F.count(F.lit(1)).alias("n_workouts"),
        F.percentile_approx(pace, [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select("owner", "n_workouts", F.col("q")[0].alias("p50_kmh"), F.col("q")[1].alias("p90_kmh"))


def calories_formula(duration_ms, met, weight_kg, ascent_m) -> F.Column:
    """Calories by the recording app's formula:

    trunc(mins * (met * 3.5 * weight_kg) / 200) + trunc(ascent_m), with
    mins = (duration_ms div 1000) / 60; null when met or weight is unknown.
    """
    whole_s = (duration_ms.cast("decimal(20,0)") / F.lit(1000).cast("decimal(20,0)")).cast("long")
    mins = whole_s.cast("double") / 60.0
    burn = (mins * (met * 3.5 * weight_kg) / 200.0).try_cast("int")
    climb = ascent_m.try_cast("int")
    known = met.isNotNull() & weight_kg.isNotNull() & ~F.isnan(met) & ~F.isnan(weight_kg)
    return F.when(known, burn + climb).cast("int")


def calories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calories of every row of the calorie inputs."""
    c = read_table(spark, data_dir, "calorie_inputs")
    return c.select(
        "training_id",
        calories_formula(F.col("duration_ms"), F.col("met"), F.col("weight_kg"), F.col("ascent_m")).alias("calories"),
    )


def calories_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calories with elapsed duration and climbing measured from the stored points."""
    tr = training(spark, data_dir)
    pts = training_data(spark, data_dir)
    s = sm.summarize(tr, pts).select("training_id", "duration_s")
    asc = st.workout_ascent(pts).select("training_id", "ascent_m")
    inputs = read_table(spark, data_dir, "calorie_inputs").select("training_id", "met", "weight_kg")
    j = s.join(inputs, "training_id", "inner").join(asc, "training_id", "inner")
    duration_ms = (F.col("duration_s") * 1000).cast("long")
    return j.select(
        "training_id",
        duration_ms.alias("duration_ms"),
        "ascent_m",
        calories_formula(duration_ms, F.col("met"), F.col("weight_kg"), F.col("ascent_m")).alias("calories"),
    )


def owner_alias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner strings that differ only in letter case from another stored owner."""
    per_owner = training(spark, data_dir).groupBy("owner").agg(F.count(F.lit(1)).alias("n_workouts"))
    per_owner = per_owner.withColumn("canonical", F.lower("owner"))
    variants = per_owner.groupBy("canonical").agg(F.count(F.lit(1)).alias("n_variants")).where("n_variants >= 2")
    return per_owner.join(variants, "canonical", "inner").select("owner", "canonical", "n_workouts", "n_variants")


# ---------------------------------------------------------------------------
# Plain-SQL statements of the same queries.

OWNER_MONTHLY_TOTALS_SQL = f"""
WITH ti AS ({_SUMMARIES_SQL})
SELECT h.owner, strftime(ti.start_time AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS n_workouts,
  CAST(sum(ti.distance) AS DECIMAL(29,2)) AS total_km, CAST(sum(ti.duration_s) AS BIGINT) AS total_duration_s
FROM ti JOIN training h ON h.id = ti.training_id GROUP BY 1, 2"""

PLACE_TRANSITIONS_SQL = f"""
WITH ti AS ({_SUMMARIES_SQL})
SELECT start_location, end_location, count(*) AS n_workouts, CAST(sum(distance) AS DECIMAL(29,2)) AS total_km
FROM ti GROUP BY 1, 2"""

OWNER_ROLLING_7DAY_KM_SQL = f"""
WITH ti AS ({_SUMMARIES_SQL}),
o AS (SELECT h.owner, CAST(ti.start_time AT TIME ZONE 'UTC' AS DATE) AS day, ti.distance
      FROM ti JOIN training h ON h.id = ti.training_id),
d AS (SELECT DISTINCT owner, day FROM o)
SELECT d.owner, d.day, count(*) AS n_7d, CAST(sum(o.distance) AS DECIMAL(29,2)) AS km_7d
FROM d JOIN o ON o.owner = d.owner AND o.day BETWEEN d.day - INTERVAL 6 DAY AND d.day
GROUP BY d.owner, d.day"""

CALORIES_SQL = """
SELECT training_id,
  CASE WHEN met IS NULL OR weight_kg IS NULL OR isnan(met) OR isnan(weight_kg) THEN NULL ELSE
    CAST(trunc((CAST(duration_ms // 1000 AS DOUBLE) / 60.0::DOUBLE) * (met * 3.5::DOUBLE * weight_kg) / 200.0::DOUBLE) + trunc(ascent_m) AS INTEGER)
  END AS calories
FROM calorie_inputs"""

CALORIES_FROM_STORE_SQL = f"""
WITH ti AS ({_SUMMARIES_SQL}),
a AS ({WORKOUT_ASCENT_SQL})
SELECT ti.training_id, ti.duration_s * 1000 AS duration_ms, a.ascent_m,
  CASE WHEN c.met IS NULL OR c.weight_kg IS NULL OR isnan(c.met) OR isnan(c.weight_kg) THEN NULL ELSE
    CAST(trunc((CAST(ti.duration_s * 1000 // 1000 AS DOUBLE) / 60.0::DOUBLE) * (c.met * 3.5::DOUBLE * c.weight_kg) / 200.0::DOUBLE) + trunc(a.ascent_m) AS INTEGER)
  END AS calories
FROM ti JOIN calorie_inputs c ON c.training_id = ti.training_id JOIN a ON a.training_id = ti.training_id"""

OWNER_ALIAS_REPORT_SQL = """
WITH o AS (SELECT owner, lower(owner) AS canonical, count(*) AS n_workouts FROM training GROUP BY owner),
g AS (SELECT canonical, count(*) AS n_variants FROM o GROUP BY canonical HAVING count(*) >= 2)
SELECT o.owner, o.canonical, o.n_workouts, g.n_variants FROM o JOIN g USING (canonical)"""


def iso_week(date_col: F.Column) -> F.Column:
    """ISO 8601 week of a date as 'YYYY-Www' (the year is that of the week's Thursday)."""
    thursday = F.date_add(date_col, 3 - F.pmod(F.dayofweek(date_col) + 5, 7))
    return F.format_string("%04d-W%02d", F.year(thursday), F.weekofyear(date_col))


def owner_weekly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training load per owner and ISO week: workouts, moving time from the
    headers, kilometres, climbing measured from the points and calories where
    the calorie inputs allow them."""
    s = _summaries_with_owner(spark, data_dir)
    tr = training(spark, data_dir).select(F.col("id").alias("training_id"), "moving_time")
    asc = st.workout_ascent(training_data(spark, data_dir)).select("training_id", "ascent_m")
    cal = calories_from_store(spark, data_dir).select("training_id", "calories")
    j = s.join(tr, "training_id", "inner").join(asc, "training_id", "left").join(cal, "training_id", "left")
    return j.groupBy("owner", iso_week(utc_date("start_time")).alias("iso_week")).agg(
        F.count(F.lit(1)).alias("n_workouts"),
        F.sum("moving_time").alias("moving_time_s"),
        F.sum("distance").cast("decimal(29,2)").alias("total_km"),
        F.coalesce(F.sum("ascent_m"), F.lit(0.0)).alias("ascent_m"),
        F.sum("calories").cast("long").alias("calories"),
    )


OWNER_WEEKLY_LOAD_SQL = f"""
WITH ti AS ({_SUMMARIES_SQL}),
a AS ({WORKOUT_ASCENT_SQL}),
c AS ({CALORIES_FROM_STORE_SQL})
SELECT h.owner, strftime(CAST(ti.start_time AT TIME ZONE 'UTC' AS DATE), '%G-W%V') AS iso_week,
  count(*) AS n_workouts, sum(h.moving_time) AS moving_time_s,
  CAST(sum(ti.distance) AS DECIMAL(29,2)) AS total_km, coalesce(sum(a.ascent_m), 0.0) AS ascent_m,
  CAST(sum(c.calories) AS BIGINT) AS calories
FROM ti JOIN training h ON h.id = ti.training_id
LEFT JOIN a ON a.training_id = ti.training_id
LEFT JOIN c ON c.training_id = ti.training_id
GROUP BY 1, 2"""
