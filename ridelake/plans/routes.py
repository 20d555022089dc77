"""Route jobs: the four built-in presets, rule-table matching and leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.operators import routes as rt
from ridelake.operators import summary as sm
from ridelake.operators.skew import with_header_only
from ridelake.plans.sqltext import dist_sql as _dist
from ridelake.plans.workouts import TRAINING_INFO_SQL
from ridelake.sources.tables import read_table, training, training_data


def parco_monza_classico(spark: SparkSession, data_dir: str) -> DataFrame:
    """Park loop as the legacy view states it: under 31 km, passes Mirabello and
    has some point away from Tamoil (which excludes almost nothing)."""
    return rt.preset_route(training(spark, data_dir), training_data(spark, data_dir), "parco_monza_classico")


def parco_monza_avoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Park loop as intended: under 31 km, passes Mirabello, never near Tamoil."""
    return rt.preset_route(training(spark, data_dir), training_data(spark, data_dir), "parco_monza_avoid")


def arcore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arcore loop: under 42 km, ends in Bicocca, passes Tamoil and the Arcore roundabout."""
    return rt.preset_route(training(spark, data_dir), training_data(spark, data_dir), "arcore")


def monticello(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monticello loop: under 61 km, ends in Bicocca, passes Tamoil, the Arcore
    roundabout and the Monticello fountain."""
    return rt.preset_route(training(spark, data_dir), training_data(spark, data_dir), "monticello")


def match_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (route, workout) match against the stored route and waypoint tables."""
    return rt.match_routes(
        training(spark, data_dir), training_data(spark, data_dir),
        read_table(spark, data_dir, "routes"), read_table(spark, data_dir, "waypoints"),
    )


def route_owner_bests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and owner: number of matching rides and the fastest one."""
    matches = match_routes(spark, data_dir)
    owners = training(spark, data_dir).select(F.col("id").alias("training_id"), "owner")
    m = matches.join(owners, "training_id", "inner")
    # Best = greatest pace, ties to the earliest start and then the least id.
    best_key = F.struct((-F.col("pace_kmh")).alias("neg_pace"), F.col("start_time"), F.col("training_id"))
    agg = m.groupBy("route", "owner").agg(
        F.count(F.lit(1)).alias("n_workouts"),
        F.max("pace_kmh").alias("best_pace_kmh"),
        F.min_by(F.col("training_id"), F.when(F.col("pace_kmh").isNotNull(), best_key)).alias("best_id"),
    )
    return agg.select(
        "route",
        "owner",
        "n_workouts",
        "best_pace_kmh",
        F.when(F.col("best_pace_kmh").isNotNull(), F.col("best_id")).alias("best_training_id"),
    )


def waypoint_pass_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last pass of every workout (with a header) at every waypoint."""
    pts = with_header_only(training_data(spark, data_dir), training(spark, data_dir))
    return rt.waypoint_pass_times(pts, read_table(spark, data_dir, "waypoints"))


# ---------------------------------------------------------------------------
# The same queries in plain SQL, with existential subqueries over the point
# table in place of the per-workout flag aggregates.

_SUMMARIES = TRAINING_INFO_SQL.replace("FROM s ORDER BY start_time, training_id", "FROM s")
_VIEW_COLS = "duration_s, distance, pace_kmh, start_time, end_time, start_location, end_location, training_id"


def _near(name: str, negate: bool = False) -> str:
    lat, lon, radius = {
        "mirabello": (rt.MIRABELLO[1], rt.MIRABELLO[2], rt.MIRABELLO[3]),
        "tamoil": (rt.TAMOIL[1], rt.TAMOIL[2], rt.TAMOIL[3]),
        "arcore": (rt.ARCORE_ROUNDABOUT[1], rt.ARCORE_ROUNDABOUT[2], rt.ARCORE_ROUNDABOUT[3]),
        "monticello": (rt.MONTICELLO_FOUNTAIN[1], rt.MONTICELLO_FOUNTAIN[2], rt.MONTICELLO_FOUNTAIN[3]),
    }[name]
    cond = f"{_dist('td.lat', 'td.lon', repr(lat), repr(lon))} <= {radius!r}"
    if negate:
        cond = f"NOT ({cond})"
    return f"training_id IN (SELECT td.training_id FROM training_data td WHERE {cond})"


PARCO_MONZA_CLASSICO_SQL = f"""
WITH ti AS ({_SUMMARIES})
SELECT {_VIEW_COLS} FROM ti
WHERE distance < 31 AND {_near('mirabello')} AND {_near('tamoil', negate=True)}"""

PARCO_MONZA_AVOID_SQL = f"""
WITH ti AS ({_SUMMARIES})
SELECT {_VIEW_COLS} FROM ti
WHERE distance < 31 AND {_near('mirabello')} AND NOT {_near('tamoil')}"""

ARCORE_SQL = f"""
WITH ti AS ({_SUMMARIES})
SELECT {_VIEW_COLS} FROM ti
WHERE distance < 42 AND end_location = 'Bicocca' AND {_near('tamoil')} AND {_near('arcore')}"""

MONTICELLO_SQL = f"""
WITH ti AS ({_SUMMARIES})
SELECT {_VIEW_COLS} FROM ti
WHERE distance < 61 AND end_location = 'Bicocca' AND {_near('tamoil')} AND {_near('arcore')}
  AND {_near('monticello')}"""

_WP_DIST = _dist("p.lat", "p.lon", "w.lat", "w.lon")

MATCH_ROUTES_SQL = f"""
WITH ti AS ({_SUMMARIES}),
rules AS (SELECT DISTINCT route, lat, lon, radius_m, mode FROM waypoints),
cand AS (
  SELECT r.route, ti.* FROM ti JOIN routes r
    ON ti.distance < r.max_km AND (r.end_location IS NULL OR r.end_location = ti.end_location))
SELECT route, training_id, duration_s, distance, pace_kmh, start_time, end_time, start_location, end_location
FROM cand c
WHERE NOT EXISTS (
  SELECT 1 FROM rules w WHERE w.route = c.route AND NOT (
    CASE w.mode
      WHEN 'pass' THEN EXISTS (SELECT 1 FROM training_data p WHERE p.training_id = c.training_id
                                 AND {_WP_DIST} <= w.radius_m)
      WHEN 'away' THEN EXISTS (SELECT 1 FROM training_data p WHERE p.training_id = c.training_id
                                 AND {_WP_DIST} > w.radius_m)
      WHEN 'avoid' THEN NOT EXISTS (SELECT 1 FROM training_data p WHERE p.training_id = c.training_id
                                 AND {_WP_DIST} <= w.radius_m)
      ELSE false END))"""

ROUTE_OWNER_BESTS_SQL = f"""
WITH m AS ({MATCH_ROUTES_SQL}),
o AS (SELECT m.*, h.owner FROM m JOIN training h ON h.id = m.training_id),
r AS (SELECT o.*, row_number() OVER (PARTITION BY route, owner
        ORDER BY pace_kmh DESC NULLS LAST, start_time, training_id) AS rn FROM o)
SELECT route, owner, count(*) AS n_workouts, max(pace_kmh) AS best_pace_kmh,
  max(CASE WHEN rn = 1 AND pace_kmh IS NOT NULL THEN training_id END) AS best_training_id
FROM r GROUP BY route, owner"""

WAYPOINT_PASS_TIMES_SQL = f"""
WITH w AS (SELECT DISTINCT name, lat, lon, radius_m FROM waypoints),
p AS (SELECT DISTINCT training_id, track_no, segment_no, point_no, t, lat, lon FROM training_data
      WHERE training_id IN (SELECT id FROM training))
SELECT p.training_id, w.name, w.lat, w.lon, w.radius_m, min(p.t) AS first_t, max(p.t) AS last_t,
  count(*) AS n_points
FROM p JOIN w ON {_WP_DIST} <= w.radius_m
GROUP BY p.training_id, w.name, w.lat, w.lon, w.radius_m"""


def route_split_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split times of matched routes: for every (route, workout) match, its pass
    waypoints in the order the workout first reached them, with the seconds
    since the previous waypoint (the first one: since the workout's start)."""
    matches = match_routes(spark, data_dir).select("route", "training_id", "start_time")
    rules = (
        read_table(spark, data_dir, "waypoints")
        .where(F.col("mode") == "pass")
        .select("route", "name", "lat", "lon", "radius_m")
        .dropDuplicates()
    )
    passes = waypoint_pass_times(spark, data_dir).select("training_id", "name", "lat", "lon", "radius_m", "first_t")
    j = matches.join(rules, "route").join(passes, ["training_id", "name", "lat", "lon", "radius_m"])
    w = Window.partitionBy("route", "training_id").orderBy("first_t", "name", "lat", "lon", "radius_m")
    prev = F.coalesce(F.lag("first_t").over(w), F.col("start_time"))
    return j.select(
        "route",
        "training_id",
        F.row_number().over(w).alias("seq"),
        "name",
        "first_t",
        ((F.unix_micros("first_t") - F.unix_micros(prev)) / 1e6).alias("split_s"),
    )


ROUTE_SPLIT_TIMES_SQL = f"""
WITH m AS ({MATCH_ROUTES_SQL}),
p AS ({WAYPOINT_PASS_TIMES_SQL}),
r AS (SELECT DISTINCT route, name, lat, lon, radius_m FROM waypoints WHERE mode = 'pass'),
j AS (SELECT m.route, m.training_id, m.start_time, r.name, r.lat, r.lon, r.radius_m, p.first_t
      FROM m JOIN r ON r.route = m.route
      JOIN p ON p.training_id = m.training_id AND p.name = r.name AND p.lat = r.lat AND p.lon = r.lon
            AND p.radius_m = r.radius_m)
SELECT route, training_id, row_number() OVER w AS seq, name, first_t,
  (epoch_us(first_t) - epoch_us(coalesce(lag(first_t) OVER w, start_time))) / 1000000.0 AS split_s
FROM j WINDOW w AS (PARTITION BY route, training_id ORDER BY first_t, name, lat, lon, radius_m)"""
