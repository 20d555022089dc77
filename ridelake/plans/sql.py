"""Plain-SQL access: the place-name function and the summary views.

``register_sql_surface`` makes ``geodesic_m(lat1, lon1, lat2, lon2)`` and
``resolve_geo_location(lat, lon)`` temporary SQL functions (SQL-bodied, so
they run inside the JVM like any built-in expression) and registers ``training``, ``training_data``,
``training_info`` and the four route presets as temporary views of the
session. Analysts can then write, for example::

    SELECT * FROM monticello ORDER BY pace_kmh DESC
    SELECT resolve_geo_location(lat, lon) AS place, count(*) FROM training_data GROUP BY 1
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import routes as rt
from ridelake.operators import summary as sm
from ridelake.functions.geo import BUILTIN_FENCES
from ridelake.plans.sqltext import dist_sql
from ridelake.sources.tables import training, training_data

DISTANCE_FUNCTION_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION geodesic_m(lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE) "
    "RETURNS DOUBLE RETURN " + dist_sql("lat1", "lon1", "lat2", "lon2")
)

PLACE_FUNCTION_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION resolve_geo_location(lat DOUBLE, lon DOUBLE) RETURNS STRING RETURN CASE "
    + " ".join(
        f"WHEN geodesic_m(lat, lon, {flat!r}, {flon!r}) <= {radius!r} THEN '{name}'"
        for name, flat, flon, radius in BUILTIN_FENCES
    )
    + " ELSE 'unknown' END"
)

VIEWS = ["training_info", "parco_monza_classico", "parco_monza_avoid", "arcore", "monticello", "workout_routes"]


def register_sql_surface(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the place-name function and the stored tables and summary views."""
    tr = training(spark, data_dir)
    pts = training_data(spark, data_dir)
    tr.createOrReplaceTempView("training")
    pts.createOrReplaceTempView("training_data")
    spark.sql(DISTANCE_FUNCTION_SQL)
    spark.sql(PLACE_FUNCTION_SQL)
    sm.training_info(tr, pts).createOrReplaceTempView("training_info")
    for preset in rt.PRESETS:
        rt.preset_route(tr, pts, preset).createOrReplaceTempView(preset)
    rt.preset_memberships(tr, pts).createOrReplaceTempView("workout_routes")
    return ["training", "training_data", *VIEWS]


WORKOUT_ROUTES_SQL = """
SELECT training_id, start_time, start_location, end_location, distance, pace_kmh,
       parco_monza_classico, parco_monza_avoid, arcore, monticello
FROM workout_routes"""


def sql_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL surface and query it: each summary with its preset route
    memberships (all presets from one pass over the points)."""
    register_sql_surface(spark, data_dir)
    return spark.sql(WORKOUT_ROUTES_SQL)
