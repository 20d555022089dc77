"""Route recognition: workouts that pass (or avoid) waypoints, under a distance cap.

A route rule is a distance cap on the rounded distance (strict), an optional
end place and a set of waypoints, each with a mode:

- ``pass``: some recorded point lies within the radius;
- ``away``: some recorded point lies farther than the radius;
- ``avoid``: no recorded point lies within the radius.

Only recorded points count (not the lines between them) and waypoint order is
ignored. Instead of self-joining the point table once per waypoint, the points
inside each circle are counted per workout. These hits lead from a waypoint to the
routes that pass it: a workout is looked at for a route only if it has hits at it, and
matches when it has hit as many of the route's waypoints as the route passes. Because repeated point rows are exact copies, "some point outside"
is the same as "fewer rows inside than rows in total".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.geo import within
from ridelake.operators.spatial import points_in_circles
from ridelake.operators.summary import ROUTE_VIEW_COLUMNS, SUMMARY_COLUMNS, summarize

# Waypoints of the built-in route presets: (name, latitude, longitude, radius in metres).
MIRABELLO = ("Mirabello", 45.607115, 9.283687, 20.0)
TAMOIL = ("Tamoil", 45.622779, 9.276274, 20.0)
ARCORE_ROUNDABOUT = ("Arcore roundabout", 45.631299, 9.308985, 30.0)
MONTICELLO_FOUNTAIN = ("Monticello fountain", 45.705275, 9.305889, 20.0)

# Built-in presets: distance cap (km, strict), required end place or None,
# and (waypoint, mode) rules.
PRESETS = {
    "parco_monza_classico": (31.0, None, [(MIRABELLO, "pass"), (TAMOIL, "away")]),
    "parco_monza_avoid": (31.0, None, [(MIRABELLO, "pass"), (TAMOIL, "avoid")]),
    "arcore": (42.0, "Bicocca", [(TAMOIL, "pass"), (ARCORE_ROUNDABOUT, "pass")]),
    "monticello": (
        61.0,
        "Bicocca",
        [(TAMOIL, "pass"), (ARCORE_ROUNDABOUT, "pass"), (MONTICELLO_FOUNTAIN, "pass")],
    ),
}

MODES = ("pass", "away", "avoid")


def _flag_aggs(rules, prefix: str = "__wp") -> tuple[list[Column], Column]:
    """Per-workout aggregates for fixed waypoint rules and the condition over them."""
    aggs: list[Column] = []
    cond = F.lit(True)
    for i, ((_, lat, lon, radius), mode) in enumerate(rules):
        inside = within("lat", "lon", lat, lon, radius)
        name = f"{prefix}{i}"
        if mode == "pass":
            aggs.append(F.bool_or(inside).alias(name))
            cond = cond & F.col(name)
        elif mode == "away":
            aggs.append(F.bool_or(~inside).alias(name))
            cond = cond & F.col(name)
        elif mode == "avoid":
            aggs.append(F.bool_or(inside).alias(name))
            cond = cond & ~F.col(name)
        else:
            raise ValueError(f"unknown waypoint mode {mode!r}")
    return aggs, cond


def preset_route(training: DataFrame, points: DataFrame, preset: str) -> DataFrame:
    """Summaries of the workouts matching a built-in route preset.

    The waypoint flags are computed in the same aggregation as the workout
    endpoints, so the preset reads the point table once.
    """
    max_km, end_location, rules = PRESETS[preset]
    aggs, cond = _flag_aggs(rules)
    s = summarize(training, points, extra_aggs=aggs)
    s = s.where(cond & (F.col("distance") < F.lit(max_km)))
    if end_location is not None:
        s = s.where(F.col("end_location") == F.lit(end_location))
    return s.select(*ROUTE_VIEW_COLUMNS)


def preset_memberships(training: DataFrame, points: DataFrame) -> DataFrame:
    """Every summary with one boolean column per built-in preset, all computed in
    a single aggregation over the points."""
    aggs: list[Column] = []
    conds: dict[str, Column] = {}
    for preset, (max_km, end_location, rules) in PRESETS.items():
        preset_aggs, cond = _flag_aggs(rules, prefix=f"__{preset}_")
        aggs.extend(preset_aggs)
        cond = cond & (F.col("distance") < F.lit(max_km))
        if end_location is not None:
            cond = cond & (F.col("end_location") == F.lit(end_location))
        conds[preset] = F.coalesce(cond, F.lit(False))
    s = summarize(training, points, extra_aggs=aggs)
    return s.select(*ROUTE_VIEW_COLUMNS, *[c.alias(p) for p, c in conds.items()])


def _distance_bucket(km: Column) -> Column:
    """0 below 1 km, then 1 + floor(log2(km)): a handful of buckets for any cap."""
    return F.when(km < 1.0, F.lit(0)).otherwise(F.floor(F.log2(km)).cast("int") + 1)


CIRCLE = ["lat", "lon", "radius_m"]


def waypoint_hits(points: DataFrame, waypoints: DataFrame) -> DataFrame:
    """``n_inside``, the rows of each workout inside each distinct waypoint circle, where there are any."""
    hits = points_in_circles(points.select("training_id", "lat", "lon"), waypoints.select(*CIRCLE).distinct(), CIRCLE)
    return hits.groupBy("training_id", *[F.col(f"c_{c}").alias(c) for c in CIRCLE]).agg(F.count("*").alias("n_inside"))


def match_hits(summaries: DataFrame, hits: DataFrame, routes: DataFrame, waypoints: DataFrame) -> DataFrame:
    """One row per (route, workout) where the workout satisfies the route's rule.

    ``summaries`` are workout summaries with ``n_rows``, the number of the workout's point rows; ``hits``
    are those of ``waypoint_hits``; ``routes`` (route, max_km, end_location) and ``waypoints``
    (route, name, lat, lon, radius_m, mode) the rule tables. Repeated rule rows act once. A route
    without waypoints matches on cap and end place; one with an unknown mode never matches.
    """
    rules = waypoints.select("route", *CIRCLE, "mode").distinct()
    needs = rules.groupBy("route").agg(
        F.count_if(F.col("mode") == "pass").alias("n_pass"), F.bool_and(F.coalesce(F.col("mode").isin(*MODES), F.lit(False))).alias("known")
    )
    wanted = routes.select("route", "max_km", "end_location").dropDuplicates(["route"]).join(needs, "route", "left").where(
        F.coalesce("known", F.lit(True))
    ).select("route", "max_km", F.col("end_location").alias("must_end"), F.coalesce("n_pass", F.lit(0)).alias("n_pass"))
    fits = (F.col("distance") < F.col("max_km")) & (F.col("must_end").isNull() | (F.col("end_location") == F.col("must_end")))

    passed = hits.join(rules.where("mode = 'pass'"), CIRCLE).groupBy("training_id", "route").agg(F.count("*").alias("n_pass"))
    by_hits = passed.join(wanted, ["route", "n_pass"]).join(summaries, "training_id").where(fits)
    # Routes that pass no waypoint have only cap and end place to start from. The cap is a range
    # condition; it becomes an equi-join on a log2 distance bucket, which each route has few of.
    free = wanted.where("n_pass = 0").withColumn("bucket", F.explode(F.sequence(F.lit(0), _distance_bucket(F.col("max_km")))))
    by_cap = summaries.withColumn("bucket", _distance_bucket(F.col("distance").cast("double"))).join(free, "bucket").where(fits)

    columns = ["route", *SUMMARY_COLUMNS, "n_rows"]
    found = by_hits.select(*columns).unionByName(by_cap.select(*columns))
    # All points inside an ``away`` circle, or one inside an ``avoid`` circle, breaks the rule.
    near = hits.join(rules.where("mode in ('away', 'avoid')"), CIRCLE).select("route", "training_id", "mode", "n_inside")
    broken = (F.col("f.route") == F.col("n.route")) & (F.col("f.training_id") == F.col("n.training_id")) & (
        (F.col("n.mode") == "avoid") | (F.col("n.n_inside") == F.col("f.n_rows"))
    )
    return found.alias("f").join(near.alias("n"), broken, "left_anti").select(
        "route", "training_id", "duration_s", "distance", "pace_kmh", "start_time", "end_time", "start_location", "end_location"
    )


def match_routes(training: DataFrame, points: DataFrame, routes: DataFrame, waypoints: DataFrame) -> DataFrame:
    """Every (route, workout) match of the stored workouts; see ``match_hits`` for the rule tables."""
    summaries = summarize(training, points, extra_aggs=[F.count("*").alias("n_rows")])
    return match_hits(summaries, waypoint_hits(points, waypoints), routes, waypoints)


def waypoint_pass_times(points: DataFrame, waypoints: DataFrame) -> DataFrame:
    """First and last time each workout passed each distinct waypoint circle."""
    wps = waypoints.select("name", "lat", "lon", "radius_m").dropDuplicates()
    hits = points_in_circles(
        points.select("training_id", "track_no", "segment_no", "point_no", "t", "lat", "lon"),
        wps,
        ["name", "lat", "lon", "radius_m"],
    )
    # Points are distinct by identity: repeated rows collapse after the filter,
    # where only the few points inside a circle remain.
    distinct_hits = hits.dropDuplicates(
        ["training_id", "track_no", "segment_no", "point_no", "c_name", "c_lat", "c_lon", "c_radius_m"]
    )
    return distinct_hits.groupBy("training_id", "c_name", "c_lat", "c_lon", "c_radius_m").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.count(F.lit(1)).alias("n_points")
    ).select(
        "training_id",
        F.col("c_name").alias("name"),
        F.col("c_lat").alias("lat"),
        F.col("c_lon").alias("lon"),
        F.col("c_radius_m").alias("radius_m"),
        "first_t",
        "last_t",
        "n_points",
    )
