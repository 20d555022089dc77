"""Routes that are ridden again and again: workouts that cross mostly the same ground.

Two workouts are alike when the map cells they share are four fifths of the cells of both. Such
a pair always shares one of the few rarest cells of either, so workouts meet by these only and
the pairs that meet are compared exactly. Workouts with the same cells are one from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.geo import cell_index
from ridelake.operators.components import connected_components
from ridelake.operators.sequence import number_rows
from ridelake.session import stored


def cell_sets(points: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """``training_id``, and ``cells``: the numbers of its distinct map cells, rarest first."""
    visits = points.select(
        "training_id", cell_index("lat", cells_per_degree).alias("cell_lat"), cell_index("lon", cells_per_degree).alias("cell_lon")
    ).distinct()
    visits = stored(visits, "visits")
    often = visits.groupBy("cell_lat", "cell_lon").agg(F.count("*").alias("n"))
    numbers = number_rows(often, [], ["n", "cell_lat", "cell_lon"], "cell", keep=["cell_lat", "cell_lon"])
    return visits.join(numbers, ["cell_lat", "cell_lon"]).groupBy("training_id").agg(F.sort_array(F.collect_list("cell")).alias("cells"))


def similar_sets(sets: DataFrame, num: int = 4, den: int = 5) -> DataFrame:
    """(``src``, ``dst``): every two sets that share at least ``num / den`` of the cells of both.

    ``sets`` has ``id`` (unique) and ``cells`` (different from those of all others), sorted by a common order, best from rare to common.
    """
    size = F.size("cells").alias("size")
    # A set shares at least num / den of its own cells with any other it is alike with, so of its first
    # cells one more than the rest is among the shared. Sets so small that one more cell makes them unlike have no such pair.
    first = F.expr(f"size(cells) - cast(ceil(size(cells) * {num} / {den}) as int) + 1")
    able = sets.where(F.floor(F.size("cells") * den / num) > F.size("cells"))
    heads = able.select("id", size, F.posexplode(F.slice("cells", F.lit(1), first)).alias("at", "cell"))
    a, b = heads.alias("a"), heads.alias("b")
    # After a shared cell at these places, no more than the shorter rest can be shared.
    most = F.expr("least(a.at, b.at) + 1 + least(a.size - a.at, b.size - b.at) - 1")
    enough = most * (num + den) >= num * (F.col("a.size") + F.col("b.size"))
    met = a.join(b, (F.col("a.cell") == F.col("b.cell")) & (F.col("a.id") < F.col("b.id")) & enough)
    pairs = met.select(F.col("a.id").alias("src"), F.col("b.id").alias("dst")).distinct()
    for end in ("src", "dst"):
        pairs = pairs.join(able.select(F.col("id").alias(end), F.col("cells").alias(f"{end}_cells")), end)
    shared = F.size(F.array_intersect("src_cells", "dst_cells"))
    both = F.size("src_cells") + F.size("dst_cells")
    return pairs.where(shared * (num + den) >= num * both).select("src", "dst")


def recurring_routes(points: DataFrame, headers: DataFrame) -> DataFrame:
    """Workouts that share a route with another: ``route_id`` is the least workout id of the route.

    ``points`` are those of workouts in ``headers``. A route is a set of workouts linked by likeness, directly or through others.
    """
    sets = cell_sets(points).withColumn("content", F.sha2(F.array_join("cells", ","), 256))
    sets = stored(sets, "cell_sets")
    same = sets.groupBy("content").agg(F.min("training_id").alias("id"))
    distinct = sets.join(same.select(F.col("id").alias("training_id")), "training_id", "left_semi").select(F.col("training_id").alias("id"), "cells")
    labels = connected_components(similar_sets(distinct)).select(F.col("vertex").alias("id"), "label")
    named = same.join(labels, "id", "left").select("content", F.coalesce("label", "id").alias("route_id"))
    members = sets.select("training_id", "content").join(named, "content")
    members = members.join(headers.select(F.col("id").alias("training_id"), "owner"), "training_id")
    routes = members.groupBy("route_id").agg(F.count("*").alias("n_workouts"), F.countDistinct("owner").alias("n_owners"))
    return members.join(routes.where("n_workouts > 1"), "route_id").select("training_id", "route_id", "n_workouts", "n_owners")
