"""Explored map tiles: how many an owner has visited, and the largest square and area without gaps.

Squares are found for all owners at once by doubling: a square of side 2k is full when the
squares of side k at its four corners are. A tile with a full square votes for the corners of
the larger squares it may belong to, and four votes make one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.components import connected_components
from ridelake.session import stored

ZOOM = 14
_TILE = ["owner", "x", "y"]


def visited_tiles(points: DataFrame, zoom: int = ZOOM) -> DataFrame:
    """Distinct ``owner``, ``x`` and ``y`` of the tiles that hold a point; points off the map are left out."""
    n = 2**zoom
    phi = F.radians("lat")
    x = F.floor((F.col("lon") + 180) / 360 * n)
    y = F.floor((1 - F.log(F.tan(phi) + 1 / F.cos(phi)) / F.lit(math.pi)) / 2 * n)
    on_map = (F.abs("lat") < 90) & F.col("x").between(0, n - 1) & F.col("y").between(0, n - 1)
    return points.select("owner", "lat", x.alias("x"), y.alias("y")).where(on_map).select(_TILE).distinct()


def _votes(tiles: DataFrame, places: list[tuple[Column | int, Column | int]], keep: list[str]) -> DataFrame:
    """The tiles that all tiles at the given places before them vote for."""
    options = F.array(*[F.struct((F.col("x") - dx).alias("x"), (F.col("y") - dy).alias("y")) for dx, dy in places])
    votes = tiles.select("owner", *keep, F.inline(options)).groupBy("owner", "x", "y", *keep).agg(F.count("*").alias("n"))
    return votes.where(F.col("n") == len(places)).drop("n")


def largest_squares(tiles: DataFrame) -> DataFrame:
    """``owner`` and ``max_square``, the side of the largest square of visited tiles."""
    full, step = stored(tiles.withColumn("side", F.lit(1).cast("bigint")), "squares"), 1
    doubled = [full]
    while not full.isEmpty():
        k = F.col("side")
        full = stored(_votes(full, [(0, 0), (k, 0), (0, k), (k, k)], ["side"]).withColumn("side", k * 2), "squares")
        doubled.append(full)
        step *= 2
    # Each owner goes on from their own largest square of a doubled side, by ever smaller steps.
    best = doubled[0]
    for larger in doubled[1:-1]:
        best = larger.unionByName(best.join(larger.select("owner").distinct(), "owner", "left_anti"))
    best = stored(best, "squares")
    while step > 1:
        step //= 2
        able = best.where(F.col("side") > step)
        grown = _votes(able, [(0, 0), (step, 0), (0, step), (step, step)], ["side"]).withColumn("side", F.col("side") + step)
        grown = stored(grown, "squares")
        best = stored(grown.unionByName(best.join(grown.select("owner").distinct(), "owner", "left_anti")), "squares")
    return best.groupBy("owner").agg(F.max("side").alias("max_square"))


def largest_clusters(tiles: DataFrame) -> DataFrame:
    """``owner`` and ``max_cluster``, the most tiles, connected through shared edges, whose four neighbours are visited too."""
    inner = _votes(tiles, [(0, 0), (1, 0), (-1, 0), (0, 1), (0, -1)], [])
    inner = stored(inner.withColumn("id", F.monotonically_increasing_id()), "inner_tiles")
    sides = [inner.select("owner", (F.col("x") - dx).alias("x"), (F.col("y") - dy).alias("y"), F.col("id").alias("dst")) for dx, dy in ((1, 0), (0, 1))]
    labels = connected_components(inner.join(sides[0].unionByName(sides[1]), _TILE).select(F.col("id").alias("src"), "dst"))
    sizes = inner.join(labels, inner["id"] == labels["vertex"], "left").groupBy("owner", F.coalesce("label", "id").alias("area")).agg(F.count("*").alias("n"))
    return sizes.groupBy("owner").agg(F.max("n").alias("max_cluster"))


def explored(points: DataFrame) -> DataFrame:
    """One row per owner with a visited tile; ``points`` has ``owner``, ``lat`` and ``lon``."""
    tiles = stored(visited_tiles(points), "tiles")
    counts = tiles.groupBy("owner").agg(F.count("*").alias("n_tiles"))
    found = counts.join(largest_squares(tiles), "owner").join(largest_clusters(tiles), "owner", "left")
    return found.select("owner", "n_tiles", "max_square", F.coalesce("max_cluster", F.lit(0)).alias("max_cluster"))
