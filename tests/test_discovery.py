"""Recurring routes, best efforts and explored tiles against plain searches over the same points."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import duckdb
import pytest

from ridelake.operators import efforts, recurring, tiles
from ridelake.plans import discovery
from tests.conftest import data_root


def track_points(folder: str) -> list[tuple]:
    """Distinct points with a header: (training_id, owner, segment, point_no, microseconds, lat, lon), in order."""
    at = os.path.join(data_root(), folder)
    return duckdb.sql(f"""
        select distinct d.training_id, h.owner, (track_no, segment_no)::varchar, point_no, epoch_us(t), lat, lon, track_no, segment_no
        from '{at}/training_data.parquet' d join '{at}/training.parquet' h on h.id = d.training_id
        order by 1, track_no, segment_no, point_no""").fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recurring_routes_equal_all_pairs(spark, folder):
    cells, owner = defaultdict(set), {}
    for w, o, _, _, _, lat, lon, *_ in track_points(folder):
        cells[w].add((math.floor(lat * 100), math.floor(lon * 100)))
        owner[w] = o
    ids, group = sorted(cells), {}
    for w in ids:
        alike = {group[v] for v in group if 5 * len(cells[w] & cells[v]) >= 4 * len(cells[w] | cells[v])}
        for v in group:
            if group[v] in alike:
                group[v] = min(alike)
        group[w] = min(alike, default=w)
    members = defaultdict(list)
    for w, g in group.items():
        members[g].append(w)
    want = {(w, g, len(m), len({owner[v] for v in m})) for g, m in members.items() if len(m) > 1 for w in m}
    got = {tuple(r) for r in discovery.recurring_routes(spark, os.path.join(data_root(), folder)).collect()}
    assert got == want and want


def test_no_alike_sets_are_missed(spark):
    sets = [(k, sorted({(k * a + b * b) % 23 for b in range(4 + k % 12)})) for k in range(120) for a in (1,)]
    sets = list({tuple(c): (k, c) for k, c in sets}.values())
    want = {(a, b) for a, x in sets for b, y in sets if a < b and 5 * len(set(x) & set(y)) >= 4 * len(set(x) | set(y))}
    got = recurring.similar_sets(spark.createDataFrame(sets, "id bigint, cells array<bigint>")).collect()
    assert {tuple(r) for r in got} == want and want


def metres(a, b) -> float:
    """Length of a step by the ellipsoid's radii at its middle."""
    e2, phi = 0.0066943799901413165, math.radians((a[0] + b[0]) / 2)
    w = 1 - e2 * math.sin(phi) ** 2
    north = 6378137.0 * (1 - e2) / w**1.5 * math.radians(b[0] - a[0])
    return math.hypot(north, 6378137.0 / math.sqrt(w) * math.cos(phi) * math.radians(b[1] - a[1]))


@pytest.mark.parametrize("block_m", [20_000.0, 200_000.0])
def test_fastest_stretches_equal_trying_every_start(spark, block_m):
    best, segment, ridden = {}, None, []
    for w, _, s, _, us, lat, lon, *_ in track_points("sf0.001"):
        if (w, s) != segment:
            segment, ridden = (w, s), []
        if ridden and us <= ridden[-1][0]:
            continue
        total = ridden[-1][1] + metres(ridden[-1][2], (lat, lon)) if ridden else 0.0
        ridden.append((us, total, (lat, lon)))
        for d in efforts.DISTANCES_KM:
            start = max((r[0] for r in ridden if r[1] <= total - 1000 * d), default=None)
            if start is not None:
                best[w, d] = min(best.get((w, d), (math.inf,)), ((us - start) / 1e6, start))
    folder = os.path.join(data_root(), "sf0.001")
    points = spark.read.parquet(f"{folder}/training_data.parquet")
    got = {(r.training_id, r.distance_km): r.seconds for r in efforts.fastest_stretches(points, block_m=block_m, block_size=64).collect()}
    assert {k: got[k] for k in best} == {k: v[0] for k, v in best.items()} and best


def test_best_stretch_is_found_without_sorting_again(spark):
    # Made up: an even ride along the equator, where many stretches take the least time, the first of them from the start.
    rows = [("w", 0, 0, n, dt.datetime(1969, 12, 31, 23, 59) + dt.timedelta(seconds=10 * n), 0.0, n / 1000) for n in range(40)]
    points = spark.createDataFrame(rows, "training_id string, track_no int, segment_no int, point_no int, t timestamp, lat double, lon double")
    found = efforts.fastest_stretches(points, distances_km=(1, 3))
    assert {tuple(r) for r in found.collect()} == {("w", 1, 90.0, rows[0][4]), ("w", 3, 270.0, rows[0][4])}
    after_windows = found._jdf.queryExecution().sparkPlan().toString().split("Window")[0]
    assert "HashAggregate" in after_windows and "SortAggregate" not in after_windows


def test_owner_ranks_share_equal_times(spark, sf0001):
    rows = discovery.best_efforts(spark, sf0001).collect()
    for r in rows:
        assert r.owner_rank == 1 + sum((x.owner, x.distance_km) == (r.owner, r.distance_km) and x.seconds < r.seconds for x in rows)


def plain_square(own: set) -> int:
    side = {}
    for x, y in sorted(own):
        side[x, y] = 1 + min(side.get((x - 1, y), 0), side.get((x, y - 1), 0), side.get((x - 1, y - 1), 0))
    return max(side.values())


def plain_cluster(own: set) -> int:
    inner, most = {(x, y) for x, y in own if {(x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)} <= own}, 0
    while inner:
        todo, n = [inner.pop()], 0
        while todo:
            x, y = todo.pop()
            n += 1
            near = {(x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)} & inner
            inner -= near
            todo += near
        most = max(most, n)
    return most


def test_squares_and_clusters_equal_a_plain_search(spark):
    """Full rectangles with some tiles missing, for owners with squares of many sides."""
    made = {}
    for k, (w, h) in enumerate([(1, 1), (2, 5), (3, 3), (7, 9), (12, 11), (17, 20), (31, 33)]):
        made[f"o{k}"] = {(x, y) for x in range(w) for y in range(h)}
        made[f"p{k}"] = {(x, y) for x, y in made[f"o{k}"] if (x * 7 + y * 13) % 41}
        made[f"q{k}"] = {(x * 3, y) for x, y in made[f"o{k}"]}
    given = spark.createDataFrame([(o, x, y) for o, own in made.items() for x, y in own], "owner string, x bigint, y bigint")
    assert {r.owner: r.max_square for r in tiles.largest_squares(given).collect()} == {o: plain_square(own) for o, own in made.items() if own}
    assert {r.owner: r.max_cluster for r in tiles.largest_clusters(given).collect()} == {o: n for o, own in made.items() if (n := plain_cluster(own))}


def test_explored_tiles_of_stored_tracks(spark, sf001):
    own = defaultdict(set)
    for _, o, _, _, _, lat, lon, *_ in track_points("sf0.01"):
        phi = math.radians(lat)
        own[o].add((math.floor((lon + 180) / 360 * 16384), math.floor((1 - math.log(math.tan(phi) + 1 / math.cos(phi)) / math.pi) / 2 * 16384)))
    got = {tuple(r) for r in discovery.explorer_tiles(spark, sf001).collect()}
    assert got == {(o, len(t), plain_square(t), plain_cluster(t)) for o, t in own.items()}
