"""Edge cases of the summary, route, place and store rules on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ridelake.functions.geo import geodesic_m
from ridelake.plans import routes as R
from ridelake.sources.tables import TRAINING, TRAINING_DATA

T0 = dt.datetime(2024, 5, 1, 8, 0, 0)


def header(tid, owner="ann@x.org", moving_distance=1000.0):
    return (tid, owner, f"workout-{tid}.gpx", "cycling", "ride", 0.0, 0.0, moving_distance, 0.0, "{}")


def point(tid, n, lat, lon, sec, seg=0, ele=100.0):
    return (tid, 0, seg, n, T0 + dt.timedelta(seconds=sec), lat, lon, None, ele)


def write_tables(spark, folder, headers, points, **extra):
    spark.createDataFrame(headers, TRAINING).write.parquet(os.path.join(folder, "training.parquet"))
    spark.createDataFrame(points, TRAINING_DATA).write.parquet(os.path.join(folder, "training_data.parquet"))
    for name, (rows, schema) in extra.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize(
    "lat,lon,true_m,swapped_m",
    [
        (45.516114, 9.226108, 781.36, 1106.03),
        (45.525164, 9.216108, 1005.83, 994.52),
        (45.525014, 9.216108, 989.16, 978.04),
        (45.516114, 9.229108, 1015.76, 1437.84),
    ],
)
def test_distance_against_vincenty(spark, lat, lon, true_m, swapped_m):
    c = (45.516114, 9.216108)
    row = spark.range(1).select(
        geodesic_m(F.lit(lat), F.lit(lon), F.lit(c[0]), F.lit(c[1])).alias("d"),
        geodesic_m(F.lit(lon), F.lit(lat), F.lit(c[1]), F.lit(c[0])).alias("s"),
    ).first()
    assert row.d == pytest.approx(true_m, abs=0.01)
    assert row.s == pytest.approx(swapped_m, abs=0.01)


def test_route_cap_and_waypoint_modes(spark, scratch):
    mirabello = (45.607115, 9.283687)
    tamoil = (45.622779, 9.276274)
    pts = [
        point("park", 0, *mirabello, 0), point("park", 1, 45.60, 9.28, 60),
        point("both", 0, *mirabello, 0), point("both", 1, *tamoil, 60),
        point("long", 0, *mirabello, 0), point("long", 1, 45.60, 9.28, 60),
    ]
    folder = write_tables(
        spark, scratch,
        [header("park", moving_distance=30994.0), header("both", moving_distance=20000.0),
         header("long", moving_distance=30995.0)],
        pts,
    )
    classico = {r.training_id for r in R.parco_monza_classico(spark, folder).collect()}
    avoid = {r.training_id for r in R.parco_monza_avoid(spark, folder).collect()}
    # 30.995 km rounds to 31.00, which fails the strict cap.
    assert classico == {"park", "both"}
    assert avoid == {"park"}
