"""Geodesic distance, radius tests and place names as native Column expressions.

Distances are WGS84 metres computed from the ellipsoid's radii of curvature at
the mid-latitude of the two points:

    w = 1 - e2 * sin(phi)^2
    M = a (1 - e2) / w^1.5        (meridional radius)
    N = a / sqrt(w)               (prime-vertical radius)
    d = sqrt((M * dlat)^2 + (N * cos(phi) * dlon)^2)

with angles in radians and ``dlon`` wrapped to [-180, 180] degrees. Against
Vincenty's inverse formula the error is below a millimetre up to a few
kilometres, which is the range of every radius used here; it is not meant for
polar or continental distances. Everything stays inside the JVM, so the
expressions take part in whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1.0 / 298.257223563
WGS84_E2 = WGS84_F * (2.0 - WGS84_F)

# Lower bounds of the metres per degree of latitude and of longitude at the
# equator; used for conservative bounding boxes around a circle.
M_PER_DEG_LAT_MIN = WGS84_A * (1.0 - WGS84_E2) * math.pi / 180.0
M_PER_DEG_LON_EQ = WGS84_A * math.pi / 180.0

# The six built-in place fences of the workout summaries, in priority order:
# (name, latitude, longitude, radius in metres). The first fence that
# contains a point names it; otherwise the place is 'unknown'.
BUILTIN_FENCES = [
    ("Bicocca", 45.516114, 9.216108, 1000.0),
    ("Villanova", 45.058302, 11.644477, 2000.0),
    ("Boara", 45.106055, 11.794563, 2000.0),
    ("Trezzo sull` Adda", 45.610874, 9.522227, 2000.0),
    ("Sovico", 45.645741, 9.265780, 2000.0),
    ("Monza", 45.588173, 9.275549, 3000.0),
]

UNKNOWN_PLACE = "unknown"


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def _sql_operand(x) -> str | None:
    """SQL text of a column name (dots select struct fields) or a number; None otherwise."""
    if isinstance(x, bool):
        return None
    if isinstance(x, (int, float)):
        return f"CAST({float(x)!r} AS DOUBLE)"
    if isinstance(x, str) and x and all(part.replace("_", "a").isalnum() for part in x.split(".")):
        return ".".join(f"`{part}`" for part in x.split("."))
    return None


def _geodesic_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    phi = f"radians(({lat1} + {lat2}) / 2.0D)"
    w = f"(1.0D - {WGS84_E2!r}D * sin({phi}) * sin({phi}))"
    d = f"({lon2} - {lon1})"
    dlon = f"(CASE WHEN {d} > 180.0D THEN {d} - 360.0D WHEN {d} < -180.0D THEN {d} + 360.0D ELSE {d} END)"
    m = f"({WGS84_A * (1.0 - WGS84_E2)!r}D / pow({w}, 1.5D))"
    n = f"({WGS84_A!r}D / sqrt({w}))"
    return f"sqrt(pow({m} * radians({lat2} - {lat1}), 2) + pow({n} * cos({phi}) * radians({dlon}), 2))"


def geodesic_m(lat1, lon1, lat2, lon2) -> Column:
    """Distance in metres between two WGS84 positions given in degrees.

    Arguments are column names, numbers or Columns. With names and numbers the
    expression is built from SQL text, which keeps plan construction cheap
    when a query needs many distances.
    """
    ops = [_sql_operand(x) for x in (lat1, lon1, lat2, lon2)]
    if all(o is not None for o in ops):
        return F.expr(_geodesic_sql(*ops))
    lat1, lon1, lat2, lon2 = _col(lat1), _col(lon1), _col(lat2), _col(lon2)
    phi = F.radians((lat1 + lat2) / 2.0)
    dlat = F.radians(lat2 - lat1)
    dlon_deg = lon2 - lon1
    dlon_deg = (
        F.when(dlon_deg > 180.0, dlon_deg - 360.0)
        .when(dlon_deg < -180.0, dlon_deg + 360.0)
        .otherwise(dlon_deg)
    )
    dlon = F.radians(dlon_deg)
    sin_phi = F.sin(phi)
    w = F.lit(1.0) - F.lit(WGS84_E2) * sin_phi * sin_phi
    m = F.lit(WGS84_A * (1.0 - WGS84_E2)) / F.pow(w, 1.5)
    n = F.lit(WGS84_A) / F.sqrt(w)
    return F.sqrt(F.pow(m * dlat, 2) + F.pow(n * F.cos(phi) * dlon, 2))


def lat_reach_deg(radius_m: float) -> float:
    """Largest latitude difference, in degrees, of two points ``radius_m`` apart."""
    return radius_m / M_PER_DEG_LAT_MIN * 1.001 + 1e-9


def lon_reach_deg(lat: float, radius_m: float) -> float | None:
    """Largest longitude difference of two points ``radius_m`` apart near ``lat``.

    None when the circle comes too close to a pole to bound it.
    """
    top = abs(lat) + lat_reach_deg(radius_m)
    if top >= 89.0:
        return None
    return radius_m / (M_PER_DEG_LON_EQ * math.cos(math.radians(top))) * 1.001 + 1e-9


#: Latitude from which a longitude no longer narrows a search: a whole row of grid cells there is one cell.
POLAR_LAT = 89.0


def lon_reach(lat: Column, dlat: Column, radius_m: Column) -> Column:
    """Longitude difference, in degrees, that covers all points within ``radius_m`` outside the polar rows.

    ``dlat`` is the reach in latitude. 0 when every row in reach is polar, 180 when the reach
    takes in both a pole and rows that aren't polar.
    """
    top = F.abs(lat) + dlat
    plain = radius_m / (F.lit(M_PER_DEG_LON_EQ) * F.cos(F.radians(F.least(top, F.lit(89.9))))) * 1.001 + F.lit(1e-9)
    return (
        F.when(F.abs(lat) - dlat >= POLAR_LAT, F.lit(0.0))
        .when(top >= 89.9, F.lit(180.0))
        .otherwise(F.least(plain, F.lit(180.0)))
    )


def lon_key(lat_cell: Column, lon_cell: Column, cells_per_degree: float) -> Column:
    """The longitude part of a grid cell's key: the wrapped cell number, or 0 in a polar row."""
    half = round(180 * cells_per_degree)
    edge = F.lit(POLAR_LAT * cells_per_degree)
    wrapped = F.pmod(lon_cell + F.lit(half), F.lit(2 * half)) - F.lit(half)
    return F.when((lat_cell + 1 > edge) | (lat_cell < -edge), F.lit(0).cast("long")).otherwise(wrapped.cast("long"))


def near_box(lat, lon, centre_lat: float, centre_lon: float, radius_m: float) -> Column:
    """Plain latitude/longitude bounds that contain every point within the radius.

    Comparisons on raw columns reach the Parquet scan as pushed filters, so a
    radius query skips row groups before any trigonometry runs.
    """
    lat, lon = _col(lat), _col(lon)
    dlat = lat_reach_deg(radius_m)
    cond = lat.between(centre_lat - dlat, centre_lat + dlat)
    dlon = lon_reach_deg(centre_lat, radius_m)
    if dlon is not None and abs(centre_lon) + dlon < 180.0:
        cond = cond & lon.between(centre_lon - dlon, centre_lon + dlon)
    return cond


def within(lat, lon, centre_lat: float, centre_lon: float, radius_m: float) -> Column:
    """True when the point lies within ``radius_m`` metres of the centre, inclusive."""
    return near_box(lat, lon, centre_lat, centre_lon, radius_m) & (
        geodesic_m(lat, lon, centre_lat, centre_lon) <= radius_m
    )


def fence_name(lat, lon, fences=BUILTIN_FENCES, legacy_axes: bool = False) -> Column:
    """Name of the first fence containing the point, else 'unknown'.

    With ``legacy_axes`` both the point and every centre are read with
    latitude and longitude exchanged before measuring, which reproduces place
    names stored by databases that wrote positions latitude first.
    """
    expr = None
    for name, flat, flon, radius in fences:
        if legacy_axes:
            cond = geodesic_m(lon, lat, flon, flat) <= radius
        else:
            cond = within(lat, lon, flat, flon, radius)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(UNKNOWN_PLACE))


def cell_index(coord, cells_per_degree: float) -> Column:
    """Grid cell number of a coordinate: floor(coord * cells_per_degree)."""
    return F.floor(_col(coord) * float(cells_per_degree)).cast("long")
