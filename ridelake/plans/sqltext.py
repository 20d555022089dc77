"""Text builders for the plain-SQL statements of the queries.

The same ellipsoidal distance and fence chain as ``ridelake.functions.geo``,
spelled out as SQL text so that a query can be stated in portable SQL (for
example to check a DataFrame job against an independent SQL engine).
"""

from __future__ import annotations

from ridelake.functions.geo import BUILTIN_FENCES, WGS84_A, WGS84_E2


def dist_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """SQL expression for the geodesic distance in metres."""
    phi = f"radians(({lat1} + {lat2}) / 2.0)"
    w = f"(1.0 - {WGS84_E2!r} * sin({phi}) * sin({phi}))"
    dlon = (
        f"(CASE WHEN ({lon2} - {lon1}) > 180.0 THEN ({lon2} - {lon1}) - 360.0 "
        f"WHEN ({lon2} - {lon1}) < -180.0 THEN ({lon2} - {lon1}) + 360.0 ELSE ({lon2} - {lon1}) END)"
    )
    m = f"({WGS84_A * (1.0 - WGS84_E2)!r} / pow({w}, 1.5))"
    n = f"({WGS84_A!r} / sqrt({w}))"
    return (
        f"sqrt(pow({m} * radians({lat2} - {lat1}), 2) + pow({n} * cos({phi}) * radians({dlon}), 2))"
    )


def fence_case_sql(lat: str, lon: str, legacy_axes: bool = False) -> str:
    """SQL CASE naming the first built-in fence containing the point."""
    parts = []
    for name, flat, flon, radius in BUILTIN_FENCES:
        if legacy_axes:
            d = dist_sql(lon, lat, repr(flon), repr(flat))
        else:
            d = dist_sql(lat, lon, repr(flat), repr(flon))
        quoted = name.replace("'", "''")
        parts.append(f"WHEN {d} <= {radius!r} THEN '{quoted}'")
    return "CASE " + " ".join(parts) + " ELSE 'unknown' END"
