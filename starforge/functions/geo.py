"""Points, grid cells and the service-area box."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Service area: longitude -74.30 to -73.60, latitude 40.45 to 41.05, bounds included.
SERVICE_BOX = {"lon_min": -74.30, "lon_max": -73.60, "lat_min": 40.45, "lat_max": 41.05}

# Micro-degrees per grid step: a 0.01-degree cell is 10,000 micro-degrees.
MICRODEGREES_PER_CELL = 10_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wkt_point(lon: Column | str, lat: Column | str) -> Column:
    """'POINT(lon lat)' with six decimals each; null if either is null.

    Adding 0.0 turns a negative zero into zero, so (0, 0) never prints a minus.
    """
    x, y = _col(lon), _col(lat)
    return F.when(
        x.isNotNull() & y.isNotNull(),
        F.format_string("POINT(%.6f %.6f)", x + F.lit(0.0), y + F.lit(0.0)),
    )


def grid_cell(coord: Column | str) -> Column:
    """The 0.01-degree band of a coordinate: floor(round(v * 1e6) / 10000),
    computed on whole micro-degrees."""
    micro = F.round(_col(coord) * F.lit(1_000_000.0)).try_cast("bigint")
    return F.floor(micro / F.lit(MICRODEGREES_PER_CELL)).cast("bigint")


def is_zero_point(lon: Column | str, lat: Column | str) -> Column:
    """True when both coordinates equal 0; false when either is null."""
    x, y = _col(lon), _col(lat)
    return F.coalesce((x == 0) & (y == 0), F.lit(False))


def in_service_box(lon: Column | str, lat: Column | str) -> Column:
    x, y = _col(lon), _col(lat)
    return (
        x.between(SERVICE_BOX["lon_min"], SERVICE_BOX["lon_max"])
        & y.between(SERVICE_BOX["lat_min"], SERVICE_BOX["lat_max"])
    )
