"""Column expressions used by the trip model.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from starforge.functions.codes import PAYMENT_TYPE_NAMES, RATE_CODE_NAMES, decode, is_listed_code
from starforge.functions.geo import SERVICE_BOX, grid_cell, in_service_box, is_zero_point, wkt_point
from starforge.functions.money import cents
from starforge.functions.time import (
    day_of_month,
    duration_seconds,
    hour_of_day,
    month_of_year,
    parse_wallclock,
    parse_wallclock_lenient,
    weekday_monday0,
    year_of,
)

__all__ = [
    "PAYMENT_TYPE_NAMES",
    "RATE_CODE_NAMES",
    "SERVICE_BOX",
    "cents",
    "day_of_month",
    "decode",
    "duration_seconds",
    "grid_cell",
    "hour_of_day",
    "in_service_box",
    "is_listed_code",
    "is_zero_point",
    "month_of_year",
    "parse_wallclock",
    "parse_wallclock_lenient",
    "weekday_monday0",
    "wkt_point",
    "year_of",
]
