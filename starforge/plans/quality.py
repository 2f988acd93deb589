"""Data-quality rules for trips, as boolean column expressions.

Each rule is null-safe: it is true only when the trip certainly breaks it,
so a missing value never counts as a failure unless the rule is about the
missing value itself.  The listing reports and the one-page summary share
these definitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import (
    PAYMENT_TYPE_NAMES,
    RATE_CODE_NAMES,
    cents,
    duration_seconds,
    in_service_box,
    is_listed_code,
    is_zero_point,
)
from starforge.plans.trips import DROPOFF, MONEY_COLUMNS, PICKUP

# Components that add up to total_amount.
CHARGE_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
)

# Money columns checked for negative values.
SIGNED_MONEY_COLUMNS = (*MONEY_COLUMNS, "congestion_surcharge")

SPEED_LIMIT_MPH = 100.0


def _safe(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def trip_seconds() -> Column:
    return duration_seconds(PICKUP, DROPOFF)


def parts_cents() -> Column:
    """Sum of the charge components in whole cents; a null component is 0."""
    total = None
    for c in CHARGE_COMPONENTS:
        term = F.coalesce(cents(c), F.lit(0))
        total = term if total is None else total + term
    return total


def fare_total_mismatch() -> Column:
    return _safe(
        F.col("total_amount").isNotNull()
        & F.col("fare_amount").isNotNull()
        & (cents("total_amount") != parts_cents())
    )


def negative_columns() -> Column:
    """How many money columns are below zero (nulls never count)."""
    total = None
    for c in SIGNED_MONEY_COLUMNS:
        term = F.when(F.col(c) < 0, 1).otherwise(0)
        total = term if total is None else total + term
    return total.cast("bigint")


def negative_amount() -> Column:
    return negative_columns() > 0


def dropoff_before_pickup() -> Column:
    return _safe(F.col(DROPOFF) < F.col(PICKUP))


def zero_pickup() -> Column:
    return is_zero_point("pickup_longitude", "pickup_latitude")


def zero_dropoff() -> Column:
    return is_zero_point("dropoff_longitude", "dropoff_latitude")


def zero_coordinates() -> Column:
    return zero_pickup() | zero_dropoff()


def speed_mph() -> Column:
    """Average speed for trips with both timestamps, a positive duration and a
    distance; null otherwise."""
    secs = trip_seconds()
    return F.when(
        F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull() & (secs > 0) & F.col("trip_distance").isNotNull(),
        F.col("trip_distance") / (secs / F.lit(3600.0)),
    )


def speed_over_limit() -> Column:
    return _safe(speed_mph() > SPEED_LIMIT_MPH)


def judged_point_outside(lon: str, lat: str) -> Column:
    """A point with both coordinates, not (0, 0), outside the service box."""
    judged = F.col(lon).isNotNull() & F.col(lat).isNotNull() & ~is_zero_point(lon, lat)
    return _safe(judged & ~in_service_box(lon, lat))


def outside_box() -> Column:
    return judged_point_outside("pickup_longitude", "pickup_latitude") | judged_point_outside(
        "dropoff_longitude", "dropoff_latitude"
    )


def unknown_code() -> Column:
    return ~is_listed_code("RatecodeID", RATE_CODE_NAMES) | ~is_listed_code("payment_type", PAYMENT_TYPE_NAMES)


def null_pickup() -> Column:
    return F.col(PICKUP).isNull()


def flag_cleaned(flag: str = "store_and_fwd_flag") -> Column:
    """The flag with surrounding white space removed and upper-cased, kept only
    when it is then 'Y' or 'N'."""
    v = F.upper(F.regexp_replace(F.col(flag), r"^\s+|\s+$", ""))
    return F.when(v.isin("Y", "N"), v)


def with_rule_flags(trips: DataFrame) -> DataFrame:
    """Trips with one boolean column per rule (named like the rule)."""
    return trips.select(
        "*",
        fare_total_mismatch().alias("fare_total_mismatch"),
        negative_amount().alias("negative_amount"),
        dropoff_before_pickup().alias("dropoff_before_pickup"),
        zero_coordinates().alias("zero_coordinates"),
        speed_over_limit().alias("speed_over_100mph"),
        outside_box().alias("outside_box"),
        unknown_code().alias("unknown_code"),
        null_pickup().alias("null_pickup"),
    )
