"""The trip model: columns, dimensions, fact layout, and trip preparation.

A *trip* is a distinct tuple of the 20 data columns of a received row,
VendorID through congestion_surcharge, compared exactly (nulls equal nulls,
text case and spaces count).  Its ``trip_id`` is the 0-based rank of its
first received row, so ids are dense, start at 0 and follow receive order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from starforge.functions import (
    PAYMENT_TYPE_NAMES,
    RATE_CODE_NAMES,
    day_of_month,
    decode,
    hour_of_day,
    month_of_year,
    parse_wallclock,
    weekday_monday0,
    year_of,
)
from starforge.operators import DimensionSpec, StarSpec, dense_index, first_occurrence

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# The 20 data columns of a trip row, in table order, with their types once parsed.
TRIP_SCHEMA = StructType(
    [
        StructField("VendorID", LongType()),
        StructField(PICKUP, TimestampNTZType()),
        StructField(DROPOFF, TimestampNTZType()),
        StructField("passenger_count", LongType()),
        StructField("trip_distance", DoubleType()),
        StructField("pickup_longitude", DoubleType()),
        StructField("pickup_latitude", DoubleType()),
        StructField("RatecodeID", LongType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("dropoff_longitude", DoubleType()),
        StructField("dropoff_latitude", DoubleType()),
        StructField("payment_type", LongType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
    ]
)
DATA_COLUMNS = tuple(f.name for f in TRIP_SCHEMA.fields)

# The 19 classic columns (all but congestion_surcharge).
CLASSIC_COLUMNS = DATA_COLUMNS[:-1]

MONEY_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
)

# Tells trips apart in fewer bytes than their data columns; see ``with_trip_key``.
KEY = ("pickup_day", "key_a", "key_b")

# Where a received row came from; not part of a trip's identity.
ORIGIN_COLUMNS = ("record_id", "source_file", "line_number")


def _c(name: str):
    return lambda: F.col(name)


def _part(fn, ts: str):
    return lambda: fn(ts)


DIMENSIONS = (
    DimensionSpec(
        "datetime_dim",
        "datetime_id",
        (
            (PICKUP, _c(PICKUP)),
            ("pick_hour", _part(hour_of_day, PICKUP)),
            ("pick_day", _part(day_of_month, PICKUP)),
            ("pick_month", _part(month_of_year, PICKUP)),
            ("pick_year", _part(year_of, PICKUP)),
            ("pick_weekday", _part(weekday_monday0, PICKUP)),
            (DROPOFF, _c(DROPOFF)),
            ("drop_hour", _part(hour_of_day, DROPOFF)),
            ("drop_day", _part(day_of_month, DROPOFF)),
            ("drop_month", _part(month_of_year, DROPOFF)),
            ("drop_year", _part(year_of, DROPOFF)),
            ("drop_weekday", _part(weekday_monday0, DROPOFF)),
        ),
    ),
    DimensionSpec("passenger_count_dim", "passenger_count_id", (("passenger_count", _c("passenger_count")),)),
    DimensionSpec("trip_distance_dim", "trip_distance_id", (("trip_distance", _c("trip_distance")),)),
    DimensionSpec(
        "rate_code_dim",
        "rate_code_id",
        (("RatecodeID", _c("RatecodeID")), ("rate_code_name", lambda: decode("RatecodeID", RATE_CODE_NAMES))),
    ),
    DimensionSpec(
        "pickup_location_dim",
        "pickup_location_id",
        (("pickup_latitude", _c("pickup_latitude")), ("pickup_longitude", _c("pickup_longitude"))),
    ),
    DimensionSpec(
        "dropoff_location_dim",
        "dropoff_location_id",
        (("dropoff_latitude", _c("dropoff_latitude")), ("dropoff_longitude", _c("dropoff_longitude"))),
    ),
    DimensionSpec(
        "payment_type_dim",
        "payment_type_id",
        (
            ("payment_type", _c("payment_type")),
            ("payment_type_name", lambda: decode("payment_type", PAYMENT_TYPE_NAMES)),
        ),
    ),
)

FACT_COLUMNS = (
    "trip_id",
    "VendorID",
    "datetime_id",
    "passenger_count_id",
    "trip_distance_id",
    "rate_code_id",
    "store_and_fwd_flag",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type_id",
    *MONEY_COLUMNS,
)

TRIP_STAR = StarSpec(id_col="trip_id", fact_name="fact_table", dimensions=DIMENSIONS, fact_columns=FACT_COLUMNS)

# The flat report: each trip's raw values, gathered from the fact and its dimensions.
REPORT_COLUMNS = (
    ("fact_table", "VendorID"),
    ("datetime_dim", PICKUP),
    ("datetime_dim", DROPOFF),
    ("passenger_count_dim", "passenger_count"),
    ("trip_distance_dim", "trip_distance"),
    ("rate_code_dim", "RatecodeID"),
    ("fact_table", "store_and_fwd_flag"),
    ("pickup_location_dim", "pickup_latitude"),
    ("pickup_location_dim", "pickup_longitude"),
    ("dropoff_location_dim", "dropoff_latitude"),
    ("dropoff_location_dim", "dropoff_longitude"),
    ("payment_type_dim", "payment_type"),
    *[("fact_table", m) for m in MONEY_COLUMNS],
)
REPORT_TABLE = "tbl_analysis_report"


def typed_trip_rows(rows: DataFrame, keep: tuple[str, ...] = ORIGIN_COLUMNS) -> DataFrame:
    """Received rows with both timestamp texts parsed and every data column
    cast to its trip type; ``keep`` origin columns are carried along.

    A column missing from ``rows`` (an older layout) is null.
    """
    present = set(rows.columns)
    cols = [F.col(k) for k in keep]
    for f in TRIP_SCHEMA.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, TimestampNTZType) and dict(rows.dtypes)[f.name] == "string":
            cols.append(parse_wallclock(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def distinct_trips(
    rows: DataFrame, order_col: str = "record_id", carry: tuple[str, ...] = (), by: tuple[str, ...] = ()
) -> DataFrame:
    """One row per trip: the 20 data columns, ``order_col`` of its first
    received row, that row's ``carry`` columns, and ``copies``.

    ``rows`` must already be typed (see ``typed_trip_rows``).  Rows that differ in the
    columns ``by`` are never copies.
    """
    return first_occurrence(rows, (*by, *DATA_COLUMNS), order_col, carry=carry, copies_col="copies")


def prepare_trips(
    rows: DataFrame, order_col: str = "record_id", keep_order: bool = False, by: tuple[str, ...] = ()
) -> DataFrame:
    """Parse, de-duplicate and number received trip rows.

    ``rows`` are received rows with a unique, non-null, whole-number receive
    position ``order_col`` and the data columns (timestamps as text or already
    parsed).  Returns trip_id (the 0-based rank of the trip's first receive
    position) and the 20 data columns, one row per trip, and with
    ``keep_order`` also that position.  With columns ``by`` (never null) the rows of each of
    their values are prepared by themselves, with ids from 0, and the columns kept.
    """
    trips = distinct_trips(typed_trip_rows(rows, keep=(*by, order_col)), order_col, by=by)
    keyed = dense_index(trips, order_col, "trip_id", group=by)
    return keyed.select(*by, "trip_id", *DATA_COLUMNS, *([order_col] if keep_order else []))


def with_trip_key(trips: DataFrame, columns: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """Add the key that tells trips apart by ``columns``: equal for copies only.

    Hashes pass over nulls, so the places of the nulls are hashed as well.
    """
    absent = F.concat(*(F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns))
    keys = {k: F.xxhash64(F.lit(k), absent, *columns) for k in KEY[1:]}
    return trips.withColumns({"pickup_day": F.unix_date(F.to_date(PICKUP)), **keys})
