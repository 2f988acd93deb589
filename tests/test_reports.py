"""Reports over distinct trips and landing bookkeeping, against reference SQL,
plus the approximate and sampled reports against their stated bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from starforge.plans import landing, reports
from starforge.plans.oracles import reference_sql
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    (reports.trips_by_pickup_hour, "trips_by_pickup_hour", ["pick_hour"]),
    (reports.trips_by_weekday, "trips_by_weekday", ["pick_weekday"]),
    (reports.revenue_by_payment_type, "revenue_by_payment_type", ["payment_type"]),
    (reports.fare_by_rate_code, "fare_by_rate_code", ["RatecodeID"]),
    (reports.tip_share_by_payment_type, "tip_share_by_payment_type", ["payment_type"]),
    (reports.distance_band_summary, "distance_band_summary", ["band"]),
    (reports.passenger_count_distribution, "passenger_count_distribution", ["passenger_count"]),
    (reports.vendor_daily_revenue, "vendor_daily_revenue", ["VendorID", "pickup_date"]),
    (reports.monthly_revenue, "monthly_revenue", ["pick_year", "pick_month"]),
    (reports.trip_duration_stats, "trip_duration_stats", ["VendorID"]),
    (reports.airport_trip_share, "airport_trip_share", ["pickup_date"]),
    (reports.store_and_forward_share, "store_and_forward_share", ["VendorID"]),
    (reports.flag_value_counts, "flag_value_counts", ["store_and_fwd_flag"]),
    (reports.daily_revenue_running_total, "daily_revenue_running_total", ["pickup_date"]),
    (reports.hourly_revenue_moving_average, "hourly_revenue_moving_average", ["slot_start"]),
    (reports.vendor_rank_by_day, "vendor_rank_by_day", ["pickup_date", "VendorID"]),
    (reports.fare_per_mile_by_hour, "fare_per_mile_by_hour", ["pick_hour"]),
    (reports.hourly_demand_heatmap, "hourly_demand_heatmap", ["pick_weekday", "pick_hour"]),
    (reports.top_pickup_points, "top_pickup_points", ["rank"]),
    (reports.pickup_grid_heatmap, "pickup_grid_heatmap", ["cell_lon", "cell_lat"]),
    (reports.top_od_pairs, "top_od_pairs", ["rank"]),
    (reports.heavy_hitter_pickup_cells, "heavy_hitter_pickup_cells", ["cell_lon", "cell_lat"]),
    (reports.unknown_code_counts, "unknown_code_counts", ["code_list", "code"]),
    (reports.fare_total_mismatch, "fare_total_mismatch", ["trip_id"]),
    (reports.negative_amount_trips, "negative_amount_trips", ["trip_id"]),
    (reports.dropoff_before_pickup, "dropoff_before_pickup", ["trip_id"]),
    (reports.zero_coordinate_trips, "zero_coordinate_trips", ["trip_id"]),
    (reports.implied_speed_outliers, "implied_speed_outliers", ["trip_id"]),
    (reports.coordinate_bounds_check, "coordinate_bounds_check", ["trip_id", "point"]),
    (reports.data_quality_summary, "data_quality_summary", ["check_name"]),
    (landing.landing_notice_dedup, "landing_notice_dedup", ["notice_id"]),
    (landing.redelivered_notices, "redelivered_notices", ["notice_id"]),
    (landing.landing_data_files, "landing_data_files", ["file_name"]),
    (landing.daily_landing_summary, "daily_landing_summary", ["landing_date"]),
    (landing.newest_landing, "newest_landing", ["file_name"]),
    (landing.unmatched_landings, "unmatched_landings", ["file_name", "issue"]),
    (landing.late_trip_rows, "late_trip_rows", ["record_id"]),
    (landing.null_profile, "null_profile", ["column_name"]),
    (landing.file_row_counts, "file_row_counts", ["source_file"]),
    (landing.landed_row_counts, "landed_row_counts", ["table_name"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, key, which, request):
    folder = request.getfixturevalue("sf001" if which == "sf0.01" else "odd")
    got = job(spark, folder).toPandas()
    want = duck(folder).sql(reference_sql(sql)).df()
    assert_same_rows(got, want, key=key, rel=1e-9, abs_tol=1e-6)


def test_reports_do_not_depend_on_session_zone(spark, sf001):
    utc = reports.hourly_revenue_moving_average(spark, sf001).toPandas()
    dur = reports.trip_duration_stats(spark, sf001).toPandas()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ny = reports.hourly_revenue_moving_average(spark, sf001).toPandas()
        dur_ny = reports.trip_duration_stats(spark, sf001).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(ny, utc, key=["slot_start"])
    assert_same_rows(dur_ny, dur, key=["VendorID"])


def test_approx_distinct_points_within_five_percent(spark, sf001):
    got = reports.approx_distinct_pickup_points(spark, sf001).toPandas()
    exact = duck(sf001).sql(
        "WITH t AS (" + reference_sql("distinct_trips") + ") "
        "SELECT VendorID, count(*) AS trips, count(DISTINCT (pickup_longitude, pickup_latitude)) AS n "
        "FROM t WHERE pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL GROUP BY VendorID"
    ).df()
    merged = got.merge(exact, on="VendorID", how="outer")
    assert len(merged) == len(got) == len(exact)
    for r in merged.itertuples():
        assert r.trips_x == r.trips_y
        assert abs(r.distinct_points - r.n) <= 0.05 * r.n


def test_approx_fare_quantiles_within_rank_bounds(spark, sf001):
    got = reports.approx_fare_quantiles(spark, sf001).toPandas()
    fares = duck(sf001).sql(
        "WITH t AS (" + reference_sql("distinct_trips") + ") "
        "SELECT coalesce(payment_type, -999) AS k, fare_amount FROM t WHERE fare_amount IS NOT NULL"
    ).df()
    groups = {int(k): sorted(v.fare_amount) for k, v in fares.groupby("k")}
    assert len(got) == len(groups)

    def exact(vals, f):
        f = min(max(f, 0.0), 1.0)
        need = f * len(vals)
        for i, v in enumerate(vals):
            if i + 1 >= need:
                return v
        return vals[-1]

    for r in got.itertuples():
        key = -999 if r.payment_type is None or r.payment_type != r.payment_type else int(r.payment_type)
        vals = groups[key]
        assert r.fares == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in set(vals)
            assert exact(vals, q - 0.01) <= v <= exact(vals, q + 0.01)


def test_stratified_sample_bounds_and_reproducible(spark, sf001):
    a = reports.stratified_trip_sample(spark, sf001).toPandas()
    b = reports.stratified_trip_sample(spark, sf001).toPandas()
    assert_same_rows(a, b, key=["trip_id"])
    strata = reports.keyed_trips_of(spark, sf001).groupBy("VendorID").count().toPandas()
    for r in strata.itertuples():
        n = r.count
        kept = a[a.VendorID.isna()] if r.VendorID != r.VendorID else a[a.VendorID == r.VendorID]
        assert abs(len(kept) - 0.01 * n) <= 4 * math.sqrt(0.01 * n * 0.99) + 1
    other = reports.stratified_trip_sample(spark, sf001, seed=7).toPandas()
    assert set(other.trip_id) != set(a.trip_id)


def test_heavy_hitters_include_the_busiest_cell(spark, sf001):
    cells = reports.heavy_hitter_pickup_cells(spark, sf001).toPandas()
    top = reports.pickup_grid_heatmap(spark, sf001).orderBy(F.col("trips").desc()).first()
    assert ((cells.cell_lon == top.cell_lon) & (cells.cell_lat == top.cell_lat)).any()
