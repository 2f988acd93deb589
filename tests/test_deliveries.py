"""Adding deliveries to the star gives the tables of one full refresh."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starforge.plans import deliveries
from starforge.plans.star import fresh_warehouse, refresh_star
from starforge.plans.trips import TRIP_STAR
from starforge.session import write_compactly
from starforge.sources import read_table


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_deliveries_equal_a_full_refresh(spark, request, folder):
    rows = read_table(spark, request.getfixturevalue(folder), "trip_records")
    ids = sorted(r[0] for r in rows.select("record_id").collect())
    whole, parts = fresh_warehouse(spark), fresh_warehouse(spark)
    refresh_star(spark, rows, whole).release()
    cuts = [-1, ids[3], ids[len(ids) // 2], ids[len(ids) // 2 + 1], ids[-1]]
    added = []
    for low, high in zip(cuts, cuts[1:]):
        delivery = rows.where(F.col("record_id").between(low + 1, high))
        added.append(deliveries.add_delivery(spark, delivery, parts))
        assert len({r.row_count for r in parts.row_counts(TRIP_STAR.table_names).collect()}) == 1
    before = {t: parts.current_snapshot(t) for t in TRIP_STAR.table_names}
    assert deliveries.add_delivery(spark, rows, parts) == 0
    assert before == {t: parts.current_snapshot(t) for t in TRIP_STAR.table_names}
    for table in TRIP_STAR.table_names:
        assert _rows(parts.table(table)) == _rows(whole.table(table))
    history = parts.snapshots().where(F.col("table_name") == "fact_table").orderBy("load_number").collect()
    assert [r.row_count for r in history if r.is_current] == [sum(added)] and all(r.kept for r in history)


def test_a_failed_delivery_changes_nothing(spark, sf0001, monkeypatch):
    rows = read_table(spark, sf0001, "trip_records")
    middle = rows.selectExpr("percentile_approx(record_id, 0.5)").first()[0]
    warehouse = fresh_warehouse(spark)
    assert deliveries.add_delivery(spark, rows.limit(0), warehouse) == 0
    first = deliveries.add_delivery(spark, rows.where(F.col("record_id") <= middle), warehouse)
    names = (*TRIP_STAR.table_names, deliveries.INDEX_TABLE)
    before = {t: warehouse.current_snapshot(t) for t in names}
    switch = warehouse.switch

    def failing(table: str, path: str | None) -> None:
        if table == TRIP_STAR.table_names[4] and path != before[table]:
            raise OSError("catalog not reachable")
        switch(table, path)

    monkeypatch.setattr(warehouse, "switch", failing)
    with pytest.raises(OSError):
        deliveries.add_delivery(spark, rows, warehouse)
    assert before == {t: warehouse.current_snapshot(t) for t in names}
    monkeypatch.undo()
    second = deliveries.add_delivery(spark, rows, warehouse)
    assert warehouse.table("fact_table").count() == first + second
    # Nothing that readers see may be expired, although parts of it come from earlier loads.
    seen = _rows(warehouse.table("fact_table"))
    warehouse.expire(keep=1)
    assert _rows(warehouse.table("fact_table")) == seen


def test_index_is_read_only_for_the_days_of_a_delivery():
    assert deliveries.day_ranges([5, 1, 2, 100, 101, 3000], most=3) == [(1, 5), (100, 101), (3000, 3000)]
    assert deliveries.day_ranges([5, 7], most=8) == [(5, 5), (7, 7)]
    assert deliveries.day_ranges([]) == []


def test_keys_tell_nulls_apart(spark, sf0001):
    rows = read_table(spark, sf0001, "trip_records")
    trips = deliveries.distinct_trips(deliveries.typed_trip_rows(rows, keep=("record_id",)))
    assert deliveries.with_trip_key(trips).select("key_a", "key_b").distinct().count() == trips.count()
    one = trips.limit(1)
    swapped = [one.withColumn("extra", F.lit(x).cast("double")).withColumn("mta_tax", F.lit(y).cast("double")) for x, y in ((1, None), (None, 1), (0.0, 1), (-0.0, 1))]
    keys = [deliveries.with_trip_key(df).first().key_a for df in swapped]
    assert len(set(keys)) == 3 and keys[2] == keys[3]


def test_rising_ids_take_little_room(spark, tmp_path):
    ids = spark.range(100_000, numPartitions=1).selectExpr("id as trip_id", "id as datetime_id", "id as rate_code_id")
    write_compactly(ids, str(tmp_path / "ids"))
    assert sum(f.stat().st_size for f in (tmp_path / "ids").glob("*.parquet")) < 100_000
    assert spark.read.parquet(str(tmp_path / "ids")).where("trip_id = datetime_id and trip_id = rate_code_id").count() == 100_000
