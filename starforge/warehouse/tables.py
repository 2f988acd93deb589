"""Published tables that are replaced in one visible step.

Spark's ``mode('overwrite')`` first removes the old data, so a failed write
can leave a table empty or dropped.  Here every load writes new, immutable
Parquet snapshots, and a published table is a view of its current one.  Once
*all* snapshots of a load are written, each view is replaced, which changes rows
and columns in one catalog update.  A reader sees the old snapshot or the new
one, never a mix or nothing, and a failed load leaves every table as it was.

The updates of several tables are separate: between the first and the last,
some tables already show the new load.  Every finished load is recorded, so that
all its tables can be put back together.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.session import remove_own_folder, shared_dir, write_compactly
from starforge.streaming.files import exists

# Tables of one load that may be written or switched at the same time.
PARALLEL_WRITES = 8


def _for_each(work: Callable[[str], Any], names: Iterable[str]) -> dict[str, Any]:
    """The result of ``work`` for each table, some tables at a time; fails once all have ended."""
    names = list(names)
    with ThreadPoolExecutor(max_workers=min(PARALLEL_WRITES, max(1, len(names)))) as pool:
        return dict(zip(names, pool.map(work, names)))


def folders_of(snapshot: str) -> list[str]:
    """The folders that hold a snapshot's rows.

    A snapshot is one folder, or after additions several beside each other, written
    as ``parent/{first,second}``, which Spark reads as one path.
    """
    parent, several, names = snapshot.partition("/{")
    return [f"{parent}/{n}" for n in names.rstrip("}").split(",")] if several else [snapshot]


LOADS_SCHEMA = "table_name string, path string, loaded_at timestamp"


class Warehouse:
    """A catalog database whose tables are published as Parquet snapshots."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self._written: set[str] = set()
        if not spark.catalog.databaseExists(database):
            where = location or f"{shared_dir(spark)}/warehouse/{database}.db"
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{where}'")
        info = spark.sql(f"DESCRIBE DATABASE `{database}`").collect()
        props = {r[0]: r[1] for r in info}
        self.location = (props.get("Location") or location or "").rstrip("/")

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def stage(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as a new snapshot of ``table``; the table is untouched."""
        path = f"{self.location}/{table}/snapshot-{uuid.uuid4().hex[:16]}"
        self._written.add(path)
        write_compactly(df, path)
        return path

    def stage_parts(self, tables: Mapping[str, DataFrame], part: str, count: int) -> list[dict[str, str]]:
        """Write several loads of the same tables at once; the tables are untouched.

        ``part`` is a column of each table that tells the loads apart, from 0 to ``count`` - 1;
        it isn't stored.  Returns each load's new snapshot paths.  A load without rows
        in a table gets an empty snapshot of it.
        """

        def stage(table: str) -> list[str]:
            root, name = f"{self.location}/{table}", uuid.uuid4().hex[:16]
            paths = [f"{root}/snapshot={name}-{k}" for k in range(count)]
            self._written.update(paths)
            rows = tables[table]
            snapshot = F.concat(F.lit(f"{name}-"), F.col(part).cast("string"))
            write_compactly(rows.withColumn("snapshot", snapshot).drop(part), root, "snapshot")
            missing = {p for p in paths if not exists(self.spark, p)}
            empty = self.stage(table, rows.drop(part).limit(0)) if missing else ""
            return [empty if p in missing else p for p in paths]

        paths = _for_each(stage, tables)
        return [{table: paths[table][k] for table in tables} for k in range(count)]

    def switch(self, table: str, path: str | None) -> None:
        """Let readers of ``table`` see a written snapshot, or no table at all."""
        if path is None:
            self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(table)}")
        else:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.qualified(table)} TBLPROPERTIES ('snapshot' = '{path}')"
                f" AS SELECT * FROM parquet.`{path}`"
            )

    def _record(self, loads: Sequence[tuple[str, str, dt.datetime]]) -> None:
        """Store which snapshots finished loads switched to, and when."""
        rows = self.spark.createDataFrame(loads, LOADS_SCHEMA)
        rows.coalesce(1).write.parquet(f"{self.location}/_loads/load-{uuid.uuid4().hex}")

    def _switch_all(self, paths: Mapping[str, str], record: bool) -> None:
        """Switch all tables, or put back those already switched and fail."""
        before = _for_each(lambda n: self.current_snapshot(n) if self.exists(n) else None, paths)
        try:
            _for_each(lambda n: self.switch(n, paths[n]), paths)
            if record:
                now = dt.datetime.now(dt.timezone.utc)
                self._record([(name, path, now) for name, path in paths.items()])
        except Exception:
            for name in paths:
                self.switch(name, before[name])
            raise

    def publish(self, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        """Replace the contents and columns of several tables.

        All snapshots are written first (some as concurrent jobs); if any
        write fails, no table changes.  If a table can't be switched, those already
        switched go back to what they held.  Returns each table's new snapshot path.
        """
        paths = _for_each(lambda n: self.stage(n, tables[n]), tables)
        self._switch_all(paths, record=True)
        return paths

    def publish_in_turn(self, loads: Sequence[Mapping[str, str]], published: Callable[[int], None]) -> None:
        """Replace several tables once for each of ``loads``, which give their staged snapshots.

        ``published`` is called with a load's place in the list once all its tables are
        switched.  A failure leaves the tables at the load before; those finished are recorded.
        """
        finished = []
        try:
            for place, paths in enumerate(loads):
                self._switch_all(paths, record=False)
                now = dt.datetime.now(dt.timezone.utc)
                finished += [(name, path, now) for name, path in paths.items()]
                published(place)
        finally:
            if finished:
                self._record(finished)

    def add(self, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        """Add rows to several tables without rewriting what they hold.

        Only the new rows are written, to folders of their own; then each table is
        switched to its former folders and the new one.  As with ``publish``, a failure
        leaves every table as it was, and earlier loads can be rolled back to.  A table
        that doesn't exist yet is created.  After some hundred additions, publish a
        table's own rows again to bring them back into one folder.
        """
        before = {n: folders_of(self.current_snapshot(n)) if self.exists(n) else [] for n in tables}
        added = _for_each(lambda n: self.stage(n, tables[n]), tables)
        paths = {}
        for name in tables:
            parts = [*before[name], added[name]]
            parent = added[name].rsplit("/", 1)[0]
            paths[name] = f"{parent}/{{{','.join(p.rsplit('/', 1)[1] for p in parts)}}}" if len(parts) > 1 else parts[0]
        self._switch_all(paths, record=True)
        return paths

    def create_tables(self, schemas: Mapping[str, StructType]) -> None:
        """Create empty, typed tables for those that do not exist yet."""
        missing = {n: s for n, s in schemas.items() if not self.exists(n)}
        if missing:
            self.publish({n: self.spark.createDataFrame([], s) for n, s in missing.items()})

    def truncate(self, tables: Sequence[str]) -> None:
        """Remove every row of the tables and keep their definitions.

        Each table switches to an empty snapshot with its own schema, so the
        previous rows stay readable by anyone already reading them.
        """
        self.publish({n: self.spark.createDataFrame([], self.table(n).schema) for n in tables})

    def row_counts(self, tables: Sequence[str]) -> DataFrame:
        """One row per table: table_name, row_count (a union of counts)."""
        parts = [
            self.table(n).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .select(F.lit(n).alias("table_name"), "row_count")
            for n in tables
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def current_snapshot(self, table: str) -> str:
        """The folder the table reads now."""
        return self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)} ('snapshot')").first()["value"]

    def loads(self) -> DataFrame:
        """Every finished load, one row per table: table_name, load_number (from 1,
        per database), loaded_at and path.  A rollback is no load."""
        root = f"{self.location}/_loads"
        if not exists(self.spark, root):
            return self.spark.createDataFrame([], f"load_number bigint, {LOADS_SCHEMA}")
        recorded = self.spark.read.schema(LOADS_SCHEMA).parquet(f"{root}/load-*")
        return recorded.withColumn("load_number", F.dense_rank().over(Window.orderBy("loaded_at")).cast("bigint"))

    def snapshots(self) -> DataFrame:
        """``loads`` with ``kept`` (its data can still be read), ``is_current``
        (readers see it now) and ``row_count`` (null once expired).

        The driver handles one row per load and table; rows are counted from
        Parquet footers in one scan.
        """
        loads = self.loads().collect()
        current = {n: self.current_snapshot(n) for n in {r.table_name for r in loads} if self.exists(n)}
        folders = {f for r in loads for f in folders_of(r.path)}
        found = {f for f in folders if exists(self.spark, f)}
        kept = {r.path for r in loads if found.issuperset(folders_of(r.path))}
        listed = self.spark.createDataFrame(
            [(r.table_name, r.load_number, r.loaded_at, r.path, r.path in kept, current.get(r.table_name) == r.path) for r in loads],
            "table_name string, load_number bigint, loaded_at timestamp, path string, kept boolean, is_current boolean",
        )
        if not kept:
            return listed.select("*", F.lit(None).cast("bigint").alias("row_count"))
        files = self.spark.read.schema(StructType([])).parquet(*sorted(found))
        counts = files.groupBy(F.element_at(F.split("_metadata.file_path", "/"), -2).alias("folder")).agg(F.count("*").alias("found"))
        parts = self.spark.createDataFrame([(p, f.rsplit("/", 1)[1]) for p in kept for f in folders_of(p)], "path string, folder string")
        rows = parts.join(counts, "folder", "left").groupBy("path").agg(F.coalesce(F.sum("found"), F.lit(0)).alias("row_count"))
        return listed.join(rows, "path", "left").select(*listed.columns, "row_count")

    def rollback(self, load_number: int) -> None:
        """Put all tables of an earlier load back on it together, or none."""
        paths = {r.table_name: r.path for r in self.loads().where(F.col("load_number") == load_number).collect()}
        gone = [f for p in paths.values() for f in folders_of(p) if not exists(self.spark, f)]
        if gone or not paths:
            raise ValueError(f"load {load_number} can't be read any more: {gone or 'no such load'}")
        self._switch_all(paths, record=False)

    def expire(self, keep: int = 1) -> list[str]:
        """Delete the data of all but each table's newest ``keep`` loads.

        What readers see now always stays.  Only snapshots that this object wrote
        are deleted; those of earlier processes are left to the storage's own
        retention rules.  Returns the deleted folders.
        """
        expired = [f for f in self.superseded(keep) if f in self._written]
        for path in expired:
            remove_own_folder(self.spark, path)
            self._written.discard(path)
        return expired

    def superseded(self, keep: int = 1) -> list[str]:
        """Stored folders that neither readers nor each table's newest ``keep`` loads need.

        Loads of other processes count too, so this is the list for the storage's own
        retention rules or for whoever may delete their data.
        """
        newest = Window.partitionBy("table_name").orderBy(F.desc("load_number"))
        loads = self.loads().withColumn("age", F.row_number().over(newest)).collect()
        current = [self.current_snapshot(n) for n in {r.table_name for r in loads} if self.exists(n)]
        needed = {f for p in [*current, *(r.path for r in loads if r.age <= keep)] for f in folders_of(p)}
        old = {f for r in loads for f in folders_of(r.path)} - needed
        return sorted(f for f in old if exists(self.spark, f))
