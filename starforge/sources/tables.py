"""Reading the landed tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.operators.spread import spread_if_small


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet``.

    Column pruning and filters applied later still reach the Parquet scan.
    A small table stored in fewer splits than there are cores is spread over
    all cores first (see ``spread_if_small``); large tables are read as they are.
    """
    return spread_if_small(spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet"))
