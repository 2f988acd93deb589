"""Publishing, clearing and counting Parquet tables in a Spark catalog."""

from starforge.warehouse.tables import Warehouse

__all__ = ["Warehouse"]
