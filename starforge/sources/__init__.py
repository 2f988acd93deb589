"""Readers for landed data: typed trip rows, raw CSV text and landing notices."""

from starforge.sources.tables import read_table

__all__ = ["read_table"]
