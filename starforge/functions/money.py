"""Money in whole cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: Column | str) -> Column:
    """Dollars times 100, rounded to the nearest whole cent, as BIGINT."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return F.round(c * F.lit(100.0)).try_cast("bigint")
