"""Published code lists of the trip records and their decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rate codes (RatecodeID) and their published names.
RATE_CODE_NAMES = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}

# Payment types (payment_type) and their published names.
PAYMENT_TYPE_NAMES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}


def decode(code: Column | str, names: dict[int, str]) -> Column:
    """The name of a code; null for a null or unlisted code (the row stays)."""
    c = F.col(code) if isinstance(code, str) else code
    pairs = []
    for k, v in names.items():
        pairs += [F.lit(k).cast("bigint"), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c.cast("bigint"))


def is_listed_code(code: Column | str, names: dict[int, str]) -> Column:
    """True when the code is on the list; false for unlisted codes and null."""
    c = F.col(code) if isinstance(code, str) else code
    return F.coalesce(c.isin(list(names)), F.lit(False))
