"""Reproducible Bernoulli sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RESOLUTION = 1_000_000_000


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, identity: Sequence[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the seed and the row's ``identity`` columns, not a
    per-partition random stream, so the same seed and input keep the same
    rows however the data is partitioned or recomputed.  Sampling each
    stratum with the same fraction is this same per-row draw.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in identity]), F.lit(_RESOLUTION))
    return df.where(draw < F.lit(int(round(fraction * _RESOLUTION))))
