"""Generic DataFrame operators; none of them knows about taxis."""

from starforge.operators.dedup import first_occurrence
from starforge.operators.keys import dense_index, earlier_maximum
from starforge.operators.sampling import bernoulli_sample
from starforge.operators.spread import spread_if_small
from starforge.operators.star import DimensionSpec, StarSpec, build_dimension, build_fact, join_fact, star_report

__all__ = [
    "DimensionSpec",
    "StarSpec",
    "bernoulli_sample",
    "build_dimension",
    "build_fact",
    "dense_index",
    "earlier_maximum",
    "first_occurrence",
    "join_fact",
    "spread_if_small",
    "star_report",
]
