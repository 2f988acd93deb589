"""Property tests of the two core operators against plain Python."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starforge.operators import dense_index, earlier_maximum, first_occurrence

positions = st.lists(st.integers(min_value=-(2**40), max_value=2**40), min_size=0, max_size=60, unique=True)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=positions, range_bits=st.sampled_from([1, 18, 38]))
def test_dense_index_is_rank_for_any_width(spark, values, range_bits):
    df = spark.createDataFrame([(v,) for v in values], "pos bigint")
    got = {r.pos: r.rank for r in dense_index(df, "pos", "rank", range_bits).collect()}
    assert got == {v: i for i, v in enumerate(sorted(values))}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.integers(-9, 9)), max_size=40), range_bits=st.sampled_from([1, 3, 18]))
def test_earlier_maximum_looks_back_only(spark, values, range_bits):
    df = spark.createDataFrame(list(enumerate(values)), "pos bigint, v bigint")
    got = {r.pos: r.top for r in earlier_maximum(df, "pos", "v", "top", range_bits).collect()}
    assert got == {i: max((v for v in values[:i] if v is not None), default=None) for i in range(len(values))}


rows = st.lists(
    st.tuples(st.sampled_from([None, "a", "A", " a"]), st.sampled_from([None, 0.0, 1.5, -2.25])),
    min_size=0,
    max_size=40,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_first_occurrence_keeps_smallest_position(spark, data):
    numbered = [(i * 7 % 101, k, v) for i, (k, v) in enumerate(data)]
    df = spark.createDataFrame(numbered, "pos bigint, k string, v double")
    got = {(r.k, r.v): (r.pos, r.copies) for r in first_occurrence(df, ["k", "v"], "pos", copies_col="copies").collect()}
    want: dict = {}
    for pos, k, v in numbered:
        best, n = want.get((k, v), (None, 0))
        want[(k, v)] = (pos if best is None else min(best, pos), n + 1)
    assert got == want
