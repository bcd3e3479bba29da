"""Audits against brute force on small tables the tests build."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from ordersync.operators.audits import exact_repeats

VALUES = st.one_of(st.none(), st.sampled_from(["a", "b", ""]))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(VALUES, VALUES, st.one_of(st.none(), st.integers(0, 2))), max_size=30))
def test_exact_repeats_equals_rows_minus_distinct(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, n int")
    assert exact_repeats(df).first().exact_repeats == len(rows) - len(set(rows))


def test_rows_differing_only_by_null_position_are_distinct(spark):
    # These rows hash alike when NULL fields are skipped, so only the exact pass tells them apart.
    rows = [(None, "a", None), ("a", None, None), ("a", None, None)]
    df = spark.createDataFrame(rows, "a string, b string, n int")
    assert exact_repeats(df).first().exact_repeats == 1
