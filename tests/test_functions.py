"""Tests for column expressions."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabwright.functions import clock, lists, numbers
from tabwright.functions.randomness import random_fraction

delimited_text = st.none() | st.text("ab;:,", max_size=12)


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


@pytest.mark.parametrize(
    ("seconds", "tz", "expected"),
    [
        (1537718400, "UTC", ("2018-09-23 16:00:00", 23, 16)),
        (1537718400, "Asia/Shanghai", ("2018-09-24 00:00:00", 24, 0)),
        (-1, "UTC", ("1969-12-31 23:59:59", 31, 23)),
        (1772953199, "America/New_York", ("2026-03-08 01:59:59", 8, 1)),
        (1772953200, "America/New_York", ("2026-03-08 03:00:00", 8, 3)),
        # This hour falls in the session time zone's DST gap.
        (1772937000, "UTC", ("2026-03-08 02:30:00", 8, 2)),
        (2**62, "Asia/Shanghai", (None, None, None)),
    ],
)
def test_epoch_conversion_uses_given_time_zone(spark, seconds, tz, expected):
    epoch_col = F.lit(seconds)
    parts = clock.day_and_hour(epoch_col, tz).values()
    assert evaluate(spark, clock.format_epoch(epoch_col, tz), *parts) == expected


def test_split_list_keeps_empty_tokens_and_treats_separators_as_literals(spark):
    cases = [("a;;b;", ";"), ("", ";"), ("a|b.c", "|"), ("a|b.c", ".")]
    tokens = evaluate(
        spark, *(lists.split_list(F.lit(text), sep) for text, sep in cases)
    )
    assert tokens == (["a", "", "b", ""], [""], ["a", "b.c"], ["a|b", "c"])


def test_split_pairs_handles_missing_values_and_extra_tokens(spark):
    pairs = lists.split_pairs(F.lit("c1:p1,p2;c2:p3;c3;c4:p4:x"))
    parts = (
        lists.pair_keys(pairs),
        lists.pair_values(pairs),
        lists.pair_values(pairs, ","),
    )
    assert evaluate(spark, *parts) == (
        ["c1", "c2", "c3", "c4"],
        ["p1,p2", "p3", "p4"],
        ["p1", "p2", "p3", "p4"],
    )


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(delimited_text, delimited_text), min_size=30, max_size=60))
def test_match_counts_agree_with_python_reference(spark, rows):
    counts_df = spark.createDataFrame(rows, "own string, guesses string").select(
        "*",
        lists.category_match("own", "guesses"),
        lists.property_match("own", "guesses"),
        lists.property_match("own", "guesses", value_sep=","),
    )
    for items, predicted, *counts in counts_df.collect():
        if items is None or predicted is None:
            assert counts == [None] * 3
            continue
        entries = [entry.partition(":") for entry in predicted.split(";")]
        keys = {key for key, _, _ in entries}
        values = {rest.partition(":")[0] for _, colon, rest in entries if colon}
        tokens = {part for value in values for part in value.split(",")}
        assert counts == [
            sum(map(items.split(";").count, ids)) for ids in (keys, values, tokens)
        ]


def test_arithmetic_returns_null_on_division_by_zero_or_overflow(spark):
    ratios = (
        numbers.safe_ratio(F.lit(a), F.lit(b)) for a, b in [(3, 2), (4, 0), (0, 0)]
    )
    assert evaluate(spark, *ratios) == (1.5, None, None)
    codes = (numbers.rebase(F.lit(code), 1000) for code in (1003, -1, -(2**31)))
    assert evaluate(spark, *codes) == (3, -1001, None)


def test_truncate_rounds_toward_zero_and_returns_null_out_of_range(spark):
    inputs = [2.7, -2.7, math.nan, math.inf, -math.inf, 2.0**63, -(2.0**63), -1e30]
    truncated = evaluate(spark, *(numbers.truncate(F.lit(value)) for value in inputs))
    assert truncated == (2, -2, None, None, None, None, -(2**63), None)


def test_random_fractions_are_uniform_and_independent_across_salts(spark):
    samples_df = spark.range(40_000).select(
        random_fraction("one", 42, "id").alias("a"),
        random_fraction("two", 42, "id").alias("b"),
    )
    low, high, mean, correlation = samples_df.agg(
        F.min("a"), F.max("a"), F.avg("a"), F.corr("a", "b")
    ).first()
    assert 0 <= low < 0.001 and 0.999 < high < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert correlation == pytest.approx(0, abs=0.02)
