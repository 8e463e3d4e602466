"""Tests for wide-table deduplication, which avoids shuffling rows with unique keys."""

import pytest

from tabwright.operators.cleaning import deduplicate
from tabwright.operators.repeats import deduplicate_wide


@pytest.mark.parametrize("most_keys", [0, 100])
def test_deduplicate_wide_matches_deduplicate(spark, most_keys):
    rows = [
        ("a", 1, 0.0),
        ("a", 1, -0.0),
        ("b", 1, 0.0),
        ("c", 2, -0.0),
        ("d", None, 1.0),
    ]
    rows += [(None, None, None), ("e", 3, float("nan"))] * 2
    df = spark.createDataFrame(rows, "text string, id int, rate double")
    actual_df = deduplicate_wide(df, "id", most_keys)
    expected_df = deduplicate(df)
    assert actual_df.schema == expected_df.schema
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )
