"""Tests for matching delimited lists against predicted category-property pairs."""

from tabwright.functions.lists import category_match, property_match


def test_match_counts_handle_malformed_pairs_without_splitting_each_entry(
    spark, capsys
):
    rows = [("a;b;a;;c", "a:b:c;:;d;e:c,a"), ("x\ny;z", "x\ny:z:\n:x\ny"), ("a", None)]
    counts_df = spark.createDataFrame(rows, "own string, guesses string").select(
        category_match("own", "guesses").alias("categories"),
        property_match("own", "guesses").alias("properties"),
        property_match("own", "guesses", value_sep=",").alias("single_properties"),
    )
    assert counts_df.collect() == [(3, 2, 5), (1, 1, 1), (None, None, None)]
    counts_df.explain()
    assert ", :, -1)" not in capsys.readouterr().out
