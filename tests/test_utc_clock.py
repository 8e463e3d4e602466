"""Test extracting the UTC day and hour from epoch seconds without a timestamp conversion."""

from pyspark.sql import functions as F

from tabwright.functions.clock import day_and_hour, local_timestamp


def test_utc_day_and_hour_match_builtins_without_timestamp_conversion(spark, capsys):
    boundaries = [
        0,
        3600,
        86_400,
        951_782_400,
        12_219_292_800,
        8_999_999_942_400,
        9 * 10**12,
        2**62,
    ]
    seconds = [
        sign * boundary + offset
        for boundary in boundaries
        for sign in (1, -1)
        for offset in (-1, 0, 1)
    ]
    df = spark.createDataFrame(
        [(value,) for value in (*seconds, None)], "seconds bigint"
    )
    actual_df = df.withColumns(day_and_hour("seconds"))
    timestamp = local_timestamp("seconds")
    expected_df = df.withColumns(
        {"day": F.dayofmonth(timestamp), "hour": F.hour(timestamp)}
    )
    assert (
        actual_df.dtypes == expected_df.dtypes
        and actual_df.collect() == expected_df.collect()
    )
    actual_df.explain()
    assert "timestampadd" not in capsys.readouterr().out
