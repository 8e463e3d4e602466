"""Tests that samples and splits are exactly sized, unbiased and independent of partitioning."""

import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabwright.operators import sampling, splitting
from tabwright.plans.diagnosis.cohort import Cohort
from tabwright.queries import impressions, records, steps
from tabwright.sources.tables import read_table
from tests.support import (
    load_frequent_diagnosis_records,
    load_outpatient_records,
    values,
)


def classes(spark, **class_sizes):
    labels = [label for label, size in class_sizes.items() for _ in range(size)]
    return spark.createDataFrame(
        list(enumerate([*labels, None])), "id bigint, y string"
    )


def test_repeat_rows_spreads_copies_across_partitions(spark):
    df = spark.createDataFrame(
        [("many", 300_000), ("none", 0), ("null", None)], "k string, n int"
    )
    repeated_df = sampling.repeat_rows(df, "n", "copy").withColumn(
        "task", F.spark_partition_id()
    )
    summary_df = repeated_df.groupBy("k").agg(
        F.count("*"), F.count_distinct("copy"), F.max("copy")
    )
    assert values(summary_df) == [("many", 300_000, 300_000, 300_000)]
    assert repeated_df.select("task").distinct().count() > 2


def test_sample_per_class_returns_requested_sizes(spark):
    df = classes(spark, a=4, b=3, c=2)
    sizes_df = spark.createDataFrame(
        [("a", 4000), ("b", 0), ("absent", 5)], "y string, n_draws int"
    )
    sampled_df = sampling.sample_per_class(df, "y", sizes_df, "id")
    assert values(sampled_df, "draw") == list(range(1, 4001))
    assert Counter(values(sampled_df, "id")) == {
        id_: pytest.approx(1000, abs=110) for id_ in range(4)
    }
    assert values(sampling.sample_per_class(df, "y", 2, "id"), "y") == list("aabbcc")


def test_oversample_adds_no_rows_to_balanced_classes(spark):
    assert values(
        sampling.oversample(classes(spark, a=3, b=3), "y", "id"), "id"
    ) == list(range(6))


def test_bootstrap_sample_size_equals_row_count(spark):
    samples = list(
        zip(
            *values(
                sampling.add_bootstrap_counts(spark.range(2000), "id", 3, 1), "draws"
            )
        )
    )
    assert [sum(sample) for sample in samples] == [2000] * 3
    assert len(set(samples)) == 3
    assert all(0.33 < sample.count(0) / 2000 < 0.41 for sample in samples)


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sampling.sample_per_class(df, "y", None, "id", seed),
        lambda df, seed: sampling.oversample(df, "y", "id", seed),
        lambda df, seed: sampling.add_approx_oversampling_weights(df, "y", "id", seed),
        lambda df, seed: splitting.random_split(df, "id", seed=seed).test,
    ],
    ids=["sample", "oversample", "approximate", "split"],
)
def test_sampling_depends_on_seed_but_not_partitioning(spark, configure, draw):
    df = classes(spark, a=150, b=40, c=7)
    baseline_rows = values(draw(df, 42))
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        values(draw(df.repartition(5).sortWithinPartitions(F.desc("id")), 42))
        == baseline_rows
    )
    assert values(draw(df, 43)) != baseline_rows


@pytest.mark.parametrize(
    ("rows", "share", "held_out"),
    [
        (0, 0.2, 0),
        (1, 0.2, 1),
        (15, 0.2, 3),
        (16, 0.2, 4),
        (100, 0.07, 7),
        (9, 0, 0),
        (9, 1, 9),
    ],
)
def test_random_split_test_size_is_exact_and_rounded_up(spark, rows, share, held_out):
    train_df, test_df = splitting.random_split(spark.range(rows), "id", share)
    assert test_df.count() == held_out
    assert values(train_df.union(test_df)) == list(range(rows))


def test_random_split_is_exact_when_input_is_too_large_for_one_histogram(spark):
    assert (
        splitting.random_split(spark.range(20_000_001), "id").test.count() == 4_000_001
    )


def test_split_by_time_assigns_null_times_to_test_set(spark):
    train_df, test_df = splitting.split_by_time(
        spark.createDataFrame([(23,), (24,), (None,)], "day int")
    )
    assert (values(train_df), values(test_df)) == ([23], [None, 24])


def test_resampling_preserves_class_sizes(spark, data_dir):
    records_pdf = pd.read_parquet(f"{data_dir}/patient_records.parquet").set_index(
        "record_id"
    )
    sampled_pdf = records.sample_per_class(spark, data_dir).toPandas()
    assert list(records_pdf.diagnosis[sampled_pdf.record_id]) == list(
        sampled_pdf.diagnosis
    )
    for diagnosis, size in records_pdf.diagnosis.value_counts().items():
        class_pdf = sampled_pdf[sampled_pdf.diagnosis == diagnosis]
        assert sorted(class_pdf.draw) == list(range(1, size + 1))
        assert size < 1000 or 0.58 <= class_pdf.record_id.nunique() / size <= 0.69


def test_oversampling_keeps_originals_and_balances_classes(spark, any_dir):
    records_pdf = load_frequent_diagnosis_records(any_dir)
    result_pdf = records.oversample_classes(spark, any_dir).toPandas()
    class_sizes = records_pdf.diagnosis.value_counts()
    assert sorted(result_pdf.record_id[~result_pdf.is_copy]) == sorted(
        records_pdf.record_id
    )
    assert result_pdf.diagnosis.value_counts().to_dict() == dict.fromkeys(
        class_sizes.index, class_sizes.max()
    )
    assert len(result_pdf.drop(columns="is_copy").drop_duplicates()) == len(records_pdf)
    for (diagnosis, _), num_copies in (
        result_pdf[result_pdf.is_copy]
        .groupby(["diagnosis", "record_id"])
        .size()
        .items()
    ):
        assert num_copies <= 20 + 2 * (class_sizes.max() / class_sizes[diagnosis] - 1)


def test_oversampled_outpatient_classes_are_balanced(spark, hostile_dir):
    class_sizes = load_outpatient_records(hostile_dir).diagnosis.value_counts()
    balanced_sizes = Counter(values(steps.oversample(spark, hostile_dir), "diagnosis"))
    assert balanced_sizes == dict.fromkeys(class_sizes.index, class_sizes.max())


def test_approx_resampling_balances_classes_in_expectation(spark, any_dir):
    class_sizes = load_frequent_diagnosis_records(any_dir).diagnosis.value_counts()
    result_pdf = records.approx_balanced_resample(spark, any_dir).toPandas()
    assert result_pdf.diagnosis.value_counts().to_dict() == class_sizes.to_dict()
    assert list(result_pdf.expected_appearances) == list(
        class_sizes.max() / class_sizes[result_pdf.diagnosis]
    )
    assert ((result_pdf.appearances - result_pdf.expected_appearances).abs() < 1).all()
    resampled_sizes = result_pdf.groupby("diagnosis").appearances.sum()
    assert (
        (resampled_sizes - class_sizes.max()).abs() <= 2 * math.sqrt(class_sizes.max())
    ).all()


def test_random_split_query_holds_out_20_percent_without_bias(spark, data_dir):
    records_pdf = pd.read_parquet(f"{data_dir}/patient_records.parquet")
    split_pdf = (
        records.random_split(spark, data_dir).toPandas().sort_values("record_id")
    )
    is_test = split_pdf.side == "test"
    assert list(split_pdf.record_id) == sorted(records_pdf.record_id)
    assert is_test.sum() == math.ceil(len(records_pdf) / 5)
    assert 0.16 < is_test[: len(split_pdf) // 2].mean() < 0.24
    assert (
        0.14
        < is_test[split_pdf.diagnosis == split_pdf.diagnosis.mode()[0]].mean()
        < 0.26
    )


def test_split_then_balance_oversamples_only_training_set(spark, any_dir):
    split_pdf = records.split_then_balance(spark, any_dir).toPandas()
    train_pdf = split_pdf[~split_pdf.is_test]
    assert sorted(split_pdf.record_id) == sorted(
        load_outpatient_records(any_dir).record_id
    )
    assert list(split_pdf.appearances[split_pdf.is_test]) == [1] * math.ceil(
        len(split_pdf) / 5
    )
    assert train_pdf.appearances.min() == 1
    majority_class_size = train_pdf.diagnosis.value_counts().max()
    assert set(train_pdf.groupby("diagnosis").appearances.sum()) == {
        majority_class_size
    }


def test_balance_then_split_causes_train_test_leakage(spark, any_dir):
    frequent_pdf = load_frequent_diagnosis_records(any_dir)
    outpatients_pdf = load_outpatient_records(any_dir)
    class_sizes = frequent_pdf.diagnosis.value_counts()
    split_pdf = records.balance_then_split(spark, any_dir).toPandas()
    sample_counts = split_pdf.train_rows + split_pdf.test_rows
    assert sorted(split_pdf.record_id) == sorted(outpatients_pdf.record_id)
    assert split_pdf.test_rows.sum() == math.ceil(sample_counts.sum() / 5)
    assert (
        set(sample_counts[split_pdf.diagnosis == class_sizes.idxmax()])
        == {sample_counts.min()}
        == {1}
    )
    assert split_pdf.leaks.any() and split_pdf.leaks.equals(
        (split_pdf.train_rows > 0) & (split_pdf.test_rows > 0)
    )
    expected_sizes = (
        class_sizes.max() * outpatients_pdf.diagnosis.value_counts() / class_sizes
    )
    errors = (sample_counts.groupby(split_pdf.diagnosis).sum() - expected_sizes).abs()
    assert errors.max() <= 3 * math.sqrt(class_sizes.max())


def test_expanded_splits_match_per_record_counts(spark, hostile_dir):
    splits = Cohort.of(
        read_table(spark, hostile_dir, "patient_records")
    ).balance_then_split()
    for split_df, count_col in zip(splits.expanded(), ("train_rows", "test_rows")):
        expected_counts = Counter(dict(values(splits.records, "record_id", count_col)))
        assert Counter(values(split_df, "record_id")) == expected_counts


def test_stable_split_assigns_ids_consistently(spark, data_dir):
    split_df = impressions.stable_split(spark, data_dir)
    assignments = values(split_df.select("instance_id", "side").distinct())
    assert len(assignments) == len(dict(assignments))
    log_df = read_table(spark, data_dir, "impressions")
    purchase_ids = set(values(log_df.where("is_trade = 1"), "instance_id"))
    for subset in (
        assignments,
        assignments[: len(assignments) // 2],
        [pair for pair in assignments if pair[0] in purchase_ids],
    ):
        test_fraction = sum(split == "test" for _, split in subset) / len(subset)
        assert abs(test_fraction - 0.2) <= 2 / math.sqrt(len(subset))
    test_purchases_df = log_df.where("is_trade = 1").where(
        splitting.stable_test_flag("instance_id")
    )
    assert (
        set(values(test_purchases_df, "instance_id"))
        == {id_ for id_, split in assignments if split == "test"} & purchase_ids
    )
