"""Queries that count, encode, resample and split the patient records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators import encoding, labels, sampling, splitting
from tabwright.operators.labels import LABEL_CODE, RARE_CLASS_SIZE
from tabwright.operators.projection import select_columns
from tabwright.operators.sampling import APPEARANCES
from tabwright.plans.diagnosis.cohort import (
    DIAGNOSIS,
    RECORD_FEATURES,
    RECORD_KEY,
    Cohort,
    filter_frequent_diagnoses,
    cast_features_to_bigint,
    with_sex_code,
)
from tabwright.sources.stored import StoredTable, write_splits
from tabwright.sources.tables import read_table
from tabwright.workspace import new_folder_path


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all diagnoses by record count, with a label code and deficit for the frequent ones."""
    return labels.class_distribution(
        read_table(spark, data_dir, "patient_records"), DIAGNOSIS
    )


def encode_cohort_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode sex and diagnosis for outpatients with frequent diagnoses and save the label index."""
    cohort = Cohort.of(read_table(spark, data_dir, "patient_records"))
    StoredTable(spark, new_folder_path(spark, "diagnosis-codes")).replace(
        cohort.dictionary
    )
    encoded = with_sex_code(cohort.outpatients())
    columns = ["record_id", DIAGNOSIS, LABEL_CODE, *RECORD_FEATURES]
    return select_columns(encoded, columns, rename={"sex": "sex_code"})


def encode_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode source and sex in labelled and new records, using the labelled set's sorted values."""
    labelled_records, new_records = (
        read_table(spark, data_dir, table).select(
            F.lit(dataset).alias("dataset"), "record_id", "source", "sex"
        )
        for dataset, table in (
            ("labelled", "patient_records"),
            ("new", "new_patient_records"),
        )
    )
    encoded = encoding.encode_strings(
        labelled_records.unionByName(new_records), labelled_records, ["source", "sex"]
    )
    return encoded.drop("source", "sex")


def integer_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's features as an integer array, with -999 for missing values."""
    records = cast_features_to_bigint(read_table(spark, data_dir, "patient_records"))
    return records.select(
        "record_id", DIAGNOSIS, F.array(*RECORD_FEATURES).alias("features")
    )


def sample_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a stratified sample with replacement, preserving each diagnosis's record count."""
    records = read_table(spark, data_dir, "patient_records")
    sampled = sampling.sample_per_class(records, DIAGNOSIS, None, RECORD_KEY)
    return sampled.select(DIAGNOSIS, "draw", "record_id")


def oversample_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly oversample records with frequent diagnoses to equal class sizes."""
    records = filter_frequent_diagnoses(read_table(spark, data_dir, "patient_records"))
    balanced = sampling.oversample(records, DIAGNOSIS, RECORD_KEY)
    return balanced.select(*records.columns, (F.col("appearance") > 1).alias("is_copy"))


def approx_balanced_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a resample that is balanced in expectation and return each record's count in it."""
    records = read_table(spark, data_dir, "patient_records")
    weighted = sampling.add_approx_oversampling_weights(
        records, DIAGNOSIS, RECORD_KEY, more_than=RARE_CLASS_SIZE
    )
    resampled = sampling.repeat_rows(weighted, APPEARANCES, "appearance")
    StoredTable(spark, new_folder_path(spark, "resample")).replace(
        resampled.select(*records.columns, "appearance")
    )
    return weighted.select("record_id", DIAGNOSIS, "expected_appearances", APPEARANCES)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an exact 80/20 random train/test split and return each record's assignment."""
    split = splitting.random_split(
        read_table(spark, data_dir, "patient_records"), RECORD_KEY
    )
    return write_splits(split, new_folder_path(spark, "split")).select(
        "record_id", DIAGNOSIS, "side"
    )


def balance_then_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample before splitting and write both splits.

    Return each outpatient's train and test row counts, flagging records that leak across splits.
    """
    splits = Cohort.of(
        read_table(spark, data_dir, "patient_records")
    ).balance_then_split()
    write_splits(splits.expanded(), new_folder_path(spark, "split"))
    in_both_splits = (F.col("train_rows") > 0) & (F.col("test_rows") > 0)
    return splits.records.select(
        "record_id", DIAGNOSIS, "train_rows", "test_rows", in_both_splits.alias("leaks")
    )


def split_then_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split first, oversample only the training set and write both splits.

    Return each outpatient's split assignment and row count.
    """
    splits = Cohort.of(
        read_table(spark, data_dir, "patient_records")
    ).split_then_balance()
    write_splits(splits.expanded(), new_folder_path(spark, "split"))
    return splits.records.select(
        "record_id",
        DIAGNOSIS,
        (F.col("test_rows") > 0).alias("is_test"),
        (F.col("train_rows") + F.col("test_rows")).alias(APPEARANCES),
    )
