"""Queries on delivered log files and workbooks.

The deliveries are archived in the tables ``log_lines`` and ``workbooks``. Reports read the archive
directly. Queries that run a file-based job restore the files first and pass in their folder paths.
"""

from pyspark.sql import DataFrame, SparkSession

from tabwright import filesystem
from tabwright.plans.conversion import jobs as conversion_jobs
from tabwright.plans.conversion.ingest import load_deliveries
from tabwright.plans.conversion.maintenance import LogStore
from tabwright.plans.diagnosis import jobs as diagnosis_jobs
from tabwright.schemas import NEW_PATIENT_RECORDS
from tabwright.sources import log_files, workbooks
from tabwright.sources.archive import restore_binary_files, restore_text_files
from tabwright.sources.deliveries import (
    LABELLED_FOLDER,
    NEW_FOLDER,
    SCORING_FOLDER,
    TRAINING_FOLDER,
    is_under_folders,
)
from tabwright.sources.tables import read_table, read_table_repartitioned
from tabwright.workspace import new_folder_path

_RESTORERS = {"log_lines": restore_text_files, "workbooks": restore_binary_files}


def _restore(
    spark: SparkSession, data_dir: str, archive: str, *folders: str
) -> list[str]:
    """Restore the given top-level archive folders under a common root and return their paths."""
    root = new_folder_path(spark, "deliveries")
    _RESTORERS[archive](
        read_table(spark, data_dir, archive).filter(is_under_folders(*folders)), root
    )
    paths = [f"{root}/{folder}" for folder in folders]
    for path in paths:
        filesystem.make_directory(spark, path)
    return paths


def load_impression_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lines that match the log schema as typed rows and quarantine the rest."""
    training, _ = _restore(
        spark, data_dir, "log_lines", TRAINING_FOLDER, SCORING_FOLDER
    )
    return load_deliveries(
        spark, filesystem.parent(spark, training), new_folder_path(spark, "log")
    )


def validate_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each log file's missing columns and its rejected line counts by reason."""
    return log_files.validate_files(
        read_table_repartitioned(spark, data_dir, "log_lines")
    )


def rejected_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that loading would quarantine, with their rejection reason and raw text."""
    validated = log_files.parse_and_validate_deliveries(
        read_table_repartitioned(spark, data_dir, "log_lines")
    )
    return log_files.get_rejected_lines(validated)


def infer_log_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column names and types from the log files."""
    return log_files.infer_column_types(
        read_table_repartitioned(spark, data_dir, "log_lines")
    )


def log_files_to_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training feature table from the labelled log files and return its contents."""
    (training,) = _restore(spark, data_dir, "log_lines", TRAINING_FOLDER)
    output = new_folder_path(spark, "training")
    return conversion_jobs.build_feature_table_from_files(spark, training, output)


def score_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled log files and predict each unlabelled line's purchase probability."""
    training, scoring = _restore(
        spark, data_dir, "log_lines", TRAINING_FOLDER, SCORING_FOLDER
    )
    return conversion_jobs.score_files(
        spark, training, scoring, new_folder_path(spark, "scoring")
    )


def validate_conversion_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled lines before day 24 and return scores and log loss from day 24 onward."""
    (training,) = _restore(spark, data_dir, "log_lines", TRAINING_FOLDER)
    return conversion_jobs.validate_from_files(
        spark, training, new_folder_path(spark, "validation")
    )


def merge_log_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the labelled files into the stored log and return it; ``inserted`` flags new rows."""
    (training,) = _restore(spark, data_dir, "log_lines", TRAINING_FOLDER)
    store = LogStore(spark, new_folder_path(spark, "log-store"))
    store.start(read_table(spark, data_dir, "impressions"))
    store.merge_files(training)
    return store.log.read().drop("log_date")


def refresh_features_with_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the labelled files as late-arriving data and refresh the stored training features."""
    (training,) = _restore(spark, data_dir, "log_lines", TRAINING_FOLDER)
    store = LogStore(spark, new_folder_path(spark, "log-store"))
    store.start(read_table(spark, data_dir, "impressions"))
    store.refresh_features()
    store.merge_files(training)
    return store.refresh_features()


def load_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all numbered records from the labelled and new workbooks as typed rows."""
    folders = _restore(spark, data_dir, "workbooks", LABELLED_FOLDER, NEW_FOLDER)
    return diagnosis_jobs.load_workbook_folders(
        spark, folders, new_folder_path(spark, "records")
    )


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records directly from the new workbooks without writing an output table."""
    (folder,) = _restore(spark, data_dir, "workbooks", NEW_FOLDER)
    return workbooks.read_workbooks(spark, folder, NEW_PATIENT_RECORDS)


def infer_workbook_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column names and types for each folder of workbooks, without assuming a layout."""
    files = read_table_repartitioned(spark, data_dir, "workbooks")
    return workbooks.infer_columns(workbooks.decode_sheet_rows(files))


def classify_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each record in the new workbooks, balancing classes before the train/test split."""
    labelled, new = _restore(spark, data_dir, "workbooks", LABELLED_FOLDER, NEW_FOLDER)
    output = new_folder_path(spark, "diagnoses")
    return diagnosis_jobs.classify_workbook_folders(spark, labelled, new, output)


def classify_inferred_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each row in the new workbooks using features inferred from the labelled ones."""
    labelled, new = _restore(spark, data_dir, "workbooks", LABELLED_FOLDER, NEW_FOLDER)
    output = new_folder_path(spark, "diagnoses")
    return diagnosis_jobs.classify_workbook_folders(
        spark, labelled, new, output, infer_layout=True
    )
