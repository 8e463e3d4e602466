"""Queries that replay a full table through a streaming job and return the job's output table.

The input arrives in several batches, and the job stops and resumes between them.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabwright.plans.conversion import jobs as conversion_jobs
from tabwright.plans.conversion.features import ConversionFeatures
from tabwright.plans.diagnosis import jobs as diagnosis_jobs
from tabwright.sources.archive import restore_binary_files, restore_text_files
from tabwright.sources.deliveries import (
    NEW_FOLDER,
    SCORING_FOLDER,
    TRAINING_FOLDER,
    is_under_folders,
)
from tabwright.sources.tables import read_table
from tabwright.streaming import counts, ingest, scoring
from tabwright.streaming.replay import deliver_parquet, replay
from tabwright.streaming.runner import StreamJob
from tabwright.workspace import new_folder_path

# Batching by row index spreads duplicate rows across different batches.
_ROW_INDEX = "_metadata.row_index"


def _replay_as_stream(
    df: DataFrame,
    start_query: Callable[[StreamJob], StreamingQuery],
    batch_key: str = _ROW_INDEX,
    write_batch: Callable[[DataFrame, str], None] = deliver_parquet,
) -> DataFrame:
    spark = df.sparkSession
    job = StreamJob(
        spark, new_folder_path(spark, "inbox"), new_folder_path(spark, "stream")
    )
    replay(df, batch_key, job, start_query, write_batch)
    return job.table().read()


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest log files as a stream and return their lines as typed rows."""
    lines = read_table(spark, data_dir, "log_lines")
    lines = lines.filter(is_under_folders(TRAINING_FOLDER, SCORING_FOLDER))
    return _replay_as_stream(
        lines, ingest.ingest_log_files, "file_name", restore_text_files
    )


def stream_clean_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the impression stream and drop incomplete rows."""
    return _replay_as_stream(
        read_table(spark, data_dir, "impressions"), ingest.clean_impressions
    )


def stream_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each user's hourly and daily impression counts."""
    return _replay_as_stream(
        read_table(spark, data_dir, "impressions"), counts.track_user_activity
    )


def stream_prior_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prior purchases per user, item and second, correcting for late-arriving purchases."""
    impressions = read_table(spark, data_dir, "impressions")
    return _replay_as_stream(impressions, counts.track_prior_purchases).drop(
        "purchased"
    )


def stream_scoring_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich a stream of new impressions with purchase history, buyer profiles and match counts."""
    statistics_dir = new_folder_path(spark, "statistics")
    ConversionFeatures().fit(read_table(spark, data_dir, "impressions")).save(
        statistics_dir
    )
    start_query = partial(scoring.enrich_impressions, statistics_folder=statistics_dir)
    return _replay_as_stream(
        read_table(spark, data_dir, "new_impressions"), start_query
    )


def stream_score_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the conversion model and score a stream of new impressions."""
    model_dir = new_folder_path(spark, "purchase-model")
    impressions = read_table(spark, data_dir, "impressions")
    conversion_jobs.fit_and_save(impressions, model_dir, on_arrival=True)
    start_query = partial(scoring.score_impressions, model_folder=model_dir)
    return _replay_as_stream(
        read_table(spark, data_dir, "new_impressions"), start_query
    )


def stream_classify_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the diagnosis model and classify the records in a stream of new workbooks."""
    model_dir = new_folder_path(spark, "forest")
    diagnosis_jobs.fit_and_save(
        read_table(spark, data_dir, "patient_records"), model_dir
    )
    workbooks = read_table(spark, data_dir, "workbooks").filter(
        is_under_folders(NEW_FOLDER)
    )
    start_query = partial(scoring.classify_workbooks, model_folder=model_dir)
    return _replay_as_stream(workbooks, start_query, "file_name", restore_binary_files)
