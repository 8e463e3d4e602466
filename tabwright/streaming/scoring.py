"""Streaming enrichment and inference with precomputed statistics and trained models.

Each job loads its saved statistics or model at startup, so it uses the same ones after a restart.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tabwright.operators.joins import anti_join
from tabwright.plans.conversion.features import PURCHASE_COUNT, TrainingStatistics
from tabwright.plans.conversion.log import TIME, USER_AND_ITEM
from tabwright.plans.conversion.model import PurchaseModel
from tabwright.plans.conversion.profiles import PROFILE_FEATURES
from tabwright.plans.diagnosis.classifier import load_forest
from tabwright.plans.diagnosis.jobs import UNUSABLE
from tabwright.schemas import NEW_IMPRESSIONS, NEW_PATIENT_RECORDS
from tabwright.sources import workbooks
from tabwright.sources.delimited import SCORE
from tabwright.sources.workbooks import SHEET_KEY
from tabwright.streaming.runner import StreamJob

ENRICHMENT_COLUMNS = (
    PURCHASE_COUNT,
    *PROFILE_FEATURES,
    "category_match",
    "property_match",
    "buy_show_rate",
)
_DIAGNOSIS_SCHEMA = (
    "file_name string, sheet_row int, record_id bigint, predicted_diagnosis string"
)


def enrich_impressions(job: StreamJob, statistics_folder: str) -> StreamingQuery:
    """Append new impressions with purchase history, buyer profile and search match features."""
    statistics = TrainingStatistics.load(job.spark, statistics_folder)
    result_table = job.table()

    def process_batch(batch_df: DataFrame, commit_label: str) -> None:
        enriched_df = statistics.narrowed_to(batch_df).with_arrival_features(batch_df)
        result_table.append(
            enriched_df.select(
                "instance_id", *USER_AND_ITEM, TIME, *ENRICHMENT_COLUMNS
            ),
            commit_label,
        )

    return job.for_each_batch(job.read_parquet(NEW_IMPRESSIONS), process_batch)


def score_impressions(job: StreamJob, model_folder: str) -> StreamingQuery:
    """Append the predicted purchase probability of each new impression."""
    model = PurchaseModel.load(job.spark, model_folder)
    result_table = job.table()
    if not model.scores_on_arrival():
        raise ValueError(
            "this model uses activity counts, which would depend on batch boundaries"
        )

    def process_batch(batch_df: DataFrame, commit_label: str) -> None:
        scored_df = PurchaseModel(
            model.statistics.narrowed_to(batch_df), model.trees
        ).score(batch_df)
        result_table.append(scored_df.select("instance_id", TIME, SCORE), commit_label)

    return job.for_each_batch(job.read_parquet(NEW_IMPRESSIONS), process_batch)


def classify_workbooks(job: StreamJob, model_folder: str) -> StreamingQuery:
    """Append the predicted diagnosis of every record in incoming workbooks.

    Unreadable files and rows without a record ID go to the job's ``unusable`` table. Zero-byte
    files never appear in a micro-batch, so they are listed each time the job starts.
    """
    model = load_forest(job.spark, model_folder)
    result_table = job.table()
    rejected_table = job.table(UNUSABLE)
    result_table.create(StructType.fromDDL(_DIAGNOSIS_SCHEMA))

    def process_batch(files_df: DataFrame, commit_label: str) -> None:
        validated_df = workbooks.validate_workbooks(files_df, NEW_PATIENT_RECORDS)
        rejected_table.append(workbooks.get_rejected_input(validated_df), commit_label)
        predictions_df = model.name_diagnoses(workbooks.get_valid_records(validated_df))
        result_table.append(
            predictions_df.select(*SHEET_KEY, "record_id", "predicted_diagnosis"),
            commit_label,
        )

    empty_files_df = workbooks.list_empty_files(
        workbooks.scan_files(job.spark.read, job.inbox), job.inbox
    )
    if rejected_table.commits():
        empty_files_df = anti_join(empty_files_df, rejected_table.read(), "file_name")
    if not empty_files_df.isEmpty():
        validated_df = workbooks.validate_workbooks(empty_files_df, NEW_PATIENT_RECORDS)
        rejected_table.append(workbooks.get_rejected_input(validated_df))
    return job.for_each_batch(
        workbooks.scan_files(job.reader(), job.inbox), process_batch
    )
