"""Entry points for the conversion workflow.

Jobs write to an output folder through :mod:`tabwright.sources.stored` and are idempotent: a rerun,
even after an interruption, replaces the outputs without duplicating rows.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tabwright.plans.conversion.features import (
    STREAMING_FEATURES,
    MODEL_FEATURES,
    TRAINING_COLUMNS,
    TrainingLog,
    prepare_training_rows,
)
from tabwright.plans.conversion.ingest import QUARANTINE, delivered_rows
from tabwright.plans.conversion.model import PurchaseModel
from tabwright.plans.conversion.profiles import (
    build_all_item_profiles,
    build_fallback_profile,
)
from tabwright.plans.conversion.validation import (
    CUTOFF_DAY,
    validate_conversion,
    validate_lines,
)
from tabwright.sources.delimited import (
    SCORE,
    read_feature_table,
    read_scores,
    write_feature_table,
    write_scores,
)
from tabwright.sources.log_files import LINE_KEY
from tabwright.sources.stored import VersionedOutput, StoredTable
from tabwright.workspace import scratch_scope

FEATURE_TABLE = "features"
SCORE_FILE = "scores"


def publish_text_table(table: DataFrame, folder: str) -> DataFrame:
    """Commit a table as a new CSV version of ``folder`` and read it back."""
    with VersionedOutput(table.sparkSession, folder).new_commit() as version_path:
        write_feature_table(table, version_path)
    return read_feature_table(table.sparkSession, version_path, table.schema)


def publish_scores(scored: DataFrame, folder: str) -> DataFrame:
    """Commit a space-separated score file as a new version of ``folder`` and read it back."""
    with VersionedOutput(scored.sparkSession, folder).new_commit() as version_path:
        write_scores(scored, version_path)
    return read_scores(scored.sparkSession, version_path)


@scratch_scope()
def build_feature_table(
    log: DataFrame, output_folder: str, tz: str = "UTC"
) -> DataFrame:
    """Write the training features, formatted time and parsed lists to the ``features`` table.

    Returns the training columns of the stored table.
    """
    features = TrainingLog.prepare(log, tz, keep_lists=True).features()
    stored = publish_text_table(features, f"{output_folder}/{FEATURE_TABLE}")
    return stored.select(*TRAINING_COLUMNS)


@scratch_scope()
def build_feature_table_from_files(
    spark: SparkSession, input_folder: str, output_folder: str, tz: str = "UTC"
) -> DataFrame:
    """Build the feature table from a folder of labelled log files, quarantining invalid lines."""
    quarantine = StoredTable(spark, f"{output_folder}/{QUARANTINE}")
    with delivered_rows(spark, input_folder, quarantine.replace) as log:
        return build_feature_table(log, output_folder, tz)


@scratch_scope()
def build_item_profiles(log: DataFrame, output_folder: str) -> DataFrame:
    """Write item buyer profiles to ``profiles`` and the unseen-item default to ``fallback``."""
    train_df = prepare_training_rows(log)
    fallback = StoredTable(log.sparkSession, f"{output_folder}/fallback")
    profiles = StoredTable(log.sparkSession, f"{output_folder}/profiles")
    fallback.replace(build_fallback_profile(train_df))
    profiles.replace(build_all_item_profiles(train_df, fallback.read()))
    return profiles.read()


def predict_conversions(
    mode: Literal["offline", "submission"],
    log: DataFrame,
    new_log: DataFrame | None = None,
    output_folder: str | None = None,
    cutoff: int = CUTOFF_DAY,
    tz: str = "UTC",
) -> DataFrame:
    """Train the purchase model and score impressions.

    ``offline`` trains on the days before ``cutoff`` and returns scores and log loss for the
    holdout days. ``submission`` trains on the full log and writes scores for ``new_log``.
    """
    if mode == "offline":
        return validate_conversion(log, cutoff, tz)
    if mode != "submission":
        raise ValueError(f"mode must be 'offline' or 'submission', not {mode!r}")
    if new_log is None or output_folder is None:
        raise ValueError("submission mode needs new_log and output_folder")
    with scratch_scope():
        model = PurchaseModel.fit(TrainingLog.prepare(log, tz))
        return publish_scores(model.score(new_log), f"{output_folder}/{SCORE_FILE}")


@scratch_scope()
def validate_from_files(
    spark: SparkSession,
    training_folder: str,
    output_folder: str,
    cutoff: int = CUTOFF_DAY,
    tz: str = "UTC",
) -> DataFrame:
    """Run offline validation on a folder of labelled log files, quarantining invalid lines.

    Each line is assigned to train or holdout by its timestamp. Returns ``holdout_scores``.
    """
    quarantine = StoredTable(spark, f"{output_folder}/{QUARANTINE}")
    scores = StoredTable(spark, f"{output_folder}/holdout_scores")
    with delivered_rows(spark, training_folder, quarantine.replace) as lines:
        scores.replace(validate_lines(lines, cutoff, tz))
    return scores.read()


@scratch_scope()
def score_files(
    spark: SparkSession,
    training_folder: str,
    scoring_folder: str,
    output_folder: str,
    tz: str = "UTC",
) -> DataFrame:
    """Build the feature table and the score file from training and scoring log files.

    Returns the ``line_scores`` table, which maps each score to its source file and line.
    """
    training_quarantine = StoredTable(spark, f"{output_folder}/{QUARANTINE}/training")
    scoring_quarantine = StoredTable(spark, f"{output_folder}/{QUARANTINE}/scoring")
    line_scores = StoredTable(spark, f"{output_folder}/line_scores")

    with delivered_rows(spark, training_folder, training_quarantine.replace) as log:
        training_log = TrainingLog.prepare(log, tz, keep_lists=True)
    publish_text_table(training_log.features(), f"{output_folder}/{FEATURE_TABLE}")
    model = PurchaseModel.fit(training_log)

    with delivered_rows(
        spark, scoring_folder, scoring_quarantine.replace, labelled=False
    ) as new_log:
        line_scores.replace(
            model.score(new_log).select(*LINE_KEY, "instance_id", SCORE)
        )
    publish_scores(line_scores.read(), f"{output_folder}/{SCORE_FILE}")
    return line_scores.read()


def fit_and_save(
    log: DataFrame, model_folder: str, tz: str = "UTC", on_arrival: bool = False
) -> PurchaseModel:
    """Train on the full log and save all artifacts needed for scoring.

    With ``on_arrival``, activity counts are excluded so the model can be used for streaming.
    """
    features = STREAMING_FEATURES if on_arrival else MODEL_FEATURES
    model = PurchaseModel.fit(TrainingLog.prepare(log, tz), features)
    model.save(model_folder)
    return model


def score_with_saved_model(new_log: DataFrame, model_folder: str) -> DataFrame:
    """Add features and scores using a model from :func:`fit_and_save`, without the training log."""
    return PurchaseModel.load(new_log.sparkSession, model_folder).score(new_log)
