"""Command-line interface: ``python -m tabwright JOB ...`` runs a job on the given directories.

Each job is a function below. Its parameters become CLI arguments and its docstring the help text.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tabwright.models.forest import SEED
from tabwright.plans.conversion import jobs as conversion
from tabwright.plans.conversion.ingest import load_deliveries
from tabwright.plans.conversion.maintenance import LogStore
from tabwright.plans.conversion.validation import CUTOFF_DAY
from tabwright.plans.diagnosis import jobs as diagnosis
from tabwright.plans.diagnosis.cohort import Cohort
from tabwright.plans.diagnosis.evaluation import compare_families, sweep_forest_seeds
from tabwright.session import build_session
from tabwright.sources.stored import StoredTable
from tabwright.streaming import ingest, scoring
from tabwright.streaming.runner import StreamJob


def load_log(spark: SparkSession, deliveries: str, output: str) -> None:
    """Load the log files under train/ and score/ into a typed table and a quarantine table."""
    print(f"accepted lines: {load_deliveries(spark, deliveries, output).count()}")


def build_features(
    spark: SparkSession, training_files: str, output: str, tz: str = "UTC"
) -> None:
    """Build the CSV feature table from labelled log files."""
    conversion.build_feature_table_from_files(spark, training_files, output, tz)


def refresh_features(
    spark: SparkSession, training_files: str, store: str, tz: str = "UTC"
) -> None:
    """Merge labelled log files into a log store and refresh its feature table."""
    log_store = LogStore(spark, store, tz)
    log_store.merge_files(training_files)
    log_store.refresh_features()


def score_files(
    spark: SparkSession,
    training_files: str,
    scoring_files: str,
    output: str,
    tz: str = "UTC",
) -> None:
    """Train on one directory of log files and write scores for another."""
    conversion.score_files(spark, training_files, scoring_files, output, tz)


def validate(
    spark: SparkSession, log: str, cutoff: int = CUTOFF_DAY, tz: str = "UTC"
) -> None:
    """Train on the earlier days of a Parquet log and print the log loss on the held-out days."""
    conversion.predict_conversions(
        "offline", spark.read.parquet(log), cutoff=cutoff, tz=tz
    )


def validate_files(
    spark: SparkSession,
    training_files: str,
    output: str,
    cutoff: int = CUTOFF_DAY,
    tz: str = "UTC",
) -> None:
    """Train on the earlier days of labelled log files and print the holdout log loss."""
    conversion.validate_from_files(spark, training_files, output, cutoff, tz)


def fit_purchases(
    spark: SparkSession, log: str, model: str, tz: str = "UTC", on_arrival: bool = False
) -> None:
    """Fit the purchase model on a Parquet log and save it; a stream needs --on-arrival."""
    conversion.fit_and_save(spark.read.parquet(log), model, tz, on_arrival)


def score_saved(spark: SparkSession, new_log: str, model: str, output: str) -> None:
    """Score a Parquet table of new impressions with a saved model and write the score file."""
    scored = conversion.score_with_saved_model(spark.read.parquet(new_log), model)
    conversion.publish_scores(scored, f"{output}/{conversion.SCORE_FILE}")


def classify_workbooks(
    spark: SparkSession,
    labelled: str,
    new: str,
    output: str,
    infer_layout: bool = False,
    seed: int = SEED,
    max_rows: int = 0,
) -> None:
    """Train a random forest on one directory of workbooks and predict diagnoses for another.

    With --infer-layout the workbooks may have any columns. --max-rows limits the training rows.
    """
    diagnosis.classify_workbook_folders(
        spark,
        labelled,
        new,
        output,
        infer_layout=infer_layout,
        seed=seed,
        max_rows=max_rows,
    )


def fit_diagnoses(
    spark: SparkSession, records: str, model: str, seed: int = SEED, max_rows: int = 0
) -> None:
    """Fit the diagnosis random forest on a Parquet table of records and save it."""
    diagnosis.fit_and_save(
        spark.read.parquet(records), model, seed=seed, max_rows=max_rows
    )


def compare_models(spark: SparkSession, records: str) -> None:
    """Print the holdout accuracy of the four diagnosis model families."""
    compare_families(Cohort.of(spark.read.parquet(records)).split_then_balance()).show()


def sweep_seeds(
    spark: SparkSession, records: str, trials: str, last_seed: int = 199
) -> None:
    """Start or resume a seed sweep for the diagnosis random forest and print the best trial."""
    splits = Cohort.of(spark.read.parquet(records)).split_then_balance()
    sweep_forest_seeds(splits, trials, range(1, last_seed + 1)).filter("is_best").show()


def tune_and_classify(
    spark: SparkSession,
    records: str,
    new_records: str,
    output: str,
    last_seed: int = 199,
) -> None:
    """Find the best random forest seed and use it to classify a Parquet table of new records."""
    tables = map(spark.read.parquet, (records, new_records))
    predictions = diagnosis.classify_with_best_seed(
        *tables, f"{output}/trials", range(1, last_seed + 1)
    )
    StoredTable(spark, f"{output}/predictions").replace(predictions)


def stream_log(
    spark: SparkSession, inbox: str, output: str, interval: str = ""
) -> None:
    """Ingest the available log files; with --interval "1 minute", keep polling for new ones."""
    ingest.ingest_log_files(
        StreamJob(spark, inbox, output, interval)
    ).awaitTermination()


def stream_scores(
    spark: SparkSession, inbox: str, model: str, output: str, interval: str = ""
) -> None:
    """Score the available Parquet impression files; with --interval, keep polling for new ones."""
    scoring.score_impressions(
        StreamJob(spark, inbox, output, interval), model
    ).awaitTermination()


def stream_diagnoses(
    spark: SparkSession, inbox: str, model: str, output: str, interval: str = ""
) -> None:
    """Predict diagnoses for the available workbooks; with --interval, keep polling for new ones."""
    scoring.classify_workbooks(
        StreamJob(spark, inbox, output, interval), model
    ).awaitTermination()


JOBS = (
    load_log,
    build_features,
    refresh_features,
    score_files,
    validate,
    validate_files,
    fit_purchases,
    score_saved,
    classify_workbooks,
    fit_diagnoses,
    compare_models,
    sweep_seeds,
    tune_and_classify,
    stream_log,
    stream_scores,
    stream_diagnoses,
)


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        option = f"--{parameter.name.replace('_', '-')}"
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        elif parameter.annotation is bool:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(
                option, type=parameter.annotation, default=parameter.default
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser("tabwright")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        _add_arguments(
            subparsers.add_parser(name, help=job.__doc__, description=job.__doc__), job
        )
    args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tabwright").setLevel(logging.INFO)
    args.pop("job")(build_session(), **args)
