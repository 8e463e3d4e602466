"""Evaluation and comparison of diagnosis models."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.models.forest import out_of_bag_votes
from tabwright.models.logistic import train_logistic
from tabwright.models.selection import SEEDS, seed_sweep
from tabwright.models.training import PREDICTION, class_totals, run_concurrently
from tabwright.operators.aggregates import mode_from_counts, group_counts
from tabwright.operators.encoding import FEATURES
from tabwright.operators.labels import LABEL_CODE, decode_labels, encode_labels
from tabwright.operators.metrics import accuracy, confusion_matrix, mark_best
from tabwright.operators.projection import append_rows
from tabwright.operators.ranking import add_global_rank
from tabwright.plans.diagnosis.classifier import (
    MODEL_FAMILIES,
    DiagnosisModel,
    linear_matrix,
    tree_matrix,
)
from tabwright.plans.diagnosis.cohort import COHORT_SOURCE, DIAGNOSIS, Cohort, Sides
from tabwright.workspace import materialize


def holdout_accuracy(model: DiagnosisModel, split: Sides) -> DataFrame:
    """Return one row with the test set size, the number of correct predictions and the accuracy."""
    return accuracy(
        model.predict_class(split.test()), LABEL_CODE, PREDICTION, "test_rows"
    )


def predict_holdout(model: DiagnosisModel, split: Sides) -> DataFrame:
    """Return all records of a leak-free split with the holdout accuracy.

    ``predicted`` is populated for test records only.
    """
    output_cols = [
        *split.cohort.id_cols,
        DIAGNOSIS,
        (F.col("test_rows") > 0).alias("is_test"),
    ]
    predictions = model.name_diagnoses(split.test(), "predicted").select(
        *output_cols, "predicted"
    )
    predictions = materialize(predictions, "holdout-predictions")
    records = predictions.unionByName(
        split.train().select(*output_cols), allowMissingColumns=True
    )
    return records.withColumn("accuracy", _scalar_accuracy(predictions))


def compare_families(
    split: Sides, settings: Mapping[str, Mapping[str, object]] | None = None
) -> DataFrame:
    """Fit each model family on the same split and flag the most accurate (the first, if tied)."""

    def evaluate(family: str) -> DataFrame:
        model = DiagnosisModel.fit(split, family, **(settings or {}).get(family, {}))
        order = F.lit(list(MODEL_FAMILIES).index(family)).alias("order")
        return holdout_accuracy(model, split).select(
            F.lit(family).alias("model"), "*", order
        )

    trials = append_rows(
        *run_concurrently(split.records.sparkSession, evaluate, MODEL_FAMILIES)
    )
    trials = materialize(trials.withColumnRenamed("n_rows", "n_test"), "family-trials")
    return mark_best(trials, "accuracy", "order").drop("order")


def sweep_forest_seeds(
    split: Sides,
    trials_folder: str,
    seeds: Iterable[int] = SEEDS,
    max_rows: int | None = None,
) -> DataFrame:
    """Evaluate one forest per seed on the test set of a leak-free split. The sweep is resumable."""
    trials = seed_sweep(
        tree_matrix(split.expanded().train, split.cohort.features),
        tree_matrix(split.test(), split.cohort.features),
        LABEL_CODE,
        trials_folder,
        seeds,
        id_cols=split.copy_ids(),
        max_rows=max_rows,
    )
    return trials.withColumnRenamed("n_rows", "n_test")


def compute_confusion_matrix(model: DiagnosisModel, split: Sides) -> DataFrame:
    """Count the test records for each pair of true and predicted outpatient diagnoses."""
    codes = [total.code for total in class_totals(split.records, LABEL_CODE)]
    cells = confusion_matrix(
        model.predict_class(split.test()), LABEL_CODE, PREDICTION, codes
    )
    cells = decode_labels(cells, LABEL_CODE, model.dictionary, DIAGNOSIS)
    cells = decode_labels(cells, PREDICTION, model.dictionary, "predicted")
    return cells.select(DIAGNOSIS, "predicted", "n_records", "row_share")


def compute_accuracy_by_source(model: DiagnosisModel, split: Sides) -> DataFrame:
    """Compute accuracy on the test set and on each source that was not used for training."""
    other_sources = split.cohort.records.filter(F.col("source") != COHORT_SOURCE)
    unseen = other_sources.unionByName(split.test().select(*other_sources.columns))
    metrics = accuracy(model.predict_class(unseen), LABEL_CODE, PREDICTION, by="source")
    return metrics.withColumnRenamed("n_rows", "n_scored")


def evaluate_majority_baseline(frequent_records: DataFrame) -> DataFrame:
    """Compute per-source accuracy when always predicting the most frequent outpatient diagnosis."""
    counts = group_counts(frequent_records, ["source", DIAGNOSIS], "records")
    outpatients = counts.filter(F.col("source") == COHORT_SOURCE)
    majority_class = outpatients.agg(mode_from_counts(DIAGNOSIS, "records")).scalar()
    predictions = counts.withColumn("predicted", majority_class)
    metrics = accuracy(
        predictions, DIAGNOSIS, "predicted", "records", by=["source", "predicted"]
    )
    return metrics.withColumnRenamed("n_rows", "n_records")


def predict_out_of_bag(cohort: Cohort) -> DataFrame:
    """Return the out-of-bag prediction for each outpatient, with the overall accuracy."""
    # Assign codes in name order so that tied votes (broken by lowest code) pick the first name.
    dictionary = add_global_rank(
        cohort.dictionary.select(DIAGNOSIS), [DIAGNOSIS]
    ).select(DIAGNOSIS, (F.col("rank") - 1).cast("int").alias(LABEL_CODE))
    records = encode_labels(
        cohort.outpatients().drop(LABEL_CODE), DIAGNOSIS, dictionary
    )
    matrix = tree_matrix(records).select(
        *cohort.id_cols, DIAGNOSIS, LABEL_CODE, FEATURES
    )
    votes = out_of_bag_votes(matrix, LABEL_CODE, cohort.id_cols)
    decoded = decode_labels(votes, PREDICTION, dictionary, "predicted")
    decoded = materialize(
        decoded.select(*cohort.id_cols, DIAGNOSIS, "oob_trees", "predicted"), "votes"
    )
    return decoded.withColumn(
        "oob_accuracy", _scalar_accuracy(decoded.filter("oob_trees > 0"))
    )


def fit_logistic_coefficients(cohort: Cohort) -> DataFrame:
    """Fit logistic regression coefficients per diagnosis on outpatients with no null features."""
    matrix = linear_matrix(cohort.outpatients())
    complete_rows = matrix.filter(F.forall(FEATURES, F.isnotnull))
    models = train_logistic(complete_rows, LABEL_CODE).describe(
        complete_rows, LABEL_CODE
    )
    decoded = decode_labels(models, LABEL_CODE, cohort.dictionary, DIAGNOSIS)
    return decoded.filter("n_positive < n_records").select(
        DIAGNOSIS, *models.columns[1:]
    )


def _scalar_accuracy(predictions: DataFrame) -> Column:
    return accuracy(predictions, DIAGNOSIS, "predicted").select("accuracy").scalar()
