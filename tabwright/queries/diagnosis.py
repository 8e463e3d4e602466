"""Queries that train, evaluate and apply diagnosis models.

Unless stated otherwise, all queries use the same train/test split of the outpatients: 20% is held
out, and the training set is class-balanced.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tabwright.models.selection import SEEDS
from tabwright.models.training import PREDICTION, importance_table
from tabwright.plans.diagnosis import evaluation, jobs
from tabwright.plans.diagnosis.classifier import DiagnosisModel
from tabwright.plans.diagnosis.cohort import (
    RECORD_FEATURES,
    Cohort,
    filter_frequent_diagnoses,
)
from tabwright.sources.tables import read_table
from tabwright.workspace import new_folder_path


def _load_cohort(spark: SparkSession, data_dir: str) -> Cohort:
    return Cohort.of(read_table(spark, data_dir, "patient_records"))


def _fit_and_predict_holdout(
    spark: SparkSession, data_dir: str, family: str
) -> DataFrame:
    split = _load_cohort(spark, data_dir).split_then_balance()
    return evaluation.predict_holdout(DiagnosisModel.fit(split, family), split)


def classify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each new record with the random forest and include its holdout accuracy."""
    return jobs.classify_records(
        read_table(spark, data_dir, "patient_records"),
        read_table(spark, data_dir, "new_patient_records"),
    )


def forest_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return true and predicted diagnoses for a random forest of 10 unpruned trees."""
    return _fit_and_predict_holdout(spark, data_dir, "forest")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest and return its feature importances."""
    model = DiagnosisModel.fit(_load_cohort(spark, data_dir).split_then_balance())
    return importance_table(spark, RECORD_FEATURES, model.classifier.importances())


def train_multiclass_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the gradient-boosted trees and return each feature's share of total gain."""
    model = DiagnosisModel.fit(
        _load_cohort(spark, data_dir).split_then_balance(), "boosted"
    )
    return importance_table(spark, RECORD_FEATURES, model.classifier.importances())


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new record's class code and diagnosis with the alternative logistic model."""
    model = DiagnosisModel.fit(
        _load_cohort(spark, data_dir).split_then_balance(), "logistic"
    )
    predictions = model.name_diagnoses(
        read_table(spark, data_dir, "new_patient_records")
    )
    return predictions.select("record_id", PREDICTION, "predicted_diagnosis")


def logistic_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return true and predicted diagnoses for one-vs-rest logistic regression."""
    return _fit_and_predict_holdout(spark, data_dir, "logistic")


def boosted_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return true and predicted diagnoses after 100 boosting rounds at depth 3."""
    return _fit_and_predict_holdout(spark, data_dir, "boosted")


def stochastic_boosted_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return true and predicted diagnoses after 1,000 subsampled boosting rounds at depth 5."""
    return _fit_and_predict_holdout(spark, data_dir, "stochastic_boosted")


def compare_diagnosis_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout accuracy of the four model families and flag the best."""
    return evaluation.compare_families(
        _load_cohort(spark, data_dir).split_then_balance()
    )


def forest_seed_sweep(
    spark: SparkSession, data_dir: str, seeds: Iterable[int] = SEEDS
) -> DataFrame:
    """Compute the forest's holdout accuracy per seed (default: 1 to 199) and flag the best."""
    split = _load_cohort(spark, data_dir).split_then_balance()
    return evaluation.sweep_forest_seeds(split, new_folder_path(spark, "trials"), seeds)


def classify_with_best_seed(
    spark: SparkSession, data_dir: str, seeds: Iterable[int] = SEEDS
) -> DataFrame:
    """Classify each new record with the best forest from a seed sweep (default: 1 to 199)."""
    return jobs.classify_with_best_seed(
        read_table(spark, data_dir, "patient_records"),
        read_table(spark, data_dir, "new_patient_records"),
        new_folder_path(spark, "trials"),
        seeds,
    )


def diagnosis_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forest's holdout confusion matrix, including zero-count cells."""
    split = _load_cohort(spark, data_dir).split_then_balance()
    return evaluation.compute_confusion_matrix(DiagnosisModel.fit(split), split)


def forest_accuracy_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the forest trained on outpatients generalises to each source."""
    split = _load_cohort(spark, data_dir).split_then_balance()
    return evaluation.compute_accuracy_by_source(DiagnosisModel.fit(split), split)


def forest_out_of_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-bag predictions for all outpatients, without splitting or class balancing."""
    return evaluation.predict_out_of_bag(_load_cohort(spark, data_dir))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic coefficients per diagnosis to convergence on all complete outpatient records."""
    return evaluation.fit_logistic_coefficients(_load_cohort(spark, data_dir))


def majority_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-source accuracy when always predicting the most frequent outpatient diagnosis."""
    records = read_table(spark, data_dir, "patient_records")
    return evaluation.evaluate_majority_baseline(filter_frequent_diagnoses(records))
