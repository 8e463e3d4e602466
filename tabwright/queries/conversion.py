"""Queries that train, evaluate and apply the purchase model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.models.training import importance_table
from tabwright.operators.metrics import calibration_curve
from tabwright.plans.conversion import jobs, validation
from tabwright.plans.conversion.features import PURCHASE_COUNT, build_training_features
from tabwright.plans.conversion.log import LABEL
from tabwright.plans.conversion.model import fit_trees
from tabwright.plans.conversion.profiles import PROFILE_FEATURES
from tabwright.sources.delimited import SCORE
from tabwright.sources.stored import StoredTable
from tabwright.sources.tables import read_table
from tabwright.workspace import materialize, new_folder_path


def validate_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the days before day 24 and return scores and log loss from day 24 onward."""
    return jobs.predict_conversions(
        "offline", read_table(spark, data_dir, "impressions")
    )


def validate_from_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run holdout validation on a stored feature table.

    The features are built from the full log, so leakage makes the result optimistic.
    """
    table = StoredTable(spark, new_folder_path(spark, "features"))
    table.replace(build_training_features(read_table(spark, data_dir, "impressions")))
    return validation.validate_feature_table(table.read())


def validate_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout scores and log loss using point-in-time buyer profiles.

    A training row's own purchase is excluded from its profile to avoid target leakage.
    """
    log = read_table(spark, data_dir, "impressions")
    return validation.validate_conversion(log, point_in_time=True)


def train_binary_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the purchase model on the full log and return each feature's share of total gain."""
    trees = fit_trees(
        build_training_features(read_table(spark, data_dir, "impressions"))
    )
    return importance_table(spark, trees.names, trees.importances())


def score_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout calibration curve: predicted versus observed purchase rate per bin."""
    return calibration_curve(validate_conversion(spark, data_dir), LABEL, SCORE)


def score_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new impressions and read their purchase probabilities back from the score file."""
    return jobs.predict_conversions(
        "submission",
        read_table(spark, data_dir, "impressions"),
        read_table(spark, data_dir, "new_impressions"),
        new_folder_path(spark, "submission"),
    )


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lookup features and scores from a reloaded model, with the scores before saving."""
    folder = new_folder_path(spark, "purchase-model")
    model = jobs.fit_and_save(read_table(spark, data_dir, "impressions"), folder)
    # There is no join key, so preserve the raw columns in a struct for the second scoring pass.
    new_log = read_table(spark, data_dir, "new_impressions").withColumn(
        "raw", F.struct("*")
    )
    scored = model.score(new_log).select(
        "raw.*", F.col(SCORE).alias("score_before_saving")
    )
    rescored = jobs.score_with_saved_model(materialize(scored, "first-scores"), folder)
    return rescored.select(
        "instance_id", PURCHASE_COUNT, *PROFILE_FEATURES, SCORE, "score_before_saving"
    )


def baseline_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout log loss for the overall and per-item purchase rate baselines."""
    return validation.compute_baseline_losses(
        read_table(spark, data_dir, "impressions")
    )


def conversion_loss_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and holdout log loss after each of 80 boosting rounds and flag the best."""
    return validation.compute_loss_by_round(read_table(spark, data_dir, "impressions"))


def rolling_day_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss and AUC for each of days 19 to 24, retraining on the preceding days."""
    return validation.backtest(read_table(spark, data_dir, "impressions"))
