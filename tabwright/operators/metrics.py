"""Evaluation metrics. They take plain columns, so they apply to both rules and models."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.columns import ColumnOrName, ColumnNames, as_names
from tabwright.functions.numbers import PROBABILITY_EPSILON, cross_entropy, safe_ratio
from tabwright.operators.aggregates import group_counts


def log_loss(
    df: DataFrame,
    label: str,
    prob: ColumnOrName,
    eps: float = PROBABILITY_EPSILON,
    by: ColumnNames = (),
) -> DataFrame:
    """Compute ``n_rows`` and ``log_loss`` (mean cross-entropy) over the rows labelled 0 or 1."""
    return (
        df.filter(F.col(label).isin(0, 1))
        .groupBy(*as_names(by))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(cross_entropy(label, prob, eps)).alias("log_loss"),
        )
    )


def accuracy(
    df: DataFrame,
    label: str,
    prediction: str,
    weight: str | None = None,
    by: ColumnNames = (),
) -> DataFrame:
    """Compute ``n_rows``, ``n_correct`` and ``accuracy``. Nulls count as incorrect."""
    row_weight = F.col(weight) if weight else F.lit(1)
    correct_weight = F.when(F.col(label) == F.col(prediction), row_weight)
    counts = df.groupBy(*as_names(by)).agg(
        F.coalesce(F.sum(row_weight), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(correct_weight), F.lit(0)).alias("n_correct"),
    )
    return counts.withColumn("accuracy", safe_ratio("n_correct", "n_rows"))


def area_under_roc(df: DataFrame, label: str, score: str) -> float | None:
    """Return the exact ROC AUC, or ``None`` unless both labels 0 and 1 are present."""
    labelled = df.filter(F.col(label).isin(0, 1)).select(
        label, F.col(score).cast("double")
    )
    if labelled.select(label).distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(
        labelCol=label, rawPredictionCol=score, numBins=0
    )
    return evaluator.evaluate(labelled)


def calibration_curve(
    df: DataFrame, label: str, prob: str, n_bins: int = 20
) -> DataFrame:
    """Compute the mean probability and observed positive rate per equal-width bin of [0, 1]."""
    bin_index = F.least(F.floor(F.col(prob) * n_bins), F.lit(n_bins - 1))
    return (
        df.filter(F.col(label).isin(0, 1))
        .groupBy((bin_index / n_bins).alias("band_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(prob).alias("mean_probability"),
            F.avg(label).alias("observed_rate"),
        )
    )


def prediction_table(
    df: DataFrame, id_cols: ColumnNames, label: str, prediction: str
) -> DataFrame:
    """Return each row's ``actual`` and ``predicted`` class with an ``is_correct`` flag."""
    return df.select(
        *as_names(id_cols),
        F.col(label).alias("actual"),
        F.col(prediction).alias("predicted"),
        F.coalesce(F.col(label) == F.col(prediction), F.lit(False)).alias("is_correct"),
    )


def confusion_matrix(
    df: DataFrame, label: str, prediction: str, codes: list[int]
) -> DataFrame:
    """Count rows by true and predicted class code, filling empty cells with zero.

    ``row_share`` is the count normalised by true class size, or null if that class has no rows.
    """
    exploded_codes = F.explode(F.lit(codes).cast("array<int>"))
    cells = df.sparkSession.range(1).select(exploded_codes.alias(label))
    cells = cells.withColumn(prediction, exploded_codes)
    counts = group_counts(df, [label, prediction], "n_records")
    class_size = F.sum("n_records").over(Window.partitionBy(label))
    return (
        cells.join(counts, [label, prediction], "left")
        .fillna(0, "n_records")
        .withColumn("row_share", safe_ratio("n_records", class_size))
    )


def best_trial(
    trials: DataFrame, metric: str, param: str, lower_is_better: bool = False
) -> DataFrame:
    """Return the trial with the best metric, breaking ties by the smallest ``param``."""
    metric_order = (
        F.asc_nulls_last(metric) if lower_is_better else F.desc_nulls_last(metric)
    )
    return trials.orderBy(metric_order, param).limit(1)


def mark_best(
    trials: DataFrame, metric: str, param: str, lower_is_better: bool = False
) -> DataFrame:
    """Add an ``is_best`` flag for the trial selected by :func:`best_trial`."""
    best_param = (
        best_trial(trials, metric, param, lower_is_better).select(param).scalar()
    )
    return trials.withColumn("is_best", F.col(param) == best_param)
