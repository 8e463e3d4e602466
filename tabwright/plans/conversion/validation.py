"""Out-of-time validation of purchase predictions.

Days are days of the month. The holdout is scored without cleaning, like new impressions, and is
evaluated on its rows labelled 0 or 1.
"""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.numbers import clip_probability, cross_entropy, safe_ratio
from tabwright.models.boosting import BoostedTrees, to_probability
from tabwright.models.training import MAX_CONCURRENT_FITS, run_concurrently
from tabwright.operators.joins import join_aggregate
from tabwright.operators.metrics import area_under_roc, log_loss, mark_best
from tabwright.operators.splitting import Split, split_by_time
from tabwright.plans.conversion.features import TrainingLog
from tabwright.plans.conversion.log import (
    LABEL,
    TIME,
    clean_log,
    is_purchase,
    with_day_and_hour,
)
from tabwright.plans.conversion.model import (
    PurchaseModel,
    fit_trees,
    build_labelled_matrix,
    score_features,
)
from tabwright.sources.delimited import SCORE
from tabwright.sources.log_files import LINE_KEY
from tabwright.workspace import materialize

logger = logging.getLogger(__name__)

CUTOFF_DAY = 24
BACKTEST_DAYS = range(19, 25)


def split_by_day(log: DataFrame, cutoff: int = CUTOFF_DAY, tz: str = "UTC") -> Split:
    """Add ``day`` and split the raw log into training (before ``cutoff``) and holdout sets."""
    return split_by_time(with_day_and_hour(log, tz).drop("hour"), "day", cutoff)


def validate_conversion(
    log: DataFrame,
    cutoff: int = CUTOFF_DAY,
    tz: str = "UTC",
    point_in_time: bool = False,
) -> DataFrame:
    """Score the holdout using a model and feature statistics fitted only on days before ``cutoff``."""
    train, holdout = split_by_day(log, cutoff, tz)
    model = PurchaseModel.fit(
        TrainingLog.prepare(train, tz), point_in_time=point_in_time
    )
    return _with_log_loss(model.score(holdout))


def validate_lines(
    lines: DataFrame, cutoff: int = CUTOFF_DAY, tz: str = "UTC"
) -> DataFrame:
    """Run the same validation as :func:`validate_conversion` on the accepted lines of log files.

    Each score includes its source file and line. ``train_rows`` counts the distinct, clean training rows.
    """
    train, holdout = split_by_day(lines, cutoff, tz)
    prepared = TrainingLog.prepare(train, tz)
    train_count = F.lit(prepared.cleaned().count()).cast("bigint")
    scored = (
        PurchaseModel.fit(prepared).score(holdout).withColumn("train_rows", train_count)
    )
    return _with_log_loss(
        scored, [*LINE_KEY, "instance_id", LABEL, SCORE, "train_rows"]
    )


def validate_feature_table(features: DataFrame, cutoff: int = CUTOFF_DAY) -> DataFrame:
    """Split a precomputed feature table by day, fit on the training set and score the holdout.

    Holdout labels leak into the table's buyer profiles, so the loss is optimistic.
    """
    train, holdout = split_by_time(features, "day", cutoff)
    return _with_log_loss(score_features(fit_trees(train), holdout))


def compute_loss_by_round(
    log: DataFrame, cutoff: int = CUTOFF_DAY, tz: str = "UTC"
) -> DataFrame:
    """Compute training and holdout log loss after each boosting round of a single model."""
    train, holdout = split_by_day(log, cutoff, tz)
    prepared = TrainingLog.prepare(train, tz)
    statistics = prepared.statistics().computed_once()
    train_features = materialize(
        prepared.features(statistics=statistics), "training-features"
    )
    holdout_features = statistics.transform(holdout).filter(_is_labelled())
    trees = fit_trees(train_features)
    curves = _compute_loss_curve(trees, train_features, "train").join(
        _compute_loss_curve(trees, holdout_features, "holdout"), "n_trees", "left"
    )
    curves = curves.fillna(0, "holdout_rows").select(
        "n_trees", "train_rows", "holdout_rows", "train_log_loss", "holdout_log_loss"
    )
    curves = materialize(curves, "loss-curves")
    return mark_best(curves, "holdout_log_loss", "n_trees", lower_is_better=True)


def backtest(
    log: DataFrame, days: Iterable[int] = BACKTEST_DAYS, tz: str = "UTC"
) -> DataFrame:
    """For each day, train on all earlier days and compare the model with a constant baseline.

    The log is deduplicated once for all days. Days with an empty training or holdout set are skipped.
    """
    prepared, days = TrainingLog.prepare(log, tz), list(days)

    def evaluate_day(day: int) -> tuple | None:
        train = prepared.before(day)
        train_count, base_rate = (
            train.cleaned().agg(F.count("*"), _purchase_rate()).first()
        )
        if not train_count:
            return None
        holdout = with_day_and_hour(log, tz).filter(F.col("day") == day)
        model = PurchaseModel.fit(
            train, side_by_side=min(len(days), MAX_CONCURRENT_FITS)
        )
        scored = model.score(holdout).filter(_is_labelled())
        scores = materialize(scored.select(LABEL, SCORE), "holdout-scores")
        losses = (
            F.avg(cross_entropy(LABEL, prediction))
            for prediction in (F.lit(base_rate), SCORE)
        )
        holdout_count, *mean_losses = scores.agg(F.count("*"), *losses).first()
        auc = area_under_roc(scores, LABEL, SCORE)
        return (
            (day, train_count, holdout_count, *mean_losses, auc)
            if holdout_count
            else None
        )

    return log.sparkSession.createDataFrame(
        [row for row in run_concurrently(log.sparkSession, evaluate_day, days) if row],
        "day int, train_rows bigint, holdout_rows bigint, "
        "constant_log_loss double, model_log_loss double, auc double",
    )


def compute_baseline_losses(
    log: DataFrame, cutoff: int = CUTOFF_DAY, tz: str = "UTC"
) -> DataFrame:
    """Compute holdout log loss for two baselines: the overall and the per-item purchase rate."""
    train, holdout = split_by_day(log, cutoff, tz)
    items = clean_log(train).groupBy("item_id")
    items = materialize(
        items.agg(
            F.count_if(is_purchase()).alias("bought"), F.count("*").alias("shown")
        ),
        "item-rates",
    )
    overall_rate = items.agg(safe_ratio(F.sum("bought"), F.sum("shown"))).scalar()
    rates = {
        "overall_rate": overall_rate,
        "item_rate": F.coalesce(safe_ratio("bought", "shown"), overall_rate),
    }

    def build_metrics(predictor: str) -> Column:
        return F.struct(
            F.lit(predictor).alias("predictor"),
            F.count("*").alias("holdout_rows"),
            F.avg(clip_probability(predictor)).alias("mean_probability"),
            F.avg(cross_entropy(LABEL, predictor)).alias("log_loss"),
        )

    predictions = join_aggregate(
        holdout.filter(_is_labelled()), items, "item_id"
    ).withColumns(rates)
    return predictions.agg(F.array(*map(build_metrics, rates)).alias("all")).select(
        F.inline("all")
    )


def _is_labelled() -> Column:
    return F.col(LABEL).isin(0, 1)


def _purchase_rate() -> Column:
    return F.avg(is_purchase().cast("int"))


def _with_log_loss(
    scored: DataFrame, output_cols: Sequence[str] = ("instance_id", TIME, LABEL, SCORE)
) -> DataFrame:
    scores = materialize(
        scored.filter(_is_labelled()).select(*output_cols), "holdout-scores"
    )
    metrics = log_loss(scores, LABEL, SCORE).first()
    logger.info("Holdout log loss: %s on %d rows", metrics.log_loss, metrics.n_rows)
    return scores.withColumn("log_loss", F.lit(metrics.log_loss).cast("double"))


def _compute_loss_curve(
    trees: BoostedTrees, rows: DataFrame, split_name: str
) -> DataFrame:
    matrix = build_labelled_matrix(rows)
    staged_predictions = matrix.select(
        "label",
        F.posexplode(trees.margins(matrix, by_round=True)).alias("index", "margin"),
    )
    staged_predictions = staged_predictions.withColumn(
        SCORE, to_probability(F.col("margin"))
    )
    return log_loss(staged_predictions, "label", SCORE, by="index").select(
        (F.col("index") + 1).alias("n_trees"),
        F.col("n_rows").alias(f"{split_name}_rows"),
        F.col("log_loss").alias(f"{split_name}_log_loss"),
    )
