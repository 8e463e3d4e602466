"""Tests for model queries: output shape, metric consistency and holdout performance."""

import math
from functools import partial

import numpy as np
import pandas as pd
import pytest

from tabwright.plans.diagnosis import evaluation
from tabwright.plans.diagnosis.cohort import RECORD_FEATURES, SEX_CODES
from tabwright.queries import (
    conversion,
    diagnosis,
    features_sql,
    files,
    files_sql,
    steps,
    streams,
)
from tabwright.queries.impressions_sql import CLEAN_IMPRESSIONS, DAY
from tests.support import (
    assert_matches_sql,
    load_frequent_diagnosis_records,
    load_outpatient_records,
    run_sql,
)

HOLDOUT_SQL = f"""
    SELECT instance_id, context_timestamp, is_trade FROM impressions
    WHERE {DAY} >= 24 AND is_trade IN (0, 1)
"""


def table(statement, data_dir):
    return run_sql(statement, data_dir).to_pandas(integer_object_nulls=True)


def mean_cross_entropy(labels, scores):
    return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()


def area_under_roc(predictions):
    ranks = predictions.predicted_score.rank()[predictions.is_trade == 1]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (len(predictions) - len(ranks))


@pytest.fixture
def short_stochastic_boosting(monkeypatch):
    """Limit stochastic boosting, the slowest model to train, to 60 of its 1,000 rounds."""
    family = evaluation.MODEL_FAMILIES["stochastic_boosted"]
    fast_family = family._replace(train=partial(family.train, trees=60))
    monkeypatch.setitem(evaluation.MODEL_FAMILIES, "stochastic_boosted", fast_family)


def compute_accuracy_threshold(data_dir):
    return (
        load_outpatient_records(data_dir).diagnosis.value_counts(normalize=True).max()
        + 0.2
    )


def max_class_proportion_diff(predicted, reference):
    proportions = (
        labels.value_counts(normalize=True) for labels in (predicted, reference)
    )
    return pd.Series.sub(*proportions, fill_value=0).abs().max()


def assert_scores_correlate_with_log(scores, data_dir):
    train = table(CLEAN_IMPRESSIONS, data_dir)
    new_impressions = table(
        "SELECT instance_id, item_id FROM new_impressions", data_dir
    )
    assert sorted(scores.instance_id) == sorted(new_impressions.instance_id)
    assert scores.predicted_score.between(0, 1).all()
    assert 0.5 <= scores.predicted_score.mean() / train.is_trade.mean() <= 2
    conversion_rates = train.groupby("item_id").is_trade.mean().to_dict()
    item_scores = scores.merge(new_impressions.drop_duplicates("instance_id"))
    assert (
        item_scores.predicted_score.corr(item_scores.item_id.map(conversion_rates.get))
        > 0
    )


def assert_valid_holdout(predictions, data_dir):
    test_rows = predictions[predictions.is_test]
    assert sorted(predictions.record_id) == sorted(
        load_outpatient_records(data_dir).record_id
    )
    assert len(test_rows) == math.ceil(len(predictions) / 5)
    assert predictions.predicted.notna().equals(predictions.is_test)
    assert set(test_rows.predicted) <= set(predictions.diagnosis)
    assert set(predictions.accuracy) == {
        (test_rows.predicted == test_rows.diagnosis).mean()
    }
    assert predictions.accuracy[0] >= compute_accuracy_threshold(data_dir)


def assert_valid_trials(trials, data_dir):
    assert set(trials.n_test) == {math.ceil(len(load_outpatient_records(data_dir)) / 5)}
    assert trials.accuracy.equals(trials.n_correct / trials.n_test)
    assert trials.accuracy.min() >= compute_accuracy_threshold(data_dir)
    assert list(trials.index[trials.is_best]) == [trials.accuracy.idxmax()]


@pytest.mark.parametrize(
    "query", [conversion.validate_conversion, conversion.validate_from_feature_table]
)
def test_offline_validation_meets_auc_threshold(spark, data_dir, query):
    result_df = query(spark, data_dir)
    holdout_sql = HOLDOUT_SQL
    if query is conversion.validate_from_feature_table:
        holdout_sql = HOLDOUT_SQL.replace(
            "FROM impressions", f"FROM ({CLEAN_IMPRESSIONS})"
        )
    assert_matches_sql(
        result_df.drop("predicted_score", "log_loss"), holdout_sql, data_dir
    )
    scores = result_df.toPandas()
    (loss,) = set(scores.log_loss)
    assert loss == pytest.approx(
        mean_cross_entropy(scores.is_trade, scores.predicted_score)
    )
    assert area_under_roc(scores) >= (0.65 if scores.is_trade.sum() >= 500 else 0.55)


def test_log_file_validation_splits_by_event_time(spark, data_dir):
    result_df = files.validate_conversion_from_files(spark, data_dir)
    sql = f"""
        SELECT file_name, line_no, instance_id, is_trade FROM ({files_sql.ACCEPTED_LINES})
        WHERE file_name LIKE 'train/%' AND {DAY} >= 24 AND is_trade IN (0, 1)
    """
    assert_matches_sql(
        result_df.drop("predicted_score", "train_rows", "log_loss"), sql, data_dir
    )
    scores = result_df.toPandas()
    train = table(files_sql.FEATURES_FROM_FILES, data_dir)
    assert set(scores.train_rows) == {(train.day < 24).sum()}
    (loss,) = set(scores.log_loss)
    assert loss == pytest.approx(
        mean_cross_entropy(scores.is_trade, scores.predicted_score)
    )


def test_point_in_time_profiles_reduce_holdout_loss(spark, data_dir):
    point_in_time_df = conversion.validate_point_in_time(spark, data_dir)
    assert_matches_sql(
        point_in_time_df.drop("predicted_score", "log_loss"), HOLDOUT_SQL, data_dir
    )
    leaky_df = conversion.validate_conversion(spark, data_dir)
    assert point_in_time_df.first().log_loss < leaky_df.first().log_loss


def test_calibration_bins_cover_holdout(spark, hostile_dir, short_boosting):
    bins = conversion.score_probability(spark, hostile_dir).toPandas()
    labels = table(HOLDOUT_SQL, hostile_dir).is_trade
    assert bins.n_rows.sum() == len(labels)
    assert (bins.n_rows * bins.observed_rate).sum() == pytest.approx(labels.sum())
    assert (bins.mean_probability - bins.band_start).between(0, 0.05).all()


def test_constant_features_have_no_importance(spark, hostile_dir, short_boosting):
    importances = dict(conversion.train_binary_gbt(spark, hostile_dir).collect())
    assert len(importances) == 29 and sum(importances.values()) == pytest.approx(1)
    assert importances["item_brand_id"] == importances["shop_star_level"] == 0


@pytest.mark.parametrize(
    "query", [diagnosis.train_random_forest, diagnosis.train_multiclass_gbt]
)
def test_informative_feature_has_highest_importance(spark, hostile_dir, query):
    importances = dict(query(spark, hostile_dir).collect())
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["score_2"] > importances["score_1"] > importances["score_3"] == 0


def test_every_edge_case_record_is_classified(spark, hostile_dir):
    predictions = diagnosis.predict_class(spark, hostile_dir).toPandas()
    new_records = pd.read_parquet(f"{hostile_dir}/new_patient_records.parquet")
    assert sorted(predictions.record_id) == sorted(new_records.record_id)
    assert set(predictions.predicted_diagnosis) <= set(
        load_outpatient_records(hostile_dir).diagnosis
    )


def test_every_new_impression_gets_a_plausible_score(spark, data_dir):
    assert_scores_correlate_with_log(
        conversion.score_conversions(spark, data_dir).toPandas(), data_dir
    )


def test_streamed_impressions_get_plausible_scores(spark, data_dir):
    scores = streams.stream_score_conversions(spark, data_dir).toPandas()
    assert_scores_correlate_with_log(scores, data_dir)


def test_reloaded_model_produces_identical_scores(spark, hostile_dir):
    scores = conversion.saved_model_scoring(spark, hostile_dir)
    features_df = scores.drop("predicted_score", "score_before_saving")
    statement = f"SELECT {', '.join(features_df.columns)} FROM ({features_sql.SCORING_FEATURES})"
    assert_matches_sql(features_df, statement, hostile_dir)
    assert all(
        0 < row.predicted_score == row.score_before_saving < 1
        for row in scores.collect()
    )


def test_every_accepted_scoring_line_gets_a_score(spark, hostile_dir):
    result_df = files.score_log_files(spark, hostile_dir)
    accepted_sql = f"""
        SELECT file_name, line_no, instance_id FROM ({files_sql.ACCEPTED_LINES})
        WHERE file_name LIKE 'score/%'
    """
    scored_df = result_df.where("predicted_score BETWEEN 0 AND 1")
    assert_matches_sql(scored_df.drop("predicted_score"), accepted_sql, hostile_dir)


def test_log_file_scores_correlate_with_training_conversion_rates(spark, data_dir):
    larger_dir = data_dir.replace("sf0.01", "sf0.1")
    lines = table(files_sql.ACCEPTED_LINES, larger_dir)[
        ["file_name", "line_no", "item_id"]
    ]
    scores = files.score_log_files(spark, larger_dir).toPandas().merge(lines)
    train = table(files_sql.FEATURES_FROM_FILES, larger_dir)
    assert 1 / 3 <= scores.predicted_score.mean() / train.is_trade.mean() <= 3
    conversion_rates = train.groupby("item_id").is_trade.mean().to_dict()
    assert scores.predicted_score.corr(scores.item_id.map(conversion_rates.get)) > 0.2


def test_training_loss_decreases_monotonically(spark, data_dir):
    curve = conversion.conversion_loss_by_round(spark, data_dir).toPandas()
    curve = curve.set_index("n_trees").sort_index()
    train = table(
        f"SELECT is_trade FROM ({CLEAN_IMPRESSIONS}) WHERE {DAY} < 24", data_dir
    ).is_trade
    holdout = table(HOLDOUT_SQL, data_dir).is_trade
    assert list(curve.index) == list(range(1, 81))
    assert set(zip(curve.train_rows, curve.holdout_rows)) == {
        (len(train), len(holdout))
    }
    assert curve.train_log_loss.is_monotonic_decreasing
    assert curve.train_log_loss[1] < mean_cross_entropy(train, train.mean())
    assert list(curve.index[curve.is_best]) == [curve.holdout_log_loss.idxmin()]
    assert curve.holdout_log_loss.min() < mean_cross_entropy(holdout, train.mean())


def test_backtest_trains_on_earlier_days_only(spark, data_dir):
    folds = conversion.rolling_day_validation(spark, data_dir).collect()
    train = table(f"SELECT {DAY} AS day, is_trade FROM ({CLEAN_IMPRESSIONS})", data_dir)
    raw = table(
        f"SELECT {DAY} AS day, * FROM impressions WHERE is_trade IN (0, 1)", data_dir
    )
    assert sorted(row.day for row in folds) == list(range(19, 25))
    for row in folds:
        history = train.is_trade[train.day < row.day]
        holdout = raw.is_trade[raw.day == row.day]
        assert (row.train_rows, row.holdout_rows) == (len(history), len(holdout))
        assert row.constant_log_loss == pytest.approx(
            mean_cross_entropy(holdout, history.mean())
        )
        assert row.model_log_loss > 0
        assert row.auc >= 0.6 or min(history.sum(), holdout.sum()) < 500
    assert np.mean([row.auc for row in folds]) > 0.55


@pytest.fixture(scope="module")
def forest_holdout(spark, data_dir):
    return diagnosis.forest_holdout_predictions(spark, data_dir).toPandas()


def test_forest_beats_majority_class_baseline(forest_holdout, data_dir):
    assert_valid_holdout(forest_holdout, data_dir)


@pytest.mark.parametrize(
    "query",
    [
        diagnosis.logistic_diagnosis,
        diagnosis.boosted_diagnosis,
        diagnosis.stochastic_boosted_diagnosis,
    ],
)
def test_other_model_families_beat_majority_class_baseline(spark, data_dir, query):
    assert_valid_holdout(query(spark, data_dir).toPandas(), data_dir)


def test_confusion_matrix_matches_forest_holdout_predictions(
    spark, data_dir, forest_holdout
):
    cells = diagnosis.diagnosis_confusion_matrix(spark, data_dir).collect()
    counts = forest_holdout.groupby(["diagnosis", "predicted"]).size().to_dict()
    labels = sorted(set(forest_holdout.diagnosis))
    assert sorted(cell[:2] for cell in cells) == [
        (y, y_pred) for y in labels for y_pred in labels
    ]
    assert {cell[:2]: cell.n_records for cell in cells if cell.n_records} == counts


def test_forest_generalizes_to_other_sources(spark, data_dir, forest_holdout):
    sources = (
        diagnosis.forest_accuracy_by_source(spark, data_dir)
        .toPandas()
        .set_index("source")
    )
    counts = load_frequent_diagnosis_records(data_dir).source.value_counts().to_dict()
    assert sources.n_scored.to_dict() == {
        **counts,
        "Outpatient": forest_holdout.is_test.sum(),
    }
    assert sources.accuracy["Outpatient"] == forest_holdout.accuracy[0]
    assert sources.accuracy[
        sources.n_scored >= 200
    ].min() >= compute_accuracy_threshold(data_dir)


def test_new_record_predictions_have_plausible_class_distribution(
    spark, data_dir, forest_holdout
):
    predictions = diagnosis.classify_records(spark, data_dir).toPandas()
    new_records = pd.read_parquet(f"{data_dir}/new_patient_records.parquet")
    assert sorted(predictions.record_id) == sorted(new_records.record_id)
    assert set(predictions.predicted_diagnosis) <= set(forest_holdout.diagnosis)
    assert set(predictions.holdout_accuracy) == {forest_holdout.accuracy[0]}
    assert (
        max_class_proportion_diff(
            predictions.predicted_diagnosis, forest_holdout.diagnosis
        )
        <= 0.15
    )


def test_workbook_records_are_classified_in_batch_and_streaming_modes(spark, data_dir):
    records = files.load_workbooks(spark, data_dir).toPandas()
    new_records = records[records.file_name.str.startswith("new/")]
    batch = files.classify_workbooks(spark, data_dir).toPandas()
    streamed = streams.stream_classify_workbooks(spark, data_dir).toPandas()
    key = ["file_name", "sheet_row", "record_id"]
    for predictions in (batch, streamed):
        assert sorted(predictions[key].values.tolist()) == sorted(
            new_records[key].values.tolist()
        )
        assert predictions.predicted_diagnosis.notna().all()
        assert (
            max_class_proportion_diff(
                predictions.predicted_diagnosis, records.diagnosis
            )
            <= 0.2
        )
    assert batch.holdout_accuracy.nunique() == 1 and batch.holdout_accuracy[0] >= 0.9


def test_standard_workbooks_are_classified_with_inferred_schema(spark, data_dir):
    predictions = files.classify_inferred_workbooks(spark, data_dir).toPandas()
    expected_numeric = {name.capitalize() for name in RECORD_FEATURES} - {"Sex"}
    numeric = set(predictions.numeric_features[0])
    text = set(predictions.text_features[0])
    assert expected_numeric <= numeric and "Sex" in text
    assert not {"No.", "Source", "Diagnosis"} & (numeric | text)
    assert not predictions.duplicated(["file_name", "sheet_row"]).any()
    assert (
        predictions.predicted_diagnosis.notna().all()
        and predictions.holdout_accuracy[0] >= 0.9
    )
    assert (
        max_class_proportion_diff(
            predictions.predicted_diagnosis,
            load_frequent_diagnosis_records(data_dir).diagnosis,
        )
        <= 0.2
    )


def test_out_of_bag_predictions_estimate_accuracy(spark, data_dir):
    predictions = diagnosis.forest_out_of_bag(spark, data_dir).toPandas()
    oob_rows = predictions[predictions.oob_trees > 0]
    assert sorted(predictions.record_id) == sorted(
        load_outpatient_records(data_dir).record_id
    )
    assert predictions.predicted.notna().equals(predictions.oob_trees > 0)
    assert 3.4 <= predictions.oob_trees.mean() <= 4.0
    assert set(predictions.oob_accuracy) == {
        (oob_rows.predicted == oob_rows.diagnosis).mean()
    }
    assert compute_accuracy_threshold(data_dir) <= predictions.oob_accuracy[0] < 0.95


def test_out_of_bag_accuracy_handles_edge_case_records(spark, hostile_dir):
    ((n_rows, n_correct, accuracy),) = steps.oob_accuracy(spark, hostile_dir).collect()
    assert 0.9 < n_rows / len(load_frequent_diagnosis_records(hostile_dir)) <= 1
    assert accuracy == n_correct / n_rows > 0.4


def test_logistic_coefficients_reach_same_minimum_as_newtons_method(spark, data_dir):
    records = load_outpatient_records(data_dir)
    x = records.assign(sex=records.sex.map(SEX_CODES))[list(RECORD_FEATURES)].to_numpy(
        float
    )
    is_finite = np.isfinite(x).all(axis=1)
    x, labels = (
        np.c_[np.ones(is_finite.sum()), x[is_finite]],
        records.diagnosis[is_finite],
    )
    penalty = np.diag([0.0] + [1.0] * len(RECORD_FEATURES))

    def objective(y, w):
        return np.logaddexp(0, np.where(y, -1, 1) * (x @ w)).sum() + w @ penalty @ w / 2

    models = diagnosis.logistic_coefficients(spark, data_dir).collect()
    assert sorted(model.diagnosis for model in models) == sorted(set(labels))
    for model in models:
        y, w = (labels == model.diagnosis).to_numpy(), np.zeros(x.shape[1])
        for _ in range(40):
            p = 0.5 + 0.5 * np.tanh(x @ w / 2)
            w -= np.linalg.solve(
                x.T * (p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ w
            )
        coefficients = np.array([model.intercept, *model.weights])
        assert (model.n_records, model.n_positive) == (len(y), y.sum())
        assert model.objective == pytest.approx(objective(y, coefficients), rel=1e-9)
        assert model.objective == pytest.approx(objective(y, w), rel=1e-5)


def test_model_families_are_compared_on_same_split(
    spark, data_dir, short_stochastic_boosting
):
    trials = (
        diagnosis.compare_diagnosis_models(spark, data_dir)
        .toPandas()
        .set_index("model")
    )
    assert_valid_trials(trials.loc[list(evaluation.MODEL_FAMILIES)], data_dir)


def test_new_records_are_classified_with_best_seed_from_sweep(
    spark, data_dir, forest_holdout
):
    seeds = range(34, 39)
    trials = diagnosis.forest_seed_sweep(spark, data_dir, seeds).toPandas()
    trials = trials.set_index("seed").sort_index()
    assert list(trials.index) == list(seeds)
    assert (
        trials.accuracy.nunique() > 1
        and trials.accuracy[36] == forest_holdout.accuracy[0]
    )
    assert_valid_trials(trials, data_dir)

    predictions = diagnosis.classify_with_best_seed(spark, data_dir, seeds).toPandas()
    new_records = pd.read_parquet(f"{data_dir}/new_patient_records.parquet")
    assert sorted(predictions.record_id) == sorted(new_records.record_id)
    assert (
        max_class_proportion_diff(
            predictions.predicted_diagnosis, forest_holdout.diagnosis
        )
        <= 0.15
    )
    (summary,) = predictions.iloc[:, 2:].drop_duplicates().values.tolist()
    best_trial = [trials.accuracy.idxmax(), trials.n_test.max(), trials.accuracy.max()]
    assert summary == pytest.approx([*best_trial, trials.accuracy.mean()])
