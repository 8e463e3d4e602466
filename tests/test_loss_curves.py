"""Tests that the training and holdout loss curves reuse the same statistics."""

from tabwright.plans.conversion.features import TrainingLog
from tabwright.queries.conversion import conversion_loss_by_round


def test_train_and_holdout_share_statistics(
    spark, hostile_dir, short_boosting, monkeypatch
):
    original_statistics = TrainingLog.statistics
    calls = []

    def spy_on_statistics(log):
        calls.append(log)
        return original_statistics(log)

    monkeypatch.setattr(TrainingLog, "statistics", spy_on_statistics)
    assert conversion_loss_by_round(spark, hostile_dir).count() == 3
    assert len(calls) == 1
