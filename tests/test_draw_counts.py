"""Sample counts scale with the number of records, so they must not be broadcast."""

import pytest

from tabwright.models import forest
from tabwright.operators.sampling import add_bootstrap_counts
from tabwright.plans.diagnosis import cohort, evaluation
from tabwright.schemas import PATIENT_RECORDS
from tabwright.workspace import materialize
from tests.support import make_record


@pytest.fixture
def records(spark):
    rows = [make_record(i, diagnosis="ab"[i // 30], age=i) for i in range(40)]
    return materialize(spark.createDataFrame(rows, PATIENT_RECORDS), "records")


@pytest.fixture
def joins_on(monkeypatch, capsys):
    """Return a function that finds a key's join strategies in explained or materialized plans."""

    def explain_and_materialize(df, purpose):
        df.explain()
        return materialize(df, purpose)

    def get_join_strategies(key):
        lines = [line.lstrip(" :+-") for line in capsys.readouterr().out.splitlines()]
        return {line.split()[0] for line in lines if "Join " in line and key in line}

    for module in (cohort, forest):
        monkeypatch.setattr(module, "materialize", explain_and_materialize)
    return get_join_strategies


def test_bootstrap_counts_are_not_broadcast(records, joins_on):
    bootstrap_df = add_bootstrap_counts(records, "record_id", samples=3, seed=1)
    bootstrap_df.explain()
    assert joins_on("_position") == {"SortMergeJoin"}
    assert (
        list(map(sum, zip(*(row.draws for row in bootstrap_df.collect())))) == [40] * 3
    )


def test_out_of_bag_prediction_does_not_broadcast_bootstrap_counts(records, joins_on):
    predictions_df = evaluation.predict_out_of_bag(cohort.Cohort.of(records))
    assert joins_on("_position") == {"SortMergeJoin"}
    assert predictions_df.count() == 40


def test_split_then_balance_does_not_broadcast_oversampling_counts(records, joins_on):
    split = cohort.Cohort.of(records).split_then_balance()
    assert joins_on("_position") == {"SortMergeJoin"}
    (_, first), (_, second) = (
        split.expanded().train.groupBy("diagnosis").count().collect()
    )
    assert first == second


def test_balance_then_split_does_not_broadcast_split_counts(records, joins_on):
    split = cohort.Cohort.of(records).balance_then_split()
    assert joins_on("record_id") == {"SortMergeJoin"}
    assert [df.count() for df in split.expanded()] == [48, 12]
