"""End-to-end job tests covering output files, failure recovery and reruns."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from tabwright import cli, filesystem, workspace
from tabwright.plans.conversion import jobs, model, validation
from tabwright.plans.conversion.features import (
    SCORING_COLUMNS,
    ConversionFeatures,
    build_scoring_features,
    build_training_features,
    prepare_training_rows,
)
from tabwright.plans.conversion.maintenance import LogStore
from tabwright.plans.conversion.profiles import (
    build_purchased_item_profiles,
    upsert_daily_profiles,
)
from tabwright.schemas import NEW_IMPRESSIONS, NEW_PATIENT_RECORDS
from tabwright.sources.delimited import read_scores
from tabwright.sources.stored import VersionedOutput, StoredTable
from tabwright.sources.tables import read_table
from tests.support import (
    SECONDS_PER_DAY,
    overrides_at,
    make_log_df,
    make_record,
    make_record_workbook,
    values,
    make_workbook,
    write_log_file,
)


def inject_failure(monkeypatch, target, name, call=1):
    """Patch a function to fail on the given call number, simulating an interrupted job."""
    original, calls = getattr(target, name), []

    def fail_on_nth_call(*args, **kwargs):
        calls.append(kwargs)
        if len(calls) == call:
            raise InterruptedError
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, fail_on_nth_call)
    return calls


def read_csv_rows(spark, output_dir):
    parts = Path(VersionedOutput(spark, str(output_dir)).current()).glob("part-*")
    return [
        row for part in parts for row in csv.DictReader(part.read_text().splitlines())
    ]


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace._get_local_root("yarn")


def test_scratch_scope_removes_only_its_own_intermediates(spark):
    def get_data_dir(df):
        return df.inputFiles()[0].rpartition("/")[0]

    outer_df = workspace.materialize(spark.range(3), "kept")
    with workspace.scratch_scope() as materialize_result:
        result_df = materialize_result(outer_df, "result")
        scratch_dir = get_data_dir(workspace.materialize(outer_df, "passing"))
        assert filesystem.exists(spark, scratch_dir)
    assert not filesystem.exists(spark, scratch_dir)
    assert values(outer_df) == values(result_df) == [0, 1, 2]


def test_dropped_rows_count_as_activity_and_unpurchased_items_use_fallback(spark):
    rows = [
        {"item_id": 1, "user_age_level": 1002, "is_trade": 1, "user_gender_id": -1},
        {"item_id": 1, "user_age_level": 1004, "is_trade": 1},
        {"item_id": 1, "user_age_level": 1000, "item_category_list": "-1"},
        {"item_id": 2, "user_age_level": 1004},
        {"item_id": 2, "user_age_level": 1004},
        {"item_id": 2, "user_age_level": -1, "is_trade": 1},
    ]
    features = build_training_features(make_log_df(spark, rows))
    columns = (
        "item_id",
        "user_gender_id",
        "user_query_day",
        "item_user_mean_age_level",
    )
    assert values(features, *columns) == [
        (1, 0, 5, 3),
        (1, 1, 5, 3),
        (1, 1, 5, 3),
        (2, 1, 5, 2.5),
    ]


def test_conversion_features_work_as_mllib_pipeline_stage(spark, hostile_dir):
    log, new_log = (
        read_table(spark, hostile_dir, t) for t in ("impressions", "new_impressions")
    )
    pipeline_df = Pipeline(stages=[ConversionFeatures()]).fit(log).transform(new_log)
    expected_df = build_scoring_features(new_log, build_training_features(log))
    assert pipeline_df.select(*SCORING_COLUMNS).exceptAll(expected_df).isEmpty()
    assert pipeline_df.count() == expected_df.count() == new_log.count()


def test_feature_table_is_readable_and_replaced_on_rerun(spark, tmp_path):
    command = [
        "build-features",
        f"{tmp_path}/in",
        f"{tmp_path}/out",
        "--tz",
        "Asia/Shanghai",
    ]
    write_log_file(tmp_path / "in" / "a.txt", [{}, "cut short"])
    cli.main(command)
    write_log_file(tmp_path / "in" / "b.txt", [{}, {"instance_id": 2}])
    cli.main(command)
    rows = read_csv_rows(spark, tmp_path / "out" / "features")
    assert sorted(row["instance_id"] for row in rows) == ["1", "2"]
    assert (rows[0]["time"], rows[0]["hour"]) == ("2026-10-18 08:00:00", "8")
    assert json.loads(rows[0]["category_property"]) == [["c1", "p1,p2"], ["c9", "p3"]]
    quarantine_df = StoredTable(spark, str(tmp_path / "out" / "quarantine")).read()
    assert values(quarantine_df) == [("in/a.txt", 3, "bad_field_count", "cut short")]


def test_restarted_scoring_job_commits_one_complete_score_file(
    spark, tmp_path, monkeypatch, short_boosting
):
    write_log_file(
        tmp_path / "train" / "a.txt", [{}, {"instance_id": 2, "is_trade": 1}]
    )
    new_rows = [
        {"instance_id": 7},
        {"instance_id": 7},
        "?",
        {"instance_id": 8, "item_id": None},
    ]
    write_log_file(tmp_path / "score" / "a.txt", new_rows, NEW_IMPRESSIONS.names)
    command = [
        "score-files",
        *(str(tmp_path / name) for name in ("train", "score", "out")),
    ]
    inject_failure(monkeypatch, jobs, "write_scores")
    with pytest.raises(InterruptedError):
        cli.main(command)
    cli.main(command)
    scores = VersionedOutput(spark, str(tmp_path / "out" / "scores"))
    assert len(scores.commits()) == 1
    assert values(read_scores(spark, scores.current())) == [
        (7, 0.5),
        (7, 0.5),
        (8, 0.5),
    ]


def test_holdout_labels_never_affect_scores(spark, hostile_dir, short_boosting):
    log = read_table(spark, hostile_dir, "impressions")
    train_df, holdout_df = validation.split_by_day(log)
    flipped_df = train_df.union(
        holdout_df.withColumn("is_trade", 1 - F.col("is_trade"))
    )
    first, second = (
        jobs.predict_conversions("offline", df) for df in (log, flipped_df)
    )
    columns = ("instance_id", "predicted_score")
    assert len(set(values(first, "predicted_score"))) > 10
    assert values(first, *columns) == values(second, *columns)


def test_incomplete_saved_model_is_rejected(
    spark, tmp_path, monkeypatch, short_boosting
):
    log = make_log_df(spark, [{}, {"is_trade": 1}])
    fitted_model = jobs.fit_and_save(log, str(tmp_path / "cut"))
    next((tmp_path / "cut").glob("*/profiles/part-*")).write_bytes(b"")
    with pytest.raises(model.IncompleteModelError, match="profiles"):
        jobs.score_with_saved_model(log, str(tmp_path / "cut"))

    inject_failure(monkeypatch, filesystem, "write_text", call=2)
    with pytest.raises(InterruptedError):
        fitted_model.save(str(tmp_path / "stopped"))
    with pytest.raises(model.IncompleteModelError, match="manifest"):
        jobs.score_with_saved_model(log, str(tmp_path / "stopped"))
    fitted_model.save(str(tmp_path / "stopped"))
    assert jobs.score_with_saved_model(log, str(tmp_path / "stopped")).count() == 2


def test_merge_and_refresh_are_restartable_and_idempotent(spark, tmp_path, monkeypatch):
    later = overrides_at(60)
    initial_rows = [
        later,
        {"user_id": 2, "item_id": 3, "is_trade": 1},
        {"user_id": 2},
        {"shop_id": None},
    ]
    batches = [
        [{"is_trade": 1, "user_age_level": 1005}, {"shop_id": None}],
        [{"user_age_level": -1}, later, {"user_id": 9, "context_timestamp": 2**62}],
    ]
    store = LogStore(spark, str(tmp_path))
    store.start(make_log_df(spark, initial_rows))
    store.refresh_features()
    store.merge(make_log_df(spark, batches[0]))
    inject_failure(monkeypatch, StoredTable, "upsert")
    with pytest.raises(InterruptedError):
        store.refresh_features()

    store = LogStore(spark, str(tmp_path))
    store.start(make_log_df(spark, initial_rows))
    for batch in (batches[1], *batches):
        store.merge(make_log_df(spark, batch))
    expected = values(
        build_training_features(
            make_log_df(spark, initial_rows + batches[0] + batches[1])
        )
    )
    assert (
        values(store.refresh_features()) == values(store.refresh_features()) == expected
    )
    assert values(store.log.read(), "inserted") == [False] * 4 + [True] * 3
    rewritten_df = store.features.read_commits(store.features.commits()[-1:])
    assert 3 not in values(rewritten_df, "item_id")


def test_late_arriving_row_rewrites_only_affected_user_day_and_item(spark, tmp_path):
    history = [
        {"item_id": item, **overrides_at(day * 86_400 + 60)}
        for day in range(4)
        for item in (5, 6)
    ]
    null_date_row = {"item_id": 7, "context_timestamp": 2**62}
    late_rows = [{"item_id": 5, "is_trade": 1}, {**null_date_row, "shop_id": 8}]
    store = LogStore(spark, str(tmp_path))
    store.log.compact_after = 1
    store.start(make_log_df(spark, [*history, null_date_row]))
    store.refresh_features()
    store.merge(make_log_df(spark, late_rows))
    assert store.log.commits()[-1].kind == "full"
    expected_df = build_training_features(
        make_log_df(spark, [*history, null_date_row, *late_rows])
    )
    assert values(store.refresh_features()) == values(expected_df)
    rewritten_df = store.features.read_commits(store.features.commits()[-1:])
    assert values(rewritten_df, "item_id") == [5] * 5 + [6] + [7] * 2


def test_daily_profiles_resume_from_first_missing_date(spark, tmp_path, monkeypatch):
    purchases = [
        overrides_at(
            day * SECONDS_PER_DAY, user_id=user, is_trade=1, user_gender_id=gender
        )
        for user, (day, gender) in enumerate([(0, 2), (0, 2), (1, 1), (2, 1)])
    ]
    df = prepare_training_rows(make_log_df(spark, purchases))
    calls = inject_failure(monkeypatch, StoredTable, "upsert", call=2)
    with pytest.raises(InterruptedError):
        upsert_daily_profiles(df, str(tmp_path))
    for _ in range(2):
        profiles = upsert_daily_profiles(df, str(tmp_path)).drop("last_purchase_date")
        assert (
            values(profiles)
            == values(build_purchased_item_profiles(df))
            == [(10, 4, 2, 4, 1, 3)]
        )
    assert [call["label"][-2:] for call in calls] == ["18", "19", "19", "20"]


def test_workbook_columns_are_matched_by_name(spark, tmp_path):
    records = [make_record(i, diagnosis="old", age=70) for i in range(40)]
    records += [make_record(i, diagnosis="young", age=9) for i in range(20)]
    new_records = [make_record(1, age=80), make_record(1, age=5), make_record(None)]
    reordered_cols = ["record_id", *reversed(NEW_PATIENT_RECORDS.names[1:])]
    workbooks = {
        "labelled/a.xlsx": make_record_workbook(records),
        "new/a.xlsx": make_record_workbook(new_records, reordered_cols),
        "new/empty.xlsx": b"",
    }
    for name, content in workbooks.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    cli.main(
        [
            "classify-workbooks",
            *(str(tmp_path / name) for name in ("labelled", "new", "out")),
        ]
    )
    assert values(StoredTable(spark, str(tmp_path / "out" / "predictions")).read()) == [
        ("new/a.xlsx", 2, 1, "old", 1.0),
        ("new/a.xlsx", 3, 1, "young", 1.0),
    ]
    rejected_df = StoredTable(spark, str(tmp_path / "out" / "new" / "unusable")).read()
    assert values(rejected_df, "reason") == ["no_record_number", "unreadable"]


def test_features_are_inferred_from_nonstandard_workbook_layout(spark, tmp_path):
    # Synthetic sheets: colour determines the diagnosis; the first column is a spurious predictor.
    header = ["Size", "Colour", "Diagnosis", "Source", "a.`b`"]
    rows = [
        [n, *[("red", "x"), ("blue", "y")][n // 20], "Outpatient", 1.5]
        for n in range(40)
    ]
    workbooks = {
        "labelled/a.xlsx": make_workbook(
            [header, *rows, [None, 7, 7, "Outpatient", "?"]]
        ),
        "labelled/cut.xlsx": b"PK",
        "new/a.xlsx": make_workbook(
            [["Colour", "Colour ", "Extra"], ["blue"], [None, None, "z"]]
        ),
        "new/b.xlsx": make_workbook([["No.", "Colour"], [0, "blue"], [], [99, "red"]]),
    }
    for name, content in workbooks.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    dirs = [str(tmp_path / name) for name in ("labelled", "new", "out")]
    cli.main(["classify-workbooks", *dirs, "--infer-layout"])
    predictions = values(StoredTable(spark, f"{dirs[-1]}/predictions").read())
    assert [row[:2] for row in predictions[:2]] == [
        ("new/a.xlsx", 2),
        ("new/a.xlsx", 3),
    ]
    assert predictions[0][2] == predictions[1][2]
    assert predictions[2:] == [
        ("new/b.xlsx", 2, "y", ["a.`b`"], ["Colour"], 1.0),
        ("new/b.xlsx", 4, "x", ["a.`b`"], ["Colour"], 1.0),
    ]
    rejected_df = StoredTable(spark, f"{dirs[-1]}/labelled/unusable").read()
    assert values(rejected_df, "file_name", "reason") == [
        ("labelled/cut.xlsx", "unreadable")
    ]
