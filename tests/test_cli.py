"""End-to-end tests for CLI jobs, including jobs that consume another job's output."""

import shutil

import pytest

from tabwright.cli import main
from tabwright.sources.delimited import read_scores
from tabwright.sources.stored import VersionedOutput, StoredTable
from tests.support import make_record, make_record_workbook, values, write_log_file


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: StoredTable(spark, f"{tmp_path}/{name}").read()


def test_unknown_job_exits_with_usage_error():
    with pytest.raises(SystemExit, match="2"):
        main(["no-such-job"])


def test_log_files_are_loaded_streamed_and_merged(tmp_path, stored):
    write_log_file(
        tmp_path / "in" / "train" / "a.txt", [{}, {}, {"instance_id": 2}, "cut short"]
    )
    main(["load-log", f"{tmp_path}/in", f"{tmp_path}/batch"])
    main(["stream-log", f"{tmp_path}/in", f"{tmp_path}/stream"])
    main(["refresh-features", f"{tmp_path}/in/train", f"{tmp_path}/store"])
    assert values(stored("batch/accepted")) == values(stored("stream/result"))
    assert (
        values(stored("batch/quarantine")) == values(stored("store/quarantine")) != []
    )
    assert values(stored("store/features"), "instance_id", "user_query_day") == [
        (1, 2),
        (2, 2),
    ]


def test_saved_purchase_model_scores_match_in_batch_and_streaming(
    spark, tmp_path, hostile_dir, stored, short_boosting
):
    input_dir = tmp_path / "in"
    model_path = f"{tmp_path}/model"
    input_dir.mkdir()
    shutil.copy(f"{hostile_dir}/new_impressions.parquet", input_dir)
    main(
        [
            "fit-purchases",
            f"{hostile_dir}/impressions.parquet",
            model_path,
            "--on-arrival",
        ]
    )
    main(["score-saved", str(input_dir), model_path, f"{tmp_path}/batch"])
    main(["stream-scores", str(input_dir), model_path, f"{tmp_path}/stream"])
    batch_df = read_scores(
        spark, VersionedOutput(spark, f"{tmp_path}/batch/scores").current()
    )
    assert values(batch_df) == values(stored("stream/result"), *batch_df.columns) != []


def test_validate_logs_holdout_loss(spark, hostile_dir, caplog, short_boosting):
    main(["validate", f"{hostile_dir}/impressions.parquet", "--cutoff", "23"])
    assert "Holdout log loss: 0." in caplog.text


def test_saved_diagnosis_model_scores_workbook_stream(tmp_path, hostile_dir, stored):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.xlsx").write_bytes(make_record_workbook([make_record(7)]))
    main(
        ["fit-diagnoses", f"{hostile_dir}/patient_records.parquet", f"{tmp_path}/model"]
    )
    main(
        [
            "stream-diagnoses",
            f"{tmp_path}/in",
            f"{tmp_path}/model",
            f"{tmp_path}/stream",
        ]
    )
    assert values(stored("stream/result").dropna(), "record_id") == [7]
