"""Test streaming with late data and crashes between a micro-batch's write and its completion."""

import os
import time
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tabwright.plans.conversion import jobs as conversion_jobs
from tabwright.plans.conversion.features import ConversionFeatures
from tabwright.schemas import IMPRESSIONS, LOG_LINES
from tabwright.sources.archive import restore_text_files
from tabwright.sources.stored import StoredTable
from tabwright.sources.tables import read_table
from tabwright.streaming import counts, ingest, scoring
from tabwright.streaming.replay import deliver_parquet
from tabwright.streaming.runner import StreamJob
from tests.support import (
    SECONDS_PER_DAY,
    START_TIMESTAMP,
    overrides_at,
    make_impression,
    format_log_line,
    make_log_df,
    values,
    write_log_file,
)


@pytest.fixture
def job(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    return StreamJob(spark, str(tmp_path / "inbox"), str(tmp_path / "out"))


@pytest.fixture
def crash_and_resume(job, monkeypatch, tmp_path):
    """Crash a job right after it writes its output, then restart it and run it to completion.

    Files delivered after the first run are backdated 30 days to simulate a move into the inbox.
    """
    original_write = StoredTable._write
    seen_paths = set()

    def write_and_crash(table, df, label, kind):
        is_written = original_write(table, df, label, kind)
        if label and table.path == job.table().path:
            raise InterruptedError("stopped for the test")
        return is_written

    def run(start_query):
        new_paths = set((tmp_path / "inbox").rglob("*")) - seen_paths
        for path in new_paths if seen_paths else ():
            os.utime(path, (time.time() - 30 * SECONDS_PER_DAY,) * 2)
        seen_paths.update(new_paths)
        with monkeypatch.context() as patch:
            patch.setattr(StoredTable, "_write", write_and_crash)
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                start_query(job).awaitTermination()
        start_query(job).awaitTermination()

    return run


def test_drops_duplicates_regardless_of_lateness(spark, job, crash_and_resume):
    initial_rows = [
        {"user_gender_id": -1},
        overrides_at(40 * SECONDS_PER_DAY, instance_id=2, shop_score_service=0.0),
    ]
    duplicates = [initial_rows[0], {**initial_rows[1], "shop_score_service": -0.0}]
    late_rows = [*duplicates, {"user_gender_id": 0}, {"item_id": -1}]
    for rows in (initial_rows, late_rows):
        deliver_parquet(make_log_df(spark, rows), job.inbox)
        crash_and_resume(ingest.clean_impressions)
    assert values(job.table().read(), "instance_id", "user_gender_id") == [
        (1, 0),
        (1, 0),
        (2, 1),
    ]


def test_late_row_updates_daily_count_for_all_hours(spark, job, crash_and_resume):
    for rows in (
        [overrides_at(0), overrides_at(0), overrides_at(5 * SECONDS_PER_DAY)],
        [overrides_at(3600 - 30 * SECONDS_PER_DAY), {"user_id": None}],
    ):
        deliver_parquet(make_log_df(spark, rows), job.inbox)
        crash_and_resume(counts.track_user_activity)
    assert values(job.table().read()) == [
        (40, 18, 0, 2, 3),
        (40, 18, 1, 1, 3),
        (40, 23, 0, 1, 1),
    ]


def test_job_with_trigger_interval_keeps_processing_new_files(spark, job):
    query = counts.track_user_activity(replace(job, interval="200 milliseconds"))
    try:
        for expected_count in (1, 2):
            deliver_parquet(make_log_df(spark, [{}]), job.inbox)
            query.processAllAvailable()
            assert values(job.table().read(), "user_query_day") == [expected_count]
    finally:
        query.stop()


def test_late_purchase_updates_only_later_counts(spark, job, crash_and_resume):
    for rows in (
        [
            overrides_at(0),
            overrides_at(10),
            overrides_at(20, is_trade=1),
            overrides_at(99),
        ],
        [overrides_at(10, is_trade=1), overrides_at(20)],
    ):
        deliver_parquet(make_log_df(spark, rows), job.inbox)
        crash_and_resume(counts.track_prior_purchases)
    table = job.table()
    columns = ("context_timestamp", "num_user_buy_item")
    expected = [
        (START_TIMESTAMP, 0),
        (START_TIMESTAMP + 10, 0),
        (START_TIMESTAMP + 20, 1),
        (START_TIMESTAMP + 99, 2),
    ]
    assert values(table.read(), *columns) == expected
    assert values(table.read_commits(table.commits()[-1:]), *columns) == expected[1:]


def test_table_is_readable_before_any_file_arrives(job):
    ingest.ingest_log_files(job).awaitTermination()
    assert values(job.table().read(), "line_no") == []


def test_ingests_each_line_exactly_once(tmp_path, job, crash_and_resume):
    for file_name in ("train/a.txt", "score/b.txt"):
        write_log_file(tmp_path / "inbox" / file_name, [{}, "cut short", {}])
        crash_and_resume(ingest.ingest_log_files)
    assert values(job.table().read(), "file_name", "line_no", "is_trade") == [
        ("score/b.txt", 2, None),
        ("score/b.txt", 4, None),
        ("train/a.txt", 2, 0),
        ("train/a.txt", 4, 0),
    ]
    assert values(job.table("quarantine").read(), "line_no") == [3, 3]


@pytest.mark.parametrize(
    "order, bytes_per_batch", [("210", 1), ("102", 1), ("210", 2**20)]
)
def test_ingests_file_chunks_regardless_of_order_and_batching(
    spark, tmp_path, job, order, bytes_per_batch
):
    lines = [
        " ".join(IMPRESSIONS.names),
        *[format_log_line(make_impression())] * 28,
        "cut short",
    ]
    rows = [("train/a.txt", line_no, line) for line_no, line in enumerate(lines, 1)]
    restore_text_files(
        spark.createDataFrame(rows, LOG_LINES), job.inbox, lines_per_piece=10
    )
    for chunk_path, arrival_rank in zip(
        sorted((tmp_path / "inbox" / "train").iterdir()), order, strict=True
    ):
        os.utime(chunk_path, (START_TIMESTAMP + int(arrival_rank),) * 2)
    ingest.ingest_log_files(
        replace(job, bytes_per_batch=bytes_per_batch)
    ).awaitTermination()
    assert len(job.table().labels()) == (3 if bytes_per_batch == 1 else 1)
    assert values(job.table().read(), "line_no") == list(range(2, 30))
    assert values(job.table("quarantine").read(), "line_no", "reason") == [
        (30, "bad_field_count")
    ]


def test_streaming_enrichment_preserves_all_rows(
    spark, tmp_path, job, crash_and_resume
):
    statistics_dir = str(tmp_path / "statistics")
    ConversionFeatures().fit(make_log_df(spark, [{"is_trade": 1}])).save(statistics_dir)
    for offset_seconds in (9, 0):
        deliver_parquet(
            make_log_df(spark, [overrides_at(offset_seconds)], labelled=False),
            job.inbox,
        )
        crash_and_resume(
            partial(scoring.enrich_impressions, statistics_folder=statistics_dir)
        )
    assert values(job.table().read(), "num_user_buy_item") == [0, 1]


def test_streaming_scores_match_batch_scores(
    spark, tmp_path, hostile_dir, job, crash_and_resume, short_boosting
):
    train_df, scoring_df = (
        read_table(spark, hostile_dir, t) for t in ("impressions", "new_impressions")
    )
    model = conversion_jobs.fit_and_save(
        train_df, str(tmp_path / "model"), on_arrival=True
    )
    for _ in range(2):
        deliver_parquet(scoring_df, job.inbox)
        crash_and_resume(
            partial(scoring.score_impressions, model_folder=str(tmp_path / "model"))
        )
    streamed_df = job.table().read()
    assert values(streamed_df) == sorted(
        2 * values(model.score(scoring_df), *streamed_df.columns)
    )


def test_streaming_rejects_model_that_requires_future_rows(
    spark, tmp_path, job, short_boosting
):
    conversion_jobs.fit_and_save(make_log_df(spark, [{}]), str(tmp_path / "model"))
    with pytest.raises(ValueError, match="activity counts"):
        scoring.score_impressions(job, str(tmp_path / "model"))
