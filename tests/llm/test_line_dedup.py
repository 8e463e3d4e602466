"""Test line deduplication against reference SQL, and the sorted-run index across batches."""

import random
import re

import duckdb
import pytest

from tabwright.llm import line_index, queries
from tabwright.llm.line_dedup import dedup_batch, dedup_lines
from tabwright.llm.line_index import LineIndex
from tabwright.llm.queries_sql import LINE_DEDUP_SQL
from tests.llm.support import make_documents_df, stored
from tests.support import get_final_plan, values


def assert_agrees_with_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.register("documents", stored(data_dir, "documents"))
        expected = sorted(connection.sql(LINE_DEDUP_SQL).fetchall())
    assert values(queries.deduplicated_lines(spark, data_dir)) == expected


def test_report_matches_reference_sql(spark, data_dir):
    assert_agrees_with_sql(spark, data_dir)


def test_report_matches_reference_sql_on_edge_cases(spark, tmp_path):
    rng = random.Random(0)
    bodies = ["", "ninechars", "ten chars!", "TEN Chars!", "😀" * 9, "é" * 10, "É" * 10]
    bodies += [f"line number {i}" for i in range(150)]
    prefixes = ["", "", " ", "\r", "\x0b\t", "\xa0", "\x1c"]

    def generate_line():
        return rng.choice(prefixes) + rng.choice(bodies[: rng.choice([7, 999])])

    texts = ["\n".join(generate_line() for _ in range(i % 9)) for i in range(300)]
    rows = [(rng.randrange(-99, 999), text) for text in texts]
    make_documents_df(spark, [*rows, *rows[:9], (5, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_agrees_with_sql(spark, str(tmp_path))


def test_keeps_line_in_lowest_doc_id_with_nulls_last(spark):
    rows = [
        (2**62, "own long line\nA shared line\nshort"),
        (7, "a shared line\nshort\na shared line"),
        (7, "a shared line "),
        (None, "a shared line\nonly unnamed"),
        (None, "only unnamed"),
        (9, "a shared line"),
        (3, None),
    ]
    deduplicated_df = dedup_lines(
        make_documents_df(spark, rows), batches=1, count_col="gone"
    )
    assert values(deduplicated_df, "doc_id", "text", "gone") == [
        (None, "only unnamed", 0),
        (None, "only unnamed", 1),
        (3, None, 0),
        (*rows[1], 0),
        (*rows[2], 0),
        (9, "", 1),
        (2**62, "own long line\nshort", 1),
    ]


def test_index_compacts_by_level_and_recovers_from_failed_write(
    spark, tmp_path, monkeypatch
):
    def process_batch(batch_id):
        text = "\n".join(f"line of batch {i}" for i in range(batch_id + 1))
        index = LineIndex(spark, str(tmp_path), fanout=2, buckets=3 + batch_id)
        return values(
            dedup_batch(make_documents_df(spark, [(-batch_id, text)]), batch_id, index),
            "text",
        )

    for batch_id in range(4):
        assert process_batch(batch_id) == [f"line of batch {batch_id}"]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(line_index, "write_text", lambda *_: 1 / 0)
        process_batch(4)
    assert process_batch(4) + process_batch(1) == ["line of batch 4", "line of batch 1"]
    index = LineIndex(spark, str(tmp_path))
    assert [run[1:] for run in index.runs()] == [(2, 0, 3, 3), (0, 4, 4, 3)]
    assert not spark.catalog.listTables()

    plan = get_final_plan(
        index.unseen(spark.createDataFrame([(b"x", 1)], "digest binary, id long"))
    )
    assert (
        len(re.findall("SortMergeJoin .* LeftAnti", plan))
        == plan.count("Bucketed: true")
        == 2
    )
    assert "Exchange" not in plan.partition("Scan ExistingRDD")[2]
