"""Tests for file readers and writers. The malformed lines and corrupt workbooks are synthetic."""

import gzip
import math

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tabwright.queries import files
from tabwright.schemas import IMPRESSIONS, LOG_LINES, PATIENT_RECORDS, WORKBOOKS
from tabwright.sources import archive, delimited, log_files, workbooks
from tabwright.sources.stored import StoredTable
from tabwright.sources.text_lines import read_lines
from tabwright.workspace import new_folder_path
from tests.hostile import write_tables
from tests.support import (
    RawCell,
    make_impression,
    format_log_line,
    values,
    make_workbook,
    write_log_file,
)

edge_case_text = st.none() | st.text('a ,"\\\n\r#é\t', max_size=6)
edge_case_lists = st.none() | st.lists(st.lists(edge_case_text, max_size=2), max_size=2)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    folder = tmp_path / "with space+%41"
    (folder / "day=1").mkdir(parents=True)
    lines = [
        "" if line_no % 50 == 0 else f"line\r{line_no}" for line_no in range(1, 601)
    ]
    (folder / "day=1" / "long é.txt").write_bytes("\n".join([*lines, "last"]).encode())
    (folder / "packed.txt.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    assert values(read_lines(spark, str(folder))) == [
        *(
            ("day=1/long é.txt", line_no, text)
            for line_no, text in enumerate([*lines, "last"], 1)
        ),
        ("packed.txt.gz", 1, "one"),
        ("packed.txt.gz", 2, "two"),
    ]


def test_large_file_is_restored_in_chunks_and_read_as_one_file(spark, tmp_path):
    rows = [
        ("a/b.txt", line_no, f"é {line_no}")
        for line_no in range(2, 40)
        if line_no % 10 != 1
    ]
    archive.restore_text_files(
        spark.createDataFrame(rows, LOG_LINES), str(tmp_path), 10
    )
    assert len(list((tmp_path / "a").iterdir())) == 4
    assert values(read_lines(spark, str(tmp_path)).filter("line_text <> ''")) == rows


def test_unsafe_file_names_round_trip_without_path_traversal(spark, tmp_path):
    names = [
        "../out.xlsx",
        "/abs",
        "",
        "a",
        "a/b.xlsx",
        "a/b.xlsx/c",
        "a//",
        "a/.b",
        "a/_b.txt",
    ]
    names += [
        "a/10:00",
        "a/[*?{",
        "a/b.gz",
        "a/" + "é" * 300,
        "a/\n\0",
        "a/escaped~/41~name",
    ]
    rows = sorted((name, name.encode()) for name in names)
    archive.restore_binary_files(
        spark.createDataFrame(rows, WORKBOOKS), str(tmp_path / "inside")
    )
    assert [path.name for path in tmp_path.iterdir()] == ["inside"]
    assert values(workbooks.read_files(spark, str(tmp_path / "inside"))) == rows


def test_invalid_lines_report_first_rejection_reason(spark, tmp_path):
    valid_line = format_log_line(make_impression())
    cases = [
        (f"{valid_line}\r", None),
        ({"item_id": None, "user_id": "+007", "shop_score_service": "-.5E1"}, None),
        (f"{valid_line} ", "bad_field_count"),
        (" ".join(IMPRESSIONS.names), "bad_number"),
        ({"item_price_level": 2**31}, "bad_number"),
        ({"shop_score_service": "1e999"}, "bad_number"),
        ({"instance_id": None, "item_id": "1.0"}, "bad_number"),
        (f"{valid_line}\r\r", "bad_number"),
        ({"context_timestamp": None}, "empty_key"),
    ]
    write_log_file(tmp_path / "a.txt", [line for line, _ in cases])
    write_log_file(tmp_path / "b.txt", ["", {}], IMPRESSIONS.names[1:])
    validated_df = log_files.parse_and_validate_lines(
        read_lines(spark, str(tmp_path)), labelled=True
    )
    assert values(validated_df, "file_name", "line_no", "reason") == [
        *(("a.txt", line_no, reason) for line_no, (_, reason) in enumerate(cases, 2)),
        ("b.txt", 3, "bad_header"),
    ]
    accepted_df = log_files.get_accepted_rows(validated_df)
    assert values(accepted_df, "item_id", "user_id", "shop_score_service") == [
        (None, 7, -5.0),
        (10, 40, 0.8),
    ]


def test_read_delimited_infers_types_and_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "log.txt").write_text("id rate tags\n9007199254740993 0.5 a;b\n2  c\n")
    inferred_df = delimited.read_delimited(spark, str(tmp_path))
    assert values(inferred_df) == [(2, None, "c"), (2**53 + 1, 0.5, "a;b")]
    mismatched_df = delimited.read_delimited(
        spark, str(tmp_path), schema="id long, x double, y string"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        mismatched_df.collect()


def test_multiline_value_round_trips(spark, tmp_path):
    df = spark.createDataFrame([(1, "a\nb c"), (2, None)], "id int, text string")
    folder = str(tmp_path / "log")
    delimited.write_delimited(df, folder)
    loaded_df = delimited.read_delimited(
        spark, folder, schema=df.schema, multi_line=True
    )
    assert values(loaded_df) == values(df)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(edge_case_text, edge_case_lists), min_size=30, max_size=60))
@example([(None, None), ("", []), (" ", [[]]), ("\r\n", [[""]]), ('""', [[None]])])
def test_feature_table_round_trip_is_lossless(spark, rows):
    schema = "text string, lists array<array<string>>"
    df = spark.createDataFrame(rows, schema)
    folder = new_folder_path(spark, "round-trip")
    delimited.write_feature_table(df, folder)
    assert values(delimited.read_feature_table(spark, folder, df.schema)) == values(df)


def test_score_file_has_header_and_two_columns(spark, tmp_path):
    scores_df = spark.createDataFrame(
        [("x", 0.25, 7)], ["other", "predicted_score", "instance_id"]
    )
    delimited.write_scores(scores_df.coalesce(1), str(tmp_path / "scores"))
    (part_file,) = (tmp_path / "scores").glob("part-*")
    assert part_file.read_text() == "instance_id predicted_score\n7 0.25\n"


@pytest.mark.parametrize("shared", [False, True])
def test_workbook_cells_are_parsed_using_schema_types(spark, shared):
    text_runs = "<r><t>a</t></r><r><t>_x000D_b</t></r><rPh><t>c</t></rPh>"
    rich_text_cell = RawCell(f't="inlineStr"><is>{text_runs}</is>')
    sheet = [
        ["Age", "SEX", "age", "Age", 5, *[None] * 22, "Marker"],
        [2**53 + 1, " male ", 30.0, 99, 1, *[None] * 22, -0.5],
        [],
        [RawCell("><v>4E+0</v>"), 1, 30.5],
        [5, rich_text_cell, 2**31],
        [6, RawCell('t="e"><v>#N/A</v>'), RawCell('t="b"><v>1</v>')],
        [7, RawCell('t="str"><f>A1</f><v>female</v>'), "30"],
        ["8", "male"],
        [None, RawCell('t="e"><v>#N/A</v>')],
        [RawCell('s="1">')],
        [9.5],
    ]
    workbooks_df = spark.createDataFrame(
        [("a.xlsx", make_workbook(sheet, shared))], WORKBOOKS
    )
    validated_df = workbooks.validate_workbooks(workbooks_df, PATIENT_RECORDS)
    columns = ("sheet_row", "record_id", "sex", "age", "marker", "source")
    assert values(workbooks.get_valid_records(validated_df), *columns) == [
        (2, 2**53 + 1, " male ", 30, -0.5, None),
        (4, 4, None, None, None, None),
        (5, 5, "a\rb", None, None, None),
        (6, 6, None, None, None, None),
        (7, 7, "female", None, None, None),
    ]
    assert values(workbooks.get_rejected_input(validated_df), "sheet_row") == [8, 9, 11]


def test_unreadable_workbooks_are_rejected_and_yield_no_records(spark, tmp_path):
    valid_workbook = make_workbook([["No."], [1]])
    corrupt_workbooks = {
        "broken-xml.xlsx": make_workbook([["No."], [2], [RawCell("><v>")]]),
        "cut-short.xlsx": valid_workbook[:-30],
        "empty.xlsx": b"",
        "lost-string.xlsx": make_workbook([["No."], [3, RawCell('t="s"><v>9</v>')]]),
    }
    for name, content in {**corrupt_workbooks, "sound.xlsx": valid_workbook}.items():
        (tmp_path / name).write_bytes(content)
    validated_df = workbooks.validate_workbooks(
        workbooks.read_files(spark, str(tmp_path)), PATIENT_RECORDS
    )
    assert values(
        workbooks.get_rejected_input(validated_df), "file_name", "reason"
    ) == [(name, "unreadable") for name in corrupt_workbooks]
    records_df = workbooks.read_workbooks(spark, str(tmp_path), PATIENT_RECORDS)
    assert values(records_df, "file_name", "record_id") == [("sound.xlsx", 1)]


def test_loaded_workbooks_match_source_records(spark, hostile_dir):
    loaded_df = files.load_workbooks(spark, hostile_dir)
    originals_df = loaded_df.filter(
        "file_name IN ('labelled/even.xlsx', 'labelled/odd.xlsx')"
    )

    def to_cell_value(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    records = values(spark.read.parquet(f"{hostile_dir}/patient_records.parquet"))
    assert values(originals_df, *PATIENT_RECORDS.names) == [
        tuple(map(to_cell_value, r)) for r in records
    ]
    expected_ids = [record_id for record_id, *_ in records[::5]]
    assert values(files.read_workbooks(spark, hostile_dir), "record_id") == expected_ids


def test_workbook_schema_is_inferred_from_all_cells(spark, tmp_path):
    mixed_workbook = make_workbook(
        [["n", "x", "t", "n", "", 7], [1, 1.5, "2", "late", 1, 1], [2.0, 3, 4]]
    )
    file_contents = {
        "a/1": mixed_workbook,
        "a/2": mixed_workbook,
        "a/3": make_workbook([["n", "N "]]),
        "b": mixed_workbook,
        "a/4": b"?",
    }
    rows = [
        {"file_name": name, "file_bytes": content}
        for name, content in file_contents.items()
    ]
    write_tables(tmp_path, {"workbooks": rows})
    assert values(files.infer_workbook_schemas(spark, str(tmp_path))) == [
        ("a", "N ", "string", 1, 0, 0, 0),
        ("a", "n", "bigint", 3, 4, 0, 0),
        ("a", "t", "string", 2, 2, 0, 2),
        ("a", "x", "double", 2, 2, 2, 0),
        ("b", "n", "bigint", 1, 2, 0, 0),
        ("b", "t", "string", 1, 1, 0, 1),
        ("b", "x", "double", 1, 1, 1, 0),
    ]


def test_stored_table_ignores_uncommitted_and_duplicate_writes(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(100, 103))
    table.replace(spark.range(2))
    with pytest.raises(InterruptedError), table.new_commit() as commit_dir:
        spark.range(50, 60).write.parquet(commit_dir)
        raise InterruptedError
    for _ in range(2):
        StoredTable(spark, str(tmp_path)).append(spark.range(1, 3), "monday")
    assert values(table.read()) == [0, 1, 1, 2]


def test_upsert_replaces_all_rows_per_key_across_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), keys=["key"], compact_after=3)
    batches = [
        [(1, "a"), (1, "b"), (2, "c")],
        [(1, "d")],
        [(3, "e")],
        [(2, "f"), (2, "f")],
        [],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(
            spark.createDataFrame(rows, "key int, value string"), f"batch-{batch_id}"
        )
    assert any(commit.kind == "full" for commit in table.commits())
    assert len(table.labels()) == len(batches)
    reopened_table = StoredTable(spark, str(tmp_path))
    assert values(reopened_table.read()) == [(1, "d"), (2, "f"), (2, "f"), (3, "e")]


def test_small_upserts_are_compacted_without_full_rewrite(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), keys=["id"], compact_after=2)
    table.replace(spark.range(50_000).selectExpr("id", "0 AS version"))
    for version in (1, 2, 3):
        table.upsert(
            spark.range(version, version + 2, 1, 1).selectExpr(
                "id", f"{version} version"
            )
        )
    assert [commit.kind for commit in table.commits()].count("full") == 1
    assert table.read().count() == 50_000
    assert values(table.read_matching(spark.range(6), "id"), "version") == [
        0,
        0,
        1,
        2,
        3,
        3,
    ]


def test_compaction_preserves_appended_rows_and_commit_labels(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), compact_after=2)
    for batch_id, num_rows in [*enumerate([50_000, 1, 1, 1]), (1, 1)]:
        table.append(spark.range(0, num_rows, 1, 1), f"batch-{batch_id}")
    assert table.read().count() == 50_003 and len(table.read().inputFiles()) == 2


def test_compaction_skips_much_larger_commits(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), keys=["id"], compact_after=3)
    for version, num_rows in enumerate([100_000, 10_000, 3, 2, 1]):
        table.upsert(
            spark.range(0, num_rows, 1, 1).selectExpr("id", f"{version} AS version")
        )
    loaded_df = StoredTable(spark, str(tmp_path)).read()
    commit_dirs = {path.split("/")[-2] for path in loaded_df.inputFiles()}
    assert commit_dirs == {"commit=1", "commit=2", "commit=7"}
    counts = values(loaded_df.groupBy("version").count())
    assert counts == [(0, 90_000), (1, 9_997), (2, 1), (3, 1), (4, 1)]
