"""Helpers for building synthetic test data and comparing results."""

import io
import math
import zipfile
from xml.sax.saxutils import escape

import duckdb
import pandas as pd
import pyarrow as pa

from tabwright.schemas import IMPRESSIONS, NEW_IMPRESSIONS, PATIENT_RECORDS, TABLES

# 2026-10-18 00:00:00 UTC
START_TIMESTAMP = 1_792_281_600
SECONDS_PER_DAY = 86_400


def make_impression(**overrides):
    """Build a complete synthetic impression with the given field overrides."""
    return {
        "instance_id": 1,
        "item_id": 10,
        "item_category_list": "c1;c2",
        "item_property_list": "p1;p3",
        "item_brand_id": 20,
        "item_city_id": 30,
        "item_price_level": 5,
        "item_sales_level": 3,
        "item_collected_level": 4,
        "item_pv_level": 2,
        "user_id": 40,
        "user_gender_id": 1,
        "user_age_level": 1002,
        "user_occupation_id": 2003,
        "user_star_level": 3004,
        "context_timestamp": START_TIMESTAMP,
        "predict_category_property": "c1:p1,p2;c9:p3",
        "shop_id": 50,
        "shop_review_num_level": 6,
        "shop_review_positive_rate": 0.9,
        "shop_star_level": 5010,
        "shop_score_service": 0.8,
        "shop_score_delivery": 0.7,
        "shop_score_description": 0.6,
        "is_trade": 0,
        **overrides,
    }


def overrides_at(seconds, **overrides):
    """Return :func:`make_impression` overrides timestamped ``seconds`` after ``START_TIMESTAMP``."""
    return {"context_timestamp": START_TIMESTAMP + seconds, **overrides}


def make_log_df(spark, rows, labelled=True):
    """Build an impression log DataFrame from per-row :func:`make_impression` overrides."""
    schema = IMPRESSIONS if labelled else NEW_IMPRESSIONS
    return spark.createDataFrame(
        [make_impression(**overrides) for overrides in rows], schema
    )


def format_log_line(row, columns=tuple(IMPRESSIONS.names)):
    return " ".join("" if row.get(name) is None else str(row[name]) for name in columns)


def write_log_file(path, rows, columns=tuple(IMPRESSIONS.names)):
    """Write a header and one line per row, given as :func:`make_impression` overrides or raw text."""
    lines = [
        r if isinstance(r, str) else format_log_line(make_impression(**r), columns)
        for r in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(f"{line}\n" for line in [" ".join(columns), *lines]).encode()
    )


def make_record(record_id, **overrides):
    """Build a complete synthetic patient record with the given field overrides."""
    return {
        **dict.fromkeys(PATIENT_RECORDS.names, 1),
        "record_id": record_id,
        "source": "Outpatient",
        "diagnosis": "a",
        "sex": "male",
        "rest_hours": 7.5,
        "marker": 0.5,
        **overrides,
    }


class RawCell(str):
    """Raw XML for a workbook cell, inserted verbatim after its address attribute."""


def make_workbook(rows, shared=False):
    """Return ``.xlsx`` bytes with ``rows`` in the first tab, which is stored as ``sheet2.xml``."""
    base_ns = "http://schemas.openxmlformats.org"
    main_xmlns = f'xmlns="{base_ns}/spreadsheetml/2006/main"'
    shared_strings = []

    def render_cell(address, value):
        if value is None:
            return ""
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'.replace("\r", "_x000D_")
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_sheet(sheet_rows):
        body = ""
        for row_num, row in enumerate(sheet_rows, 1):
            letters = (
                f"{'A' * (index // 26)}{chr(65 + index % 26)}"
                for index in range(len(row))
            )
            cells = "".join(
                render_cell(f"{column}{row_num}", value)
                for column, value in zip(letters, row)
            )
            body += f'<row r="{row_num}">{cells}</row>' if row else ""
        return f"<worksheet {main_xmlns}><sheetData>{body}</sheetData></worksheet>"

    def render_relationships(*targets):
        type_ns = f"{base_ns}/officeDocument/2006/relationships"
        entries = "".join(
            f'<Relationship Id="rId{rel_id}" Type="{type_ns}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(targets, 1)
        )
        package_ns = f"{base_ns}/package/2006/relationships"
        return f'<Relationships xmlns="{package_ns}">{entries}</Relationships>'

    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook {main_xmlns} xmlns:r="{base_ns}/officeDocument/2006/relationships"><sheets>'
            '<sheet name="Forms" sheetId="2" r:id="rId2"/>'
            '<sheet name="Notes" sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/worksheets/sheet1.xml": render_sheet([["Note"], [99]]),
        "xl/worksheets/sheet2.xml": render_sheet(rows),
    }
    parts["xl/sharedStrings.xml"] = f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, text in parts.items():
            package.writestr(name, text)
    return buffer.getvalue()


def make_record_workbook(records, columns=tuple(PATIENT_RECORDS.names)):
    header = ["No.", *(name.capitalize() for name in columns[1:])]
    return make_workbook(
        [header, *([row[name] for name in columns] for row in records)]
    )


def load_frequent_diagnosis_records(data_dir):
    """Load patient records whose diagnosis occurs more than five times, without using Spark."""
    records = pd.read_parquet(f"{data_dir}/patient_records.parquet")
    return records[records.diagnosis.map(records.diagnosis.value_counts()) > 5]


def load_outpatient_records(data_dir):
    records = load_frequent_diagnosis_records(data_dir)
    return records[records.source == "Outpatient"]


def values(df, *columns):
    """Collect sorted rows as tuples, or as scalars for a single column."""
    rows = sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )
    return [row[0] for row in rows] if len(columns or df.columns) == 1 else rows


def get_final_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def assert_matches_sql(df, statement, data_dir):
    """Assert column names, types and rows match the SQL, ignoring row order and float rounding."""
    actual = df.toArrow()
    expected = run_sql(statement, data_dir)
    assert _describe_schema(actual.schema) == _describe_schema(expected.schema)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        *(_sorted_rows(table) for table in (actual, expected))
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def _describe_schema(schema):
    def format_type(dtype):
        return (
            f"array<{format_type(dtype.value_type)}>"
            if pa.types.is_list(dtype)
            else str(dtype)
        )

    return [(field.name, format_type(field.type)) for field in schema]


def _sorted_rows(table):
    return sorted(zip(*table.to_pydict().values()), key=_sort_key)


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 2, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, float(f"{value:.9g}"))
    return (0, 0) if value is None else (2, value)


def _values_match(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
