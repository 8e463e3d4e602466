"""Small adversarial tables that cover many edge cases.

All data is synthetic, including the patient records and corrupt lines. Values are sampled from
small sets so that ties, duplicates and purchases in the same second are common.
"""

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tabwright.schemas import IMPRESSIONS, NEW_IMPRESSIONS, NEW_PATIENT_RECORDS, TABLES
from tests.support import (
    SECONDS_PER_DAY,
    START_TIMESTAMP,
    make_impression,
    format_log_line,
    make_record,
    make_record_workbook,
)

EDGE_CASE_LISTS = [
    "a;b",
    "b;a",
    "a;a;b",
    "",
    ";",
    "a;;b;",
    "-1",
    "p1;p2;p3",
    "p1,p2",
    'é;"q";\\',
    "a:b",
]
EDGE_CASE_PREDICTIONS = [
    "a:p1,p2;b:p3",
    "-1",
    "",
    ";",
    "a",
    "a:;:b",
    "b:p1:x;c:-1;",
    ':"q";é:\\',
    "a:a;a:a,,b",
]
BOUNDARY_SECONDS = [
    0,
    1,
    62,
    63,
    64,
    65,
    3599,
    3600,
    4095,
    4096,
    50_000,
    SECONDS_PER_DAY - 1,
]
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
BAD_NUMBERS = [
    *(
        "1.5",
        "1e3",
        "+7",
        "007",
        "-",
        ".",
        "5.",
        ".5",
        "1e999",
        "NaN",
        "Infinity",
        "0x1F",
        "1f",
    ),
    *("\t1", "1\r", "１２", "2147483648", "9223372036854775808", "", "1_000"),
]


def write_adversarial_tables(folder, seed=7):
    rng = random.Random(seed)
    impressions = _generate_impressions(rng, 600, extra_keys=[])
    records = _generate_records(rng, 0)
    tables = {
        "impressions": impressions,
        "new_impressions": _generate_impressions(rng, 150, extra_keys=[777])
        + impressions[:20],
        "log_lines": _generate_log_lines(rng, impressions),
        "patient_records": records,
        "new_patient_records": [
            *_generate_records(rng, 1000),
            make_record(5, source="Ward", sex="other"),
        ],
        "workbooks": _generate_workbooks(records),
    }
    write_tables(folder, tables)


def write_tables(folder, tables):
    """Write every input table as Parquet; any missing from ``tables`` is written empty."""
    for name, schema in TABLES.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")


def _generate_impressions(rng, count, extra_keys):
    rows = []
    for _ in range(count):
        item_id = rng.choice(
            [1, 1, 1, 2, 3, 2**53 + 1, rng.randrange(100, 140), *extra_keys]
        )
        day_offset = rng.choice([-30, 0, 1, 5, 6])
        row = make_impression(
            instance_id=2**53 + rng.randrange(3 * count),
            item_id=item_id,
            user_id=rng.choice(
                [1, 1, 1, 2, 3, 2**62 + 1, rng.randrange(50), *extra_keys]
            ),
            shop_id=item_id % 3,
            context_timestamp=START_TIMESTAMP
            + day_offset * SECONDS_PER_DAY
            + rng.choice(BOUNDARY_SECONDS),
            item_category_list=rng.choice(EDGE_CASE_LISTS),
            item_property_list=rng.choice(EDGE_CASE_LISTS[4:]),
            predict_category_property=rng.choice(EDGE_CASE_PREDICTIONS),
            item_pv_level=rng.choice([0, 3, -2]),
            item_price_level=rng.randrange(4),
            user_gender_id=rng.choice([-1, 0, 1, 2]),
            user_age_level=rng.choice([999, 1000, 1003]),
            user_occupation_id=rng.choice([1999, 2002, 2005]),
            user_star_level=rng.choice([3000, 3007]),
            is_trade=rng.choice([0, 0, 0, 0, 1, 1, 1, 2]),
        )
        for field in rng.sample(IMPRESSIONS.fields, rng.choice([0, 0, 0, 0, 1, 1, 2])):
            missing_values = {"string": [None], "double": [None, -1.0, math.nan]}
            if field.name not in ("instance_id", "context_timestamp"):
                row[field.name] = rng.choice(
                    missing_values.get(field.dataType.typeName(), [None, -1])
                )
        rows.append(row)
        duplicate_overrides = [
            {},
            {"user_gender_id": 0},
            {"is_trade": 0},
            {"shop_id": None},
        ]
        rows += [
            {**row, **override}
            for override in duplicate_overrides
            if rng.random() < 0.08
        ]
    return rows


def _generate_log_lines(rng, impressions):
    names = IMPRESSIONS.names
    columns_by_file = {
        "train/1/plain.txt": names,
        "train/1/re ordered+100%.txt": rng.sample(names, len(names)),
        "train/2/extra.txt": ["slot", *names, "", "item_id"],
        "train/2/unlabelled.txt": NEW_IMPRESSIONS.names,
        "train/2/wrong-case.txt": [
            name.replace("shop_id", "Shop_id") for name in names
        ],
        "train/3/no-first-line.txt": names,
        "train/4/_hidden.txt": names,
        "train/.4/10:00.txt": names,
        "train/1/plain.txt.after-5": names,
        "train/4/marked.txt": [f"{BYTE_ORDER_MARK}{names[0]}", *names[1:]],
        "train/4/marked-extra.txt": [f"{BYTE_ORDER_MARK}slot", *names],
        "other/.note": names,
        "score/1/plain.txt": NEW_IMPRESSIONS.names,
        "score/1/with-label.txt": ["is_trade", *NEW_IMPRESSIONS.names],
        "training/elsewhere.txt": names,
        "loose.txt": ["instance_id"],
    }
    files = {
        "train/3/header-only.txt": [" ".join(names)],
        "score/2/blank-header.txt": ["", "1 2"],
    }
    for file_name, columns in columns_by_file.items():
        lines = [" ".join(columns)]
        for row in _generate_impressions(rng, 70, extra_keys=[888]) + rng.sample(
            impressions, 10
        ):
            if rng.random() < 0.4:
                row = {**row, rng.choice(columns): rng.choice(BAD_NUMBERS)}
            line = format_log_line(row, columns)
            lines.append(
                rng.choice([line] * 20 + [line[:40], f"{line} x", "", lines[0]])
            )
        files[file_name] = [line + rng.choice(["", "", "\r"]) for line in lines]
    rows = [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
        if line_no != (1 if "no-first-line" in file_name else 9)
    ]
    return rng.sample(rows, len(rows))


def _generate_records(rng, first_id):
    class_counts = {
        "b": 40,
        "a": 40,
        "A": 12,
        "a ": 6,
        "é": 6,
        "é": 6,
        "": 7,
        "￮": 8,
        "😀": 8,
    }
    class_counts |= {None: 9, 'five, "quoted"\nlines\r\n': 5, "x" * 1500: 1}
    diagnoses = [name for name, count in class_counts.items() for _ in range(count)]
    return [
        make_record(
            2**53 + first_id + index,
            diagnosis=diagnosis,
            source=rng.choice(
                ["Outpatient"] * 9 + ["Inpatient", "outpatient", "", None]
            ),
            sex=rng.choice(["male", "female"] * 4 + ["Male", "", None]),
            age=rng.choice([0, 30, 30, 71, 71, None]),
            score_1=rng.choice([0, 1, 1, 2, 2, None]),
            score_2=list(class_counts).index(diagnosis) % 4,
            rest_hours=rng.choice([2.7, -2.7, 0.0, 8.0] * 3 + [None, 1e30]),
            marker=rng.choice([rng.gauss(0, 2)] * 9 + [math.nan, math.inf, None]),
        )
        for index, diagnosis in enumerate(diagnoses)
    ]


def _generate_workbooks(records):
    valid_workbook = make_record_workbook(records[::2])
    files = {
        "labelled/even.xlsx": valid_workbook,
        "labelled/._copy.xlsx": valid_workbook,
        "labelled/odd.xlsx": make_record_workbook(records[1::2]),
        "labelled/cut-short.xlsx": valid_workbook[:500],
        "new/_forms 10:00.xlsx": make_record_workbook(
            records[::5], NEW_PATIENT_RECORDS.names
        ),
        "new/empty.xlsx": b"",
    }
    return [
        {"file_name": name, "file_bytes": content} for name, content in files.items()
    ]
