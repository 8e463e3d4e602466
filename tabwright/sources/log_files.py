"""Parse and validate delivered impression logs, recording a reason for each rejected line.

The input is a table of lines from :mod:`.text_lines`. Each file has its own header on line 1,
so files may reorder columns or include extra ones. Fields are delimited by a single space, with
no quoting, and empty fields are parsed as null.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabwright.functions.columns import evaluate_once
from tabwright.functions.numbers import finite_or_null
from tabwright.operators.joins import join_aggregate, broadcast_if_small, join_lookup
from tabwright.schemas import IMPRESSIONS, LOG_LINES, drop_fields
from tabwright.sources.deliveries import (
    SCORING_FOLDER,
    TRAINING_FOLDER,
    inferred_type,
    is_under_folders,
    top_folder,
)

LINE_KEY = ("file_name", "line_no")
ACCEPTED_ROWS_SCHEMA = StructType([*drop_fields(LOG_LINES, "line_text"), *IMPRESSIONS])

# In priority order: a rejected line gets the first reason that applies.
REJECTION_REASONS = ("bad_header", "bad_field_count", "bad_number", "empty_key")
_REQUIRED_KEYS = ("instance_id", "context_timestamp")

# Parse columns of the same type together as an array. One expression per column would
# generate a method too large for the JVM to compile.
_COLUMNS_BY_TYPE = {
    dtype: [
        field.name for field in IMPRESSIONS if field.dataType.simpleString() == dtype
    ]
    for dtype in ("string", "int", "bigint", "double")
}

# Stricter than a cast, which also accepts whitespace, "NaN", "1f" and hexadecimal.
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def parse_and_validate_lines(lines: DataFrame, labelled: Column | bool) -> DataFrame:
    """Parse data lines into typed columns and set a rejection ``reason`` on invalid lines.

    Where ``labelled`` is false, ``is_trade`` is not required and is always null.
    """
    return _validate_against_layouts(
        lines.filter(_is_data_line()), _parse_headers(lines, F.lit(labelled))
    )


def parse_and_validate_deliveries(lines: DataFrame) -> DataFrame:
    """Parse and validate labelled lines under ``train/`` and unlabelled lines under ``score/``."""
    delivered_lines = lines.filter(is_under_folders(TRAINING_FOLDER, SCORING_FOLDER))
    return parse_and_validate_lines(delivered_lines, is_under_folders(TRAINING_FOLDER))


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return valid rows with their file name, line number and parsed values."""
    return validated_df.filter(F.isnull("reason")).select(*ACCEPTED_ROWS_SCHEMA.names)


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return invalid lines with their file name, line number, rejection reason and raw text."""
    return validated_df.filter(F.isnotnull("reason")).select(
        *LINE_KEY, "reason", "line_text"
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Report each delivered file's missing columns and line counts by validation outcome."""
    lines = lines.filter(is_under_folders(TRAINING_FOLDER, SCORING_FOLDER))
    labelled = is_under_folders(TRAINING_FOLDER)
    layouts = _parse_headers(lines, labelled)
    outcome = F.when(_is_data_line(), F.coalesce("reason", F.lit("accepted")))
    counts = (
        _validate_against_layouts(lines, layouts)
        .select("file_name", outcome.alias("outcome"))
        .groupBy("file_name")
        .agg(
            F.count("outcome").alias("data_lines"),
            *(
                F.count_if(F.col("outcome") == name).alias(name)
                for name in (*REJECTION_REASONS, "accepted")
            ),
        )
    )
    missing_cols = F.coalesce("missing_columns", _required_columns(labelled)).alias(
        "missing_columns"
    )
    return join_aggregate(counts, layouts, "file_name").select(
        "file_name", missing_cols, "data_lines", *REJECTION_REASONS, "accepted"
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer column types per top-level folder from all lines, including value counts by type."""
    names = F.col("names")
    first_occurrences = F.transform(
        names,
        lambda name, index: F.when(F.array_position(names, name) == index + 1, name),
    )
    headers = (
        lines.filter(F.col("line_no") == 1)
        .select("file_name", _text().alias("header"), _fields().alias("names"))
        .withColumn("names", first_occurrences)
    )
    # Headers and invalid lines still contribute column names, but no values.
    is_valid = (
        _is_data_line()
        & (_text() != F.col("header"))
        & (F.size("fields") == F.size("names"))
    )
    cells = (
        join_lookup(lines, broadcast_if_small(headers), "file_name", "inner")
        .withColumn("fields", evaluate_once(_fields()))
        .withColumn("fields", F.when(is_valid, F.col("fields")).otherwise(F.array()))
        .select(
            top_folder().alias("folder"),
            F.inline(F.arrays_zip("names", "fields")).alias("column_name", "value"),
        )
        .filter(F.col("column_name") != "")
    )
    value = F.col("value")
    value_type = (
        F.when(value == "", "empty")
        .when(_parse_value(value, "bigint").isNotNull(), "integer")
        .when(value.rlike(_DECIMAL_PATTERN), "decimal")
        .when(value.isNotNull(), "text")
    )
    value_types = ("empty", "integer", "decimal", "text")
    counts = (
        cells.withColumn("kind", value_type)
        .groupBy("folder", "column_name")
        .agg(
            *(
                F.count_if(F.col("kind") == name).alias(f"{name}_values")
                for name in value_types
            )
        )
    )
    return counts.select(
        "folder",
        "column_name",
        inferred_type("integer_values", "decimal_values", "text_values"),
        *(f"{name}_values" for name in value_types),
    )


def _text() -> Column:
    """Return ``line_text`` with at most one trailing carriage return removed."""
    line = F.col("line_text")
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _fields() -> Column:
    return F.split(_text(), " ")


def _is_data_line() -> Column:
    return (F.col("line_no") != 1) & ~F.col("line_text").isin("", "\r")


def _required_columns(labelled: Column) -> Column:
    names = F.lit(sorted(IMPRESSIONS.names))
    return F.when(labelled, names).otherwise(F.array_remove(names, "is_trade"))


def _parse_headers(lines: DataFrame, labelled: Column) -> DataFrame:
    """Parse each header once into its field count, missing columns and schema column indexes."""
    names = F.col("names")
    required = _required_columns(labelled)

    def get_column_index(column: Column) -> Column:
        return F.when(
            F.array_contains(required, column), F.array_position(names, column) - 1
        )

    headers = lines.filter(F.col("line_no") == 1).withColumn(
        "names", evaluate_once(_fields())
    )
    layouts = headers.select(
        "file_name",
        F.size(names).alias("width"),
        F.array_except(required, names).alias("missing_columns"),
        *(
            F.transform(F.lit(columns), get_column_index)
            .cast("array<int>")
            .alias(f"{dtype}_indexes")
            for dtype, columns in _COLUMNS_BY_TYPE.items()
        ),
    )
    return broadcast_if_small(layouts)


def _parse_value(text: Column, dtype: str) -> Column:
    """Parse ``text`` as ``dtype``, returning null if it is malformed or overflows."""
    if dtype == "string":
        return text
    if dtype == "double":
        return F.when(
            text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast(dtype))
        )
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(dtype))


def _validate_against_layouts(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    def get_field(index: Column) -> Column:
        return F.nullif(F.get("fields", index), F.lit(""))

    def is_malformed(text: Column, value: Column) -> Column:
        return text.isNotNull() & value.isNull()

    raw_arrays = {}
    parsed_arrays = {}
    malformed_flags = []
    columns = {}
    for dtype, names in _COLUMNS_BY_TYPE.items():
        raw_arrays[f"{dtype}_texts"] = F.transform(f"{dtype}_indexes", get_field)
        parsed_arrays[f"{dtype}_values"] = F.transform(
            f"{dtype}_texts", lambda text: _parse_value(text, dtype)
        )
        malformed_flags.append(
            F.zip_with(f"{dtype}_texts", f"{dtype}_values", is_malformed)
        )
        columns |= {
            name: F.get(f"{dtype}_values", index) for index, name in enumerate(names)
        }
    failures = (
        F.coalesce(F.array_size("missing_columns") > 0, F.lit(True)),
        F.size("fields") != F.col("width"),
        F.array_contains(F.concat(*malformed_flags), True),
        reduce(operator.or_, map(F.isnull, _REQUIRED_KEYS)),
    )
    reason = F.coalesce(
        *(F.when(failed, name) for failed, name in zip(failures, REJECTION_REASONS))
    )
    return (
        join_aggregate(lines, layouts, "file_name")
        .withColumn("fields", evaluate_once(_fields()))
        .withColumns(raw_arrays)
        .withColumns(parsed_arrays)
        .withColumns(columns)
        .select(*LINE_KEY, "line_text", reason.alias("reason"), *IMPRESSIONS.names)
    )
