"""Delimited files with a header: space-separated logs and scores, and CSV feature tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

SCORE = "predicted_score"

# Multiline CSV files are not splittable, so cap the rows per file to limit read task size.
_ROWS_PER_FILE = 200_000
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Unquoted empty fields are parsed as this sentinel and then converted to null. With Spark's
# default nullValue, quoted empty strings would also become null.
_NULL_SENTINEL = "\x00null\x00"
_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "enforceSchema": False,
    "nullValue": _NULL_SENTINEL,
}


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = " ",
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read well-formed files with identical headers, inferring the schema if none is given.

    ``multi_line`` allows line breaks in quoted values, but each file is then read by a single task.
    A malformed line or header fails the job. Use :mod:`.log_files` to quarantine such lines.
    """
    reader = spark.read.options(**_LOSSLESS_CSV_OPTIONS, **_STRICT_READ_OPTIONS)
    if multi_line:
        reader = reader.options(multiLine=True, lineSep="\n")
    return reader.csv(path, schema, sep=sep, inferSchema=schema is None)


def write_delimited(df: DataFrame, path: str, sep: str = " ") -> None:
    """Write flat rows to a new folder, with nulls as empty fields and empty strings as ``""``."""
    df.write.options(**_LOSSLESS_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(
        path, sep=sep
    )


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, (ArrayType, MapType, StructType))


def write_feature_table(df: DataFrame, path: str, file_format: str = "csv") -> None:
    """Write a feature table to a new folder. For CSV, nested columns are serialized as JSON."""
    if file_format != "csv":
        df.write.save(path, file_format)
        return
    json_columns = {
        field.name: F.to_json(field.name) for field in df.schema if _is_nested(field)
    }
    write_delimited(df.withColumns(json_columns), path, sep=",")


def read_feature_table(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "csv"
) -> DataFrame:
    """Read a table written by :func:`write_feature_table`. The round trip is lossless."""
    if file_format != "csv":
        return spark.read.load(path, file_format, schema)
    csv_schema = StructType(
        [StructField(f.name, StringType()) if _is_nested(f) else f for f in schema]
    )
    return read_delimited(spark, path, ",", csv_schema, multi_line=True).withColumns(
        {f.name: F.from_json(f.name, f.dataType) for f in schema if _is_nested(f)}
    )


def write_scores(
    df: DataFrame, path: str, id_col: str = "instance_id", score_col: str = SCORE
) -> None:
    """Write IDs and scores to a new folder as space-separated text."""
    write_delimited(df.select(id_col, score_col), path)


def read_scores(
    spark: SparkSession, path: str, id_col: str = "instance_id", score_col: str = SCORE
) -> DataFrame:
    """Read the IDs and scores written by :func:`write_scores`."""
    schema = StructType().add(id_col, LongType()).add(score_col, DoubleType())
    return read_delimited(spark, path, schema=schema)
