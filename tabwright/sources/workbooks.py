"""Read ``.xlsx`` workbooks into one table, using the first sheet of each with row 1 as the header.

Workbooks are decoded in parallel, one file at a time per task; XLSX limits a sheet to 2**20 rows.
"""

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, StructType
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from tabwright.filesystem import get_input_files, relative_path
from tabwright.functions.columns import evaluate_once
from tabwright.functions.numbers import finite_or_null
from tabwright.operators.joins import anti_join
from tabwright.sources import xlsx
from tabwright.sources.deliveries import inferred_type, top_folder
from tabwright.sources.file_names import unescape_file_name
from tabwright.workspace import materialize

# Pickle the decoder by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(xlsx)

# IDs may repeat within and across workbooks, so records are keyed by file name and row number.
SHEET_KEY = ("file_name", "sheet_row")

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def scan_files(
    reader: DataFrameReader | DataStreamReader, folder: str, root: str | None = None
) -> DataFrame:
    """Read non-empty files under ``folder``, in batch or streaming mode, as one row per file.

    ``file_name`` is relative to ``root`` (default: ``folder``).
    """
    files = reader.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    name = _file_name(files.sparkSession, "_metadata.file_path", root or folder)
    return files.select(name, F.col("content").alias("file_bytes"))


def list_empty_files(scanned_df: DataFrame, root: str) -> DataFrame:
    """Return the zero-byte files that a batch :func:`scan_files` lists but never reads."""
    names = get_input_files(scanned_df).select(
        _file_name(scanned_df.sparkSession, "uri", root)
    )
    return anti_join(names, scanned_df, "file_name").withColumn(
        "file_bytes", F.lit(b"")
    )


def read_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Read all files under ``folder``, including empty ones, from a single file listing."""
    scanned_df = scan_files(spark.read, folder, root)
    return scanned_df.unionByName(list_empty_files(scanned_df, root or folder))


def _file_name(spark: SparkSession, uri_col: str, root: str) -> Column:
    return unescape_file_name(relative_path(spark, F.col(uri_col), root)).alias(
        "file_name"
    )


def decode_sheet_rows(files: DataFrame) -> DataFrame:
    """Decode a table of ``file_name`` and ``file_bytes`` into untyped sheet rows."""
    return files.select("file_name", "file_bytes").mapInArrow(
        xlsx.decode_workbooks, from_arrow_schema(xlsx.SHEET_ROW_SCHEMA)
    )


def parse_and_validate_rows(sheet_rows: DataFrame, schema: StructType) -> DataFrame:
    """Parse data rows into typed columns and set a rejection ``reason`` on invalid input.

    The schema's first column is the ID and is read from the sheet's first column. Other columns are
    matched by header, case-insensitively, using the leftmost match. Missing columns and cells of
    the wrong type become null.
    """
    non_id_headers = F.transform(F.slice("names", 2, F.size("names")), F.lower)

    def get_cell_by_name(name: Column, dtype: DataType) -> Column:
        position = F.nullifzero(F.array_position("names", F.lower(name))).cast("int")
        return _get_typed_cell(
            F.when(name == schema[0].name, 0).otherwise(position), dtype
        )

    # Parse columns of the same type together as an array to keep the generated code small.
    arrays, columns = {}, {}
    for dtype in dict.fromkeys(field.dataType for field in schema):
        names = [field.name for field in schema if field.dataType == dtype]
        array_col = f"{dtype.typeName()}_values"
        arrays[array_col] = F.transform(
            F.lit(names), lambda name: get_cell_by_name(name, dtype)
        )
        columns |= {name: F.get(array_col, index) for index, name in enumerate(names)}
    is_unreadable = F.col("problem").isNotNull()
    reason = F.when(is_unreadable, "unreadable").when(
        F.isnull(schema[0].name), "no_record_number"
    )
    return (
        sheet_rows.where(is_unreadable | (F.col("sheet_row") > 1))
        .withColumn("names", evaluate_once(non_id_headers))
        .withColumns(arrays)
        .withColumns(columns)
        .select(*SHEET_KEY, *schema.names, reason.alias("reason"), "problem")
    )


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the rows that have an ID, with their file name, row number and parsed values."""
    return validated_df.where(F.isnull("reason")).drop("reason", "problem")


def get_rejected_input(validated_df: DataFrame) -> DataFrame:
    """Return unreadable workbooks (error in ``problem``) and non-blank rows without an ID."""
    return validated_df.where(F.isnotnull("reason")).select(
        *SHEET_KEY, "reason", "problem"
    )


def validate_workbooks(files: DataFrame, schema: StructType) -> DataFrame:
    """Decode and validate the files once, materializing the result in rebalanced partitions."""
    return materialize(
        parse_and_validate_rows(decode_sheet_rows(files), schema).hint("rebalance"),
        "sheet-rows",
    )


def read_workbooks(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder of workbooks into one typed table, skipping invalid files and rows."""
    return get_valid_records(
        parse_and_validate_rows(decode_sheet_rows(scan_files(spark.read, path)), schema)
    )


def infer_columns(sheet_rows: DataFrame, skip_first: bool = False) -> DataFrame:
    """Infer column types per top-level folder from all cells, including cell counts by type.

    If ``skip_first`` is set, each sheet's first column is excluded.
    """
    cells = sheet_rows.select(
        top_folder().alias("folder"),
        "sheet_row",
        "names",
        F.posexplode(F.arrays_zip("names", "texts", "numbers")).alias("index", "cell"),
    )
    name = F.col("cell.names")
    number = finite_or_null(F.col("cell.numbers").try_cast("double"))
    is_first_occurrence = F.array_position("names", name) == F.col("index") + 1
    cell_category = (
        F.when(F.col("sheet_row") == 1, "n_workbooks")
        .when(F.col("cell.texts").isNotNull(), "text_cells")
        .when(number % 1 == 0, "whole_cells")
        .when(number.isNotNull(), "fraction_cells")
    )
    categories = ("n_workbooks", "whole_cells", "fraction_cells", "text_cells")
    return (
        cells.where(
            (name != "") & is_first_occurrence & (F.col("index") >= int(skip_first))
        )
        .select("folder", name.alias("column_name"), cell_category.alias("kind"))
        .groupBy("folder", "column_name")
        .agg(
            *(
                F.count_if(F.col("kind") == category).alias(category)
                for category in categories
            )
        )
        .select("folder", "column_name", inferred_type(*categories[1:]), *categories)
    )


def get_cell_by_header(header: str, dtype: DataType) -> Column:
    """Return the cell under the leftmost exact ``header`` match, or null for the first column."""
    index = F.array_position("names", header).cast("int") - 1
    return _get_typed_cell(F.when(index > 0, index), dtype)


def _get_typed_cell(index: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StringType):
        return F.get("texts", index)
    raw_value = F.get("numbers", index)
    number = finite_or_null(raw_value.try_cast("double"))
    if not isinstance(dtype, IntegralType):
        return number
    # Cast via decimal to accept values such as 3.0 and 1E+3 without a double's precision loss.
    return F.when(number % 1 == 0, raw_value.try_cast("decimal(38,0)").try_cast(dtype))
