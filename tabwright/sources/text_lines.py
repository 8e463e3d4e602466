"""Read text files into a table of ``file_name``, ``line_no`` (1-based) and ``line_text``.

Large files are read in parallel. They may also arrive as part files: ``NAME.after-N`` continues
``NAME`` after line N. A byte order mark (BOM) at the start of a file is stripped.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tabwright.filesystem import relative_path
from tabwright.operators.joins import join_aggregate, broadcast_if_small
from tabwright.operators.ranking import count_rows_in_preceding_buckets
from tabwright.sources.file_names import unescape_file_name
from tabwright.workspace import materialize

PART_FILE_SUFFIX = ".after-"
_PART_FILE_PATTERN = rf"\{PART_FILE_SUFFIX}([0-9]+)\z"


def scan_text(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read all lines under ``folder``, in batch or streaming mode, with file split metadata."""
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def number_lines(scanned_df: DataFrame, root: str) -> DataFrame:
    """Add line numbers and file names relative to ``root`` to the output of :func:`scan_text`."""
    # IDs are consecutive within a split. Materialize them so both uses below see the same values.
    lines = materialize(
        scanned_df.withColumn("serial", F.monotonically_increasing_id()), "lines"
    )
    path = relative_path(scanned_df.sparkSession, F.col("uri"), root)
    part_offset = F.coalesce(
        F.regexp_extract(path, _PART_FILE_PATTERN, 1).try_cast("bigint"), F.lit(0)
    )
    first_line_no = (
        part_offset + count_rows_in_preceding_buckets(["uri"], "split_start") + 1
    )
    splits = lines.groupBy("uri", "split_start").agg(
        unescape_file_name(F.regexp_replace(path, _PART_FILE_PATTERN, "")).alias(
            "file_name"
        ),
        (first_line_no - F.min("serial")).alias("shift"),
    )
    return join_aggregate(
        lines, broadcast_if_small(splits), ["uri", "split_start"]
    ).select(
        "file_name", (F.col("serial") + F.col("shift")).alias("line_no"), "line_text"
    )


def read_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Read text files under ``folder``, with names relative to ``root`` (default: ``folder``)."""
    return number_lines(scan_text(spark.read, folder), root or folder)
