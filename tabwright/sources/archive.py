"""Restore archived deliveries to files so that file-based jobs can reprocess them.

Tasks write through ``pyarrow.fs``. Each file is written to a hidden temporary path and then
renamed, so task retries never leave a partial file. Existing files are skipped.
Arbitrary file names are supported: see :mod:`.file_names`.
"""

import itertools
import posixpath
import sys
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright import filesystem
from tabwright.sources.file_names import escape_file_name
from tabwright.sources.text_lines import PART_FILE_SUFFIX

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINES_PER_PART_FILE = 100_000
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def restore_text_files(
    lines: DataFrame, folder: str, lines_per_piece: int = LINES_PER_PART_FILE
) -> None:
    """Write a table of lines as text files, filling gaps in the line numbers with empty lines.

    Large files are written in parallel as part files, which :mod:`.text_lines` reads as one file.
    """
    line_no, offset = F.col("line_no"), F.col("after")
    prev_line_no = F.lag(line_no).over(
        Window.partitionBy("file_name", "after").orderBy(line_no)
    )
    padding = F.repeat(
        F.lit("\n"), (line_no - F.coalesce(prev_line_no, offset) - 1).cast("int")
    )
    # Readers strip one leading BOM per file, so add another if the first line starts with one.
    starts_with_bom = (line_no == offset + 1) & F.col("line_text").startswith(
        _BYTE_ORDER_MARK
    )
    prefix = F.when(starts_with_bom, _BYTE_ORDER_MARK).otherwise(padding)
    suffix = F.when(
        offset > 0, F.concat(F.lit(PART_FILE_SUFFIX), offset.cast("string"))
    ).otherwise("")
    chunks = (
        lines.withColumn("after", line_no - 1 - F.pmod(line_no - 1, lines_per_piece))
        .withColumn(
            "content", F.concat(prefix, "line_text", F.lit("\n")).cast("binary")
        )
        .sortWithinPartitions("file_name", "after", "line_no")
        .withColumn("name", F.concat(escape_file_name(F.col("file_name")), suffix))
    )
    _write_chunks(chunks, folder)


def restore_binary_files(files: DataFrame, folder: str) -> None:
    """Write a table of ``file_name`` and ``file_bytes`` as one file per row."""
    escaped_df = files.withColumn("name", escape_file_name(F.col("file_name")))
    _write_chunks(escaped_df.withColumnRenamed("file_bytes", "content"), folder)


def _write_chunks(chunks: DataFrame, folder: str) -> None:
    """Concatenate the ``content`` of consecutive rows with the same ``name`` into one file."""
    filesystem.make_directory(chunks.sparkSession, folder)
    uri = quote(filesystem.qualify_path(chunks.sparkSession, folder), safe="/:@")
    uri = uri.replace("s3a://", "s3://", 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for name, file_rows in itertools.groupby(rows, key=lambda row: row[0]):
            _write_file(fs, root, name, (content for _, content in file_rows))
        yield from ()

    write_df = chunks.select("name", "content").mapInArrow(
        write_partition, "name string"
    )
    write_df.write.save(format="noop", mode="append")


def _write_file(fs: FileSystem, root: str, name: str, chunks: Iterable[bytes]) -> None:
    path = posixpath.join(root, name)
    if fs.get_file_info(path).is_file:
        return
    folder = posixpath.dirname(path)
    temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}")
    fs.create_dir(folder)
    with fs.open_output_stream(temp_path, buffer_size=2**20) as stream:
        for chunk in chunks:
            stream.write(chunk)
    fs.move(temp_path, path)
