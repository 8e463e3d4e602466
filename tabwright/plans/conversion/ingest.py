"""Log file ingestion: accept valid lines and route invalid ones to a quarantine table."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tabwright.filesystem import parent
from tabwright.sources.log_files import (
    get_accepted_rows,
    parse_and_validate_deliveries,
    parse_and_validate_lines,
    get_rejected_lines,
)
from tabwright.sources.stored import StoredTable
from tabwright.sources.text_lines import read_lines
from tabwright.workspace import cached, scratch_scope

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


@scratch_scope()
def load_deliveries(
    spark: SparkSession, delivery_folder: str, output_folder: str
) -> DataFrame:
    """Load ``train/`` and ``score/`` into the ``accepted`` and ``quarantine`` tables.

    Returns the stored ``accepted`` table. A rerun overwrites both tables.
    """
    accepted = StoredTable(spark, f"{output_folder}/{ACCEPTED}")
    with cached(
        parse_and_validate_deliveries(read_lines(spark, delivery_folder))
    ) as validated:
        StoredTable(spark, f"{output_folder}/{QUARANTINE}").replace(
            get_rejected_lines(validated)
        )
        accepted.replace(get_accepted_rows(validated))
    return accepted.read()


@contextmanager
def delivered_rows(
    spark: SparkSession,
    folder: str,
    set_aside: Callable[[DataFrame], None],
    labelled: bool = True,
) -> Iterator[DataFrame]:
    """Parse log files once, pass rejected lines to ``set_aside`` and yield the accepted rows.

    File names are prefixed with the base name of ``folder``.
    """
    lines = read_lines(spark, folder, root=parent(spark, folder))
    with cached(parse_and_validate_lines(lines, labelled)) as validated:
        set_aside(get_rejected_lines(validated))
        yield get_accepted_rows(validated)
