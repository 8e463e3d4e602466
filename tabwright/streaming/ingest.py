"""Streaming ingestion and deduplication of the impression log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType
from pyspark.sql.streaming import StreamingQuery

from tabwright.operators.joins import broadcast_if_small, join_lookup, semi_join_batch
from tabwright.operators.projection import append_rows
from tabwright.operators.repeats import deduplicate_wide
from tabwright.plans.conversion.ingest import QUARANTINE
from tabwright.plans.conversion.log import drop_incomplete_rows
from tabwright.schemas import IMPRESSIONS
from tabwright.sources.deliveries import (
    SCORING_FOLDER,
    TRAINING_FOLDER,
    is_under_folders,
)
from tabwright.sources.log_files import (
    ACCEPTED_ROWS_SCHEMA,
    get_accepted_rows,
    parse_and_validate_deliveries,
    get_rejected_lines,
)
from tabwright.sources.text_lines import number_lines, scan_text
from tabwright.streaming.runner import StreamJob
from tabwright.workspace import cached, materialize

HEADERS_TABLE = "headers"
PENDING_TABLE = "held_back"


def ingest_log_files(job: StreamJob) -> StreamingQuery:
    """Parse text files arriving under ``train/`` and ``score/`` and append the typed rows.

    Invalid lines go to the job's ``quarantine`` table and never fail the stream. A file's chunks
    may arrive out of order and in different micro-batches. Its header is saved in ``headers``,
    and lines that arrive before the header are buffered in ``held_back`` until it is available.
    """
    accepted_table = job.table()
    quarantine_table = job.table(QUARANTINE)
    headers_table = job.table(HEADERS_TABLE)
    pending_table = job.table(PENDING_TABLE)
    accepted_table.create(ACCEPTED_ROWS_SCHEMA)

    def process_batch(batch_df: DataFrame, commit_label: str) -> None:
        lines_df = number_lines(batch_df, job.inbox).filter(
            is_under_folders(TRAINING_FOLDER, SCORING_FOLDER)
        )
        new_headers_df = lines_df.filter("line_no = 1")
        data_lines_df = lines_df.filter("line_no > 1")
        headers_table.append(new_headers_df, commit_label)
        headers_df = materialize(
            semi_join_batch(headers_table.read(), lines_df, "file_name"),
            "known-headers",
        )
        files_with_header_df = broadcast_if_small(headers_df.select("file_name"))
        ready_df = join_lookup(
            data_lines_df, files_with_header_df, "file_name", "left_semi"
        )
        pending_df = join_lookup(
            data_lines_df, files_with_header_df, "file_name", "left_anti"
        )
        if pending_table.commits():
            ready_df = append_rows(
                ready_df,
                semi_join_batch(pending_table.read(), new_headers_df, "file_name"),
            )
        if not pending_df.isEmpty():
            pending_table.append(pending_df, commit_label)
        with cached(
            parse_and_validate_deliveries(append_rows(headers_df, ready_df))
        ) as validated_df:
            quarantine_table.append(get_rejected_lines(validated_df), commit_label)
            accepted_table.append(get_accepted_rows(validated_df), commit_label)

    return job.for_each_batch(scan_text(job.reader(), job.inbox), process_batch)


def clean_impressions(job: StreamJob) -> StreamingQuery:
    """Append complete rows, dropping duplicates no matter how late they arrive.

    A watermark cannot bound this state, so it is kept compact: the ``seen`` table stores a 32-byte
    digest of each complete row. Duplicates are detected by ID and digest, so the remaining rows
    are written without a shuffle.
    """
    result_table = job.table()
    seen_table = job.table("seen")

    def process_batch(batch_df: DataFrame, commit_label: str) -> None:
        incoming_df = materialize(batch_df, "arrivals")
        new_df = deduplicate_wide(incoming_df, "instance_id")
        if seen_table.commits():
            seen_df = broadcast_if_small(
                semi_join_batch(seen_table.read(), incoming_df, "digest")
            )
            new_df = new_df.join(seen_df, "digest", "left_anti")
        # Write the digests last so a batch retried after a restart identifies the same rows as new.
        result_table.append(new_df.select(*IMPRESSIONS.names), commit_label)
        seen_table.append(new_df.select("digest"), commit_label)

    impressions_df = job.read_parquet(IMPRESSIONS).withColumn(
        "digest", _hash_row(IMPRESSIONS)
    )
    return job.for_each_batch(drop_incomplete_rows(impressions_df), process_batch)


def _hash_row(schema: StructType) -> Column:
    # Adding 0.0 normalizes -0.0 to 0.0, matching batch comparisons, which treat them as equal.
    columns = (
        (F.col(f.name) + 0.0).alias(f.name) if f.dataType == DoubleType() else f.name
        for f in schema
    )
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
