"""Replay a stored table through a streaming job, for backfills or comparison with batch results."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabwright.functions.randomness import random_fraction
from tabwright.streaming.runner import StreamJob

DEFAULT_NUM_BATCHES = 3


def deliver_parquet(rows: DataFrame, inbox: str) -> None:
    """Append rows to a job's input directory as Parquet files."""
    rows.write.parquet(inbox, mode="append")


def replay(
    df: DataFrame,
    group_col: str,
    job: StreamJob,
    start_query: Callable[[StreamJob], StreamingQuery],
    write_input: Callable[[DataFrame, str], None] = deliver_parquet,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Split ``df`` randomly into input batches, running the job to completion after writing each.

    Rows with the same ``group_col`` value go into the same batch.
    """
    if job.interval:
        raise ValueError("a replay needs a job that stops by itself")
    assigned_batch = F.floor(random_fraction("wave", 0, group_col) * num_batches)
    for batch_index in range(num_batches):
        write_input(df.filter(assigned_batch == batch_index), job.inbox)
        start_query(job).awaitTermination()
