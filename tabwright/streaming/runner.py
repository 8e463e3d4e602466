"""Source, checkpoint and trigger configuration shared by the streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tabwright.sources.stored import StoredTable
from tabwright.workspace import scratch_scope

RESULT_TABLE = "result"
# By default Spark ignores files over a week older than the newest, which can skip moved files.
_MAX_FILE_AGE = "10000000d"


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's input directory and the output directory for its tables and checkpoint.

    With an ``interval`` such as ``"1 minute"`` the job runs indefinitely. Without one it processes
    the available data and stops, which suits scheduled runs. ``bytes_per_batch`` limits the size
    of a micro-batch.
    """

    spark: SparkSession
    inbox: str
    output_folder: str
    interval: str | None = None
    bytes_per_batch: int = 64 * 2**30

    def reader(self) -> DataStreamReader:
        """Return a stream reader that applies the batch size limit and accepts files of any age."""
        return self.spark.readStream.options(
            maxBytesPerTrigger=self.bytes_per_batch, maxFileAge=_MAX_FILE_AGE
        )

    def read_parquet(self, schema: StructType) -> DataFrame:
        """Stream Parquet files from the input directory and its subdirectories."""
        return (
            self.reader().schema(schema).parquet(self.inbox, recursiveFileLookup=True)
        )

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Start or resume the query, passing each batch's new or updated rows to ``process_batch``.

        ``process_batch`` also receives a commit label. A batch retried after a restart keeps its
        label, so stored tables skip writes that they have already committed.
        """

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(batch_df, f"batch-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(handle_batch)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=f"{self.output_folder}/checkpoint")

    def write_stateful(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, str], bool]
    ) -> StreamingQuery:
        """Run :meth:`for_each_batch` on a stateful stream, using a table's append or upsert."""

        def process_batch(batch_df: DataFrame, commit_label: str) -> None:
            if not write_batch(batch_df, commit_label):
                # Already committed, but Spark only updates its state if the batch is consumed.
                batch_df.write.save(format="noop", mode="append")

        return self.for_each_batch(stream_df, process_batch)

    def table(self, name: str = RESULT_TABLE, keys: Sequence[str] = ()) -> StoredTable:
        """Return the named table in the job's output directory."""
        return StoredTable(self.spark, f"{self.output_folder}/{name}", keys)
