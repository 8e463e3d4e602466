"""An LSM-style index of previously seen line hashes, stored as levels of sorted runs.

A run is a Parquet table bucketed and sorted by hash. All runs use the same bucketing, so a batch is
shuffled once and then sort-merge joined to each run without shuffling the run. Runs are disjoint,
so compaction is a plain merge, and each hash is rewritten only once per level.
"""

import re
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.filesystem import list_names, write_text

_DONE_MARKER_PATTERN = re.compile(
    r"(level(\d+)-batches(\d+)to(\d+)-buckets(\d+)-\w+)\.done"
)


class IndexRun(NamedTuple):
    """Metadata for a run of the hashes first seen in batches ``first`` through ``last``."""

    name: str
    level: int
    first: int
    last: int
    buckets: int


class LineIndex:
    """A line hash index stored in ``folder``. Supports only one writer at a time.

    Every ``fanout`` runs at one level are compacted into a single run at the next. ``buckets``
    applies only to a new index and defaults to the session's shuffle partition count. A run is
    committed only once its done marker is written, so an interrupted job can be restarted safely.
    Compacted runs are not deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fanout: int = 4,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._folder = folder
        self._fanout = fanout
        requested_buckets = buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._buckets = next(
            (run.buckets for run in self._finished_runs()), requested_buckets
        )

    def runs(self) -> list[IndexRun]:
        """Return the runs not superseded by compaction, oldest first."""
        active_runs = []
        for run in sorted(
            self._finished_runs(), key=lambda run: (run.first, -run.level)
        ):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return each digest that is not yet indexed, with its minimum ID as ``owner``.

        ``lines`` must have ``digest`` and ``id`` columns. Map-side aggregation reduces very common
        lines before the shuffle.
        """
        owners = lines.groupBy("digest").agg(F.min("id").cast("long").alias("owner"))
        new_digests = owners.repartition(self._buckets, "digest")
        for run in self.runs():
            new_digests = new_digests.join(
                self._read(run).hint("merge"), "digest", "left_anti"
            )
        return new_digests

    def admit(self, batch_id: int, lines: DataFrame) -> DataFrame:
        """Write a batch's :meth:`unseen` digests as a new run, and return that run.

        Batch IDs must be increasing. Replaying a committed batch ID returns its existing run.
        """
        committed_runs = self._finished_runs()
        for run in committed_runs:
            if (run.level, run.first) == (0, batch_id):
                return self._read(run)
        if batch_id < max((run.last for run in committed_runs), default=0):
            raise ValueError(f"batch {batch_id} is negative or comes after a later one")
        self._compact()
        return self._read(self._write(self.unseen(lines), 0, batch_id, batch_id))

    def _compact(self) -> None:
        while len(latest_runs := self.runs()[-self._fanout :]) == self._fanout:
            if latest_runs[0].level != latest_runs[-1].level:
                return
            merged = reduce(DataFrame.union, map(self._read, latest_runs))
            merged = merged.repartition(self._buckets, "digest")
            self._write(
                merged,
                latest_runs[0].level + 1,
                latest_runs[0].first,
                latest_runs[-1].last,
            )

    def _finished_runs(self) -> list[IndexRun]:
        matches = map(
            _DONE_MARKER_PATTERN.fullmatch, list_names(self._spark, self._folder)
        )
        return [
            IndexRun(match[1], *map(int, match.groups()[1:]))
            for match in matches
            if match
        ]

    # Spark keeps bucketing metadata only in the catalog, so each run is briefly registered as an
    # external table.

    def _write(
        self, digests: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> IndexRun:
        table = _new_table_name()
        name = f"level{level}-batches{first_batch}to{last_batch}-buckets{self._buckets}-{table}"
        writer = digests.write.bucketBy(self._buckets, "digest").sortBy("digest")
        writer.saveAsTable(table, format="parquet", path=f"{self._folder}/{name}")
        self._spark.sql(f"DROP TABLE {table}")
        write_text(self._spark, f"{self._folder}/{name}.done")
        return IndexRun(name, level, first_batch, last_batch, self._buckets)

    def _read(self, run: IndexRun) -> DataFrame:
        table = _new_table_name()
        self._spark.sql(
            f"""CREATE TABLE {table} (digest BINARY, owner BIGINT) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {run.buckets} BUCKETS LOCATION :path""",
            {"path": f"{self._folder}/{run.name}"},
        )
        digests = self._spark.table(table)
        self._spark.sql(f"DROP TABLE {table}")
        return digests


def _new_table_name() -> str:
    return f"lines_{uuid.uuid4().hex[:12]}"
