"""Versioned job outputs that support safe reruns, recovery and updates.

Each write goes to a new ``commit=N`` folder and is committed by a marker file in ``_done``. An
interrupted job leaves only an uncommitted folder, which readers ignore. Nothing is overwritten or
deleted, so a job can read a table while writing its next version. Concurrent writers to the same
folder are not supported.
"""

import json
import re
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tabwright import filesystem
from tabwright.functions.columns import ColumnNames, as_names
from tabwright.operators.joins import semi_join_batch
from tabwright.operators.projection import append_rows
from tabwright.operators.splitting import Split

COMMIT = "commit"
_LAYOUT_FILE = "_layout.json"
_LABEL_PATTERN = re.compile(r"[\w-]*")
_COMMIT_MARKER_PATTERN = re.compile(
    rf"(\d+)\.({_LABEL_PATTERN.pattern})\.(full|delta|merged)(\d*)"
)


class Commit(NamedTuple):
    """A completed write. Its label identifies the batch.

    A ``full`` commit supersedes all earlier commits, and a ``delta`` supersedes none. A ``merged``
    commit supersedes those from number ``since`` onward, except the base (oldest live) commit.
    """

    number: int
    kind: str
    label: str
    since: int = 0


class VersionedOutput:
    """Tracks the versions of a single output, in any file format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._commits: list[Commit] = []
        self._last_number = 0
        self._lock = threading.RLock()

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        with self._lock:
            # Streams create many commits, so refresh the cached list only after an external write.
            if not self._commits or self._is_taken(self._last_number + 1):
                names = filesystem.list_names(self.spark, f"{self.path}/_done")
                markers = filter(None, map(_COMMIT_MARKER_PATTERN.fullmatch, names))
                self._commits = [
                    Commit(int(m[1]), m[3], m[2], int(m[4] or 0)) for m in markers
                ]
                self._last_number = max(
                    [self._last_number, *(c.number for c in self._commits)]
                )
            return sorted(self._commits)

    def labels(self) -> set[str]:
        """Return the labels of all committed batches."""
        return {commit.label for commit in self.commits() if commit.label}

    def current(self) -> str:
        """Return the folder of the latest commit."""
        commits = self.commits()
        if not commits:
            raise FileNotFoundError(f"no finished write in {self.path}")
        return self._folder(commits[-1].number)

    @contextmanager
    def new_commit(
        self, label: str = "", kind: str = "full", since: int = 0
    ) -> Iterator[str]:
        """Yield a new commit folder and write its commit marker if the block succeeds."""
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-': {label!r}"
            )
        with self._lock:
            self.commits()
            number = self._last_number + 1
            while self._is_taken(number):
                number += 1
            self._last_number = number
        yield self._folder(number)
        with self._lock:
            marker = f"{number}.{label}.{kind}{since or ''}"
            filesystem.write_text(self.spark, f"{self.path}/_done/{marker}")
            self._commits.append(Commit(number, kind, label, since))

    def _is_taken(self, number: int) -> bool:
        return filesystem.exists(self.spark, self._folder(number))

    def _folder(self, number: int) -> str:
        return f"{self.path}/{COMMIT}={number}"


class StoredTable(VersionedOutput):
    """A Parquet table that supports replace, append and, if ``keys`` is set, upsert.

    Labelled writes are idempotent: if the label is already committed, the write is skipped and
    returns ``False``, so batches can be replayed safely.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        partition_by: str | None = None,
        compact_after: int = 24,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.partition_by = partition_by
        self.compact_after = compact_after

    def create(self, schema: StructType) -> None:
        """Create an empty table with ``schema`` if there are no commits yet."""
        if not self.commits():
            with self.new_commit() as folder:
                self._write_layout(folder, schema)

    def replace(self, df: DataFrame, label: str = "") -> bool:
        """Replace the table's contents with ``df``."""
        return self._write(df, label, "full")

    def append(self, df: DataFrame, label: str = "") -> bool:
        """Append ``df``, then :meth:`compact` the table if needed."""
        is_written = self._write(df, label, "delta")
        self.compact()
        return is_written

    def upsert(self, df: DataFrame, label: str = "") -> bool:
        """Upsert ``df``, replacing all existing rows that have matching non-null keys.

        Uses merge-on-read: only ``df`` is written, and readers filter out superseded rows until
        :meth:`compact` drops them.
        """
        if not self.keys:
            raise ValueError("an upsert needs a table with keys")
        return self.append(df, label)

    def compact(self) -> None:
        """Merge the latest commits to keep reads fast once live commits exceed ``compact_after``.

        A commit is rewritten only when later commits total at least half its size, so write
        amplification stays logarithmic however long a stream runs.
        """
        live_commits = self._live_commits()
        if len(live_commits) <= self.compact_after:
            return
        sizes = list(map(self._size, live_commits))
        eligible_indexes = (
            i for i, size in enumerate(sizes) if 2 * sum(sizes[i + 1 :]) >= size
        )
        commits_to_merge = live_commits[next(eligible_indexes, -2) :]
        df = self._newest_rows(self._scan(commits_to_merge), commits_to_merge).hint(
            "rebalance"
        )
        if commits_to_merge == live_commits:
            self.replace(df)
        else:
            self._write(df, "", "merged", commits_to_merge[0].number)

    def read(self) -> DataFrame:
        """Read the current snapshot. Key filters are pushed down to the Parquet scans."""
        live_commits = self._live_commits()
        return self._newest_rows(self._scan(live_commits), live_commits)

    def read_matching(self, batch: DataFrame, key: ColumnNames) -> DataFrame:
        """Read the current rows that match a small batch on ``key``, a subset of the table's keys.

        The semi join runs before version resolution, so the rest of the table is not shuffled.
        """
        if not set(as_names(key)) <= set(self.keys):
            raise ValueError(f"{key} is not among the table's keys")
        live_commits = self._live_commits()
        return self._newest_rows(
            semi_join_batch(self._scan(live_commits), batch, key), live_commits
        )

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read only the rows written by the given commits."""
        return self._scan(commits).drop(COMMIT)

    def _newest_rows(self, df: DataFrame, commits: Sequence[Commit]) -> DataFrame:
        keys = self._layout(commits[-1])["keys"]
        if not keys or len(commits) == 1:
            return df.drop(COMMIT)
        updates = df.filter(F.col(COMMIT) > commits[0].number)
        latest_commits = updates.groupBy(*keys).agg(F.max(COMMIT).alias("_newest"))
        is_current = F.col(COMMIT) >= F.coalesce("_newest", F.lit(0))
        return (
            df.join(latest_commits, keys, "left")
            .filter(is_current)
            .select(*df.columns)
            .drop(COMMIT)
        )

    def _size(self, commit: Commit) -> int:
        return filesystem.size_in_bytes(self.spark, self._folder(commit.number))

    def _write(self, df: DataFrame, label: str, kind: str, since: int = 0) -> bool:
        if label in self.labels():
            return False
        if self.partition_by:
            # Rebalance so that each task does not write a small file to every partition.
            df = df.hint("rebalance", self.partition_by)
        with self.new_commit(label, kind, since) as folder:
            df.write.parquet(folder, partitionBy=self.partition_by)
            self._write_layout(folder, df.schema)
        return True

    def _write_layout(self, folder: str, schema: StructType) -> None:
        layout = {"schema": schema.jsonValue(), "keys": self.keys}
        filesystem.write_text(
            self.spark, f"{folder}/{_LAYOUT_FILE}", json.dumps(layout)
        )

    def _layout(self, commit: Commit) -> dict:
        """Load a commit's schema and keys, which are stored so readers need only the path."""
        path = f"{self._folder(commit.number)}/{_LAYOUT_FILE}"
        return json.loads(filesystem.read_text(self.spark, path))

    def _live_commits(self) -> list[Commit]:
        commits = self.commits()
        if not commits:
            raise FileNotFoundError(f"no finished write in {self.path}")
        live_commits = []
        for commit in commits:
            if commit.kind == "full":
                live_commits.clear()
            elif commit.kind == "merged":
                live_commits[1:] = [
                    c for c in live_commits[1:] if c.number < commit.since
                ]
            live_commits.append(commit)
        return live_commits

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        folders = [self._folder(commit.number) for commit in commits]
        schema_json = self._layout(commits[-1])["schema"]
        schema = StructType.fromJson(schema_json).add(COMMIT, IntegerType())
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*schema.names)


def write_splits(split: Split, folder: str, test_name: str = "test") -> DataFrame:
    """Replace the ``train`` and ``test_name`` tables; return their union with a ``side`` column."""
    split_dfs = []
    for name, df in zip(("train", test_name), split):
        table = StoredTable(df.sparkSession, f"{folder}/{name}")
        table.replace(df)
        split_dfs.append(table.read().withColumn("side", F.lit(name)))
    return append_rows(*split_dfs)
