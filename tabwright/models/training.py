"""Shared classifier utilities: column names, class totals and concurrent fitting."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREDICTION = "prediction"
MAX_CLASSES = 1000
MAX_CONCURRENT_FITS = 8
_MAX_ROWS_PER_TASK = 2_000_000

Task = TypeVar("Task")
Result = TypeVar("Result")
# Takes a tree count and seeds, and returns the labels and predictions for each seed's forest.
Examine = Callable[[int, Sequence[int]], list[DataFrame]]


class ClassTotal(NamedTuple):
    """The row count and total weight of one class in the training data."""

    code: int
    rows: int
    weight: float


def row_weight(weight: str | None) -> Column:
    """Return the ``weight`` column cast to double, or 1.0 if no column is given."""
    return F.col(weight).cast("double") if weight else F.lit(1.0)


def class_totals(
    df: DataFrame, label: str, weight: str | None = None
) -> list[ClassTotal]:
    """Return each class's row count and total weight, ordered by class code.

    Codes are validated against ``MAX_CLASSES`` because model size grows with the class count.
    """
    totals_df = df.groupBy(label).agg(F.count("*"), F.sum(row_weight(weight)))
    classes = totals_df.orderBy(label).take(MAX_CLASSES + 1)
    if any(code not in range(MAX_CLASSES) for code, _, _ in classes):
        raise ValueError(f"{label} must hold class codes from 0 to {MAX_CLASSES - 1}")
    return [
        ClassTotal(int(code), n_rows, total_weight)
        for code, n_rows, total_weight in classes
    ]


def task_count(n_rows: int, overhead_rows: int) -> int:
    """Return the partition count for an iterative fit, given the per-task overhead in rows.

    More partitions shorten each task but add overhead to every iteration, so the optimum grows with
    the square root of the row count, then linearly once tasks reach 2 million rows. The count is
    independent of cluster size because it affects MLlib's random sampling.
    """
    return math.ceil(
        max(2, math.sqrt(n_rows / overhead_rows), n_rows / _MAX_ROWS_PER_TASK)
    )


def importance_table(
    spark: SparkSession, names: Iterable[str], importances: list[float]
) -> DataFrame:
    """Return feature importances as a DataFrame with ``feature`` and ``importance`` columns."""
    return spark.createDataFrame(
        list(zip(names, importances)), "feature string, importance double"
    )


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Task], Result],
    tasks: Iterable[Task],
    max_workers: int = MAX_CONCURRENT_FITS,
) -> list[Result]:
    """Run independent fits in a thread pool to overlap the idle time between their Spark jobs."""
    pool = ThreadPoolExecutor(max_workers)
    try:
        # Each thread needs its own copy of the caller's job properties and scratch scope.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), task
            )
            for task in tasks
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
