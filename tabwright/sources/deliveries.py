"""Shared helpers for delivered log files and workbooks, classified by their top-level folder."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Log files with and without the purchase label; workbooks with and without the diagnosis.
TRAINING_FOLDER = "train"
SCORING_FOLDER = "score"
LABELLED_FOLDER = "labelled"
NEW_FOLDER = "new"


def top_folder() -> Column:
    """Return the first path segment of ``file_name``."""
    return F.substring_index("file_name", "/", 1)


def is_under_folders(*folders: str) -> Column:
    """Check whether ``file_name`` is under any of the given folders."""
    return reduce(
        operator.or_, (F.col("file_name").startswith(f"{name}/") for name in folders)
    )


def inferred_type(
    integer_count_col: str, decimal_count_col: str, text_count_col: str
) -> Column:
    """Infer the narrowest type for a source column from its value counts by type."""
    return (
        F.when(F.col(text_count_col) > 0, "string")
        .when(F.col(decimal_count_col) > 0, "double")
        .when(F.col(integer_count_col) > 0, "bigint")
        .otherwise("string")
        .alias("inferred_type")
    )
