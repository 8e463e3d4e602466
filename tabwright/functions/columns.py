"""Small helpers for writing column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
ColumnNames = str | Sequence[str]


def as_column(value: ColumnOrName) -> Column:
    """Normalize a column or column name to a ``Column``."""
    return F.col(value) if isinstance(value, str) else value


def as_names(names: ColumnNames) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def evaluate_once(value: Column) -> Column:
    """Evaluate an expensive expression exactly once per row; use as a top-level ``select`` column.

    The optimizer inlines a column's expression into every downstream filter that references it.
    It cannot inline through a generator, so the expression is wrapped in a single-row ``explode``.
    """
    return F.explode(F.array(value))
