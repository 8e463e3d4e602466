"""Class counts and label encoding.

Labels may be free text, so their cardinality can grow with the data and every operation stays
distributed. Null labels are excluded. Ties are broken by class name in code point order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.operators.aggregates import group_counts
from tabwright.operators.joins import join_lookup
from tabwright.operators.ranking import add_global_rank

CLASS_SIZE = "n_records"
LABEL_CODE = "label_code"
RARE_CLASS_SIZE = 5


def frequent_classes(
    df: DataFrame, label: str, more_than: int = RARE_CLASS_SIZE
) -> DataFrame:
    """Return the classes with strictly more than ``more_than`` rows, with their row counts."""
    return group_counts(df, label, CLASS_SIZE).filter(F.col(CLASS_SIZE) > more_than)


def class_deficits(df: DataFrame, label: str) -> DataFrame:
    """Return each class's row count and its ``deficit`` relative to the majority class."""
    class_counts = group_counts(df, label, CLASS_SIZE)
    return class_counts.withColumn("deficit", _deficit(class_counts))


def build_label_index(
    df: DataFrame, label: str, more_than: int = RARE_CLASS_SIZE
) -> DataFrame:
    """Map the frequent classes to zero-based codes in descending order of frequency."""
    return _rank_by_frequency(frequent_classes(df, label, more_than), label).select(
        label, _code_from_rank().alias(LABEL_CODE)
    )


def class_distribution(
    df: DataFrame, label: str, more_than: int = RARE_CLASS_SIZE
) -> DataFrame:
    """Rank all classes by frequency, adding a label code and deficit for the frequent ones."""
    ranked = _rank_by_frequency(group_counts(df, label, CLASS_SIZE), label)
    is_frequent = F.col(CLASS_SIZE) > more_than
    return ranked.withColumns(
        {
            "is_frequent": is_frequent,
            LABEL_CODE: F.when(is_frequent, _code_from_rank()),
            "deficit": F.when(is_frequent, _deficit(ranked)),
        }
    )


def encode_labels(df: DataFrame, label: str, label_index: DataFrame) -> DataFrame:
    """Add ``label_code``, dropping rows whose class is not in ``label_index``."""
    return join_lookup(df, label_index, label, "inner")


def decode_labels(
    df: DataFrame, code_col: str, label_index: DataFrame, output_col: str
) -> DataFrame:
    """Add the class name for each code as ``output_col``; unknown codes map to null."""
    (label,) = set(label_index.columns) - {LABEL_CODE}
    class_names = label_index.select(
        F.col(LABEL_CODE).alias(code_col), F.col(label).alias(output_col)
    )
    return join_lookup(df, class_names, code_col)


def _rank_by_frequency(class_counts: DataFrame, label: str) -> DataFrame:
    return add_global_rank(class_counts, [F.desc(CLASS_SIZE), label], "frequency_rank")


def _code_from_rank() -> Column:
    return (F.col("frequency_rank") - 1).cast("int")


def _deficit(class_counts: DataFrame) -> Column:
    return class_counts.agg(F.max(CLASS_SIZE)).scalar() - F.col(CLASS_SIZE)
