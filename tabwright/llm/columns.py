"""Column helpers and Arrow UDF wrappers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from tabwright.functions.columns import (
    ColumnOrName,
    as_column,
    evaluate_once,
    quote_identifier,
)

_SLICE_BYTES = 2**18


def whole_text(text: ColumnOrName) -> Column:
    """Normalize text by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def row_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """Build a key shared only by identical rows, even when ids are null or duplicated.

    The key is never null and sorts by id, nulls last.
    """
    metadata = F.struct(
        *(F.col(quote_identifier(name)) for name in docs.drop(text_col).columns)
    )
    key = F.struct(
        F.isnull(id_col), F.col(id_col), F.xxhash64(text_col, F.to_json(metadata))
    )
    # Make the fields nullable to match a stored key's type, so joins avoid a cast and reshuffle.
    id_type = docs.select(id_col).dtypes[0][1]
    return key.cast(f"struct<unnamed: boolean, id: {id_type}, content: long>")


def add_struct_fields(docs: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of an expensive struct as a column, evaluating the struct once per row."""
    temp_col = unique_column_name(docs, "findings")
    df = docs.select("*", evaluate_once(struct_expr).alias(temp_col))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def sliced_arrow_udf(
    func: Callable[..., Sequence], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on small batch slices. The first column must be text.

    ``func`` builds data many times the size of its input text. Slicing bounds worker memory by the
    slice size or the longest text, regardless of the session's Arrow batch size.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(*(column[row_slice] for column in columns)), arrow_type)
            for row_slice in iter_batch_slices(columns[0])
        ]
        return pa.concat_arrays(chunks or [pa.array([], arrow_type)])

    return F.arrow_udf(process_batch, spark_type)


def rowwise_arrow_udf(
    func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Create a :func:`sliced_arrow_udf` that calls ``func`` on each row's Python values."""
    return sliced_arrow_udf(
        lambda *columns: list(map(func, *(c.to_pylist() for c in columns))), return_type
    )


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of consecutive rows whose texts start in the same 256 KiB range."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    _, starts = np.unique((sizes.cumsum() - sizes) // _SLICE_BYTES, return_index=True)
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(texts)])
