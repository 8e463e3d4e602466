"""Line-level deduplication: keep each line only in the first document that contains it.

Text is split on ``\\n``. A line's dedup key is the line with ASCII whitespace trimmed and A-Z
lower-cased, and keys are compared by a 128-bit hash. Lines with a short key are always kept, as are
duplicates within the first document. IDs are integers. Rows with the same ID form one document, and
rows with a null ID form one document that sorts last. Null or empty text is left unchanged.
"""

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tabwright.llm.columns import (
    rowwise_arrow_udf,
    row_key,
    unique_column_name,
    whole_text,
)
from tabwright.llm.line_index import LineIndex
from tabwright.workspace import materialize, create_scratch_folder, scratch_scope

MIN_KEY_CHARS = 10


def dedup_lines(
    docs: DataFrame,
    min_chars: int = MIN_KEY_CHARS,
    batches: int = 4,
    count_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove lines that also appear in a document with a smaller ID, preserving all rows.

    The input is loaded into a temporary :class:`LineIndex` in ``batches`` ID ranges, which bounds
    the shuffle size without affecting the result. If ``count_col`` is set, a column of that name is
    added with the number of lines removed.
    """
    spark = docs.sparkSession
    with scratch_scope() as persist_result:
        lines = materialize(_hash_lines(docs, min_chars, id_col, text_col), "lines")
        index = LineIndex(spark, create_scratch_folder(spark, "line-index"), fanout=2)
        ranges = enumerate(_id_ranges(lines, batches))
        runs = [
            index.admit(n, lines.filter(in_range).select("digest", "key.id"))
            for n, in_range in ranges
        ]
        duplicates = persist_result(
            _find_duplicate_lines(lines, reduce(DataFrame.union, runs)),
            "repeated-lines",
        )
    return _remove_lines(docs, duplicates, count_col, id_col, text_col)


def dedup_batch(
    batch: DataFrame,
    batch_id: int,
    index: LineIndex,
    min_chars: int = MIN_KEY_CHARS,
    count_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate one incremental batch like :func:`dedup_lines`; earlier batches take precedence.

    Reprocessing a batch is idempotent, so this is safe to call from ``foreachBatch``.
    """
    with scratch_scope() as persist_result:
        lines = materialize(_hash_lines(batch, min_chars, id_col, text_col), "lines")
        run = index.admit(batch_id, lines.select("digest", "key.id"))
        duplicates = persist_result(_find_duplicate_lines(lines, run), "repeated-lines")
    return _remove_lines(batch, duplicates, count_col, id_col, text_col)


def _hash_lines(
    docs: DataFrame, min_chars: int, id_col: str, text_col: str
) -> DataFrame:
    def compute_digests(text: str) -> list[tuple[int, bytes]]:
        keys = enumerate(map(bytes.strip, text.encode().lower().split(b"\n")))
        return [
            (n, xxh3_128_digest(key))
            for n, key in keys
            if len(key.decode()) >= min_chars
        ]

    line_digests = rowwise_arrow_udf(
        compute_digests, "array<struct<line_no: int, digest: binary>>"
    )(whole_text(text_col))
    keyed = docs.select(
        row_key(docs, id_col, text_col).alias("key"), line_digests.alias("lines")
    )
    # With a non-outer generator, the optimizer would infer a filter that hashes every text again.
    return keyed.select("key", F.inline_outer("lines")).filter(
        F.col("digest").isNotNull()
    )


def _id_ranges(lines: DataFrame, batches: int) -> list[Column]:
    """Return predicates for ascending ID ranges with similar line counts; nulls go in the last."""
    doc_id = F.col("key.id")
    quantiles = [n / batches for n in range(1, batches)]
    bounds = (
        lines.agg(F.percentile_approx(doc_id, quantiles, 100 * batches)).first()[0]
        if quantiles
        else None
    )
    if not bounds:
        return [F.lit(True)]
    bounds = sorted(set(bounds))
    inner_ranges = [(doc_id > low) & (doc_id <= high) for low, high in pairwise(bounds)]
    return [doc_id <= bounds[0], *inner_ranges, (doc_id > bounds[-1]) | doc_id.isNull()]


def _find_duplicate_lines(lines: DataFrame, owners: DataFrame) -> DataFrame:
    """Return each row's duplicate line numbers. Including the ID in the join key avoids skew."""
    join_condition = (F.col("digest") == F.col("owned")) & F.col("key.id").eqNullSafe(
        F.col("owner")
    )
    duplicates = lines.join(
        owners.withColumnRenamed("digest", "owned"), join_condition, "left_anti"
    )
    return duplicates.groupBy("key").agg(F.collect_set("line_no").alias("dropped"))


def _remove_lines(
    docs: DataFrame,
    duplicates: DataFrame,
    count_col: str | None,
    id_col: str,
    text_col: str,
) -> DataFrame:
    key_col = unique_column_name(docs, "row_key")
    dropped_col = unique_column_name(docs, "line_numbers")

    def rebuild_text(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_col
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    deduped_text = F.transform(
        F.array(F.split(whole_text(text_col), "\n")), rebuild_text
    )[0]
    updates = {
        text_col: F.when(F.isnull(dropped_col), F.col(text_col)).otherwise(deduped_text)
    }
    if count_col:
        updates[count_col] = F.coalesce(F.array_size(dropped_col), F.lit(0)).cast(
            "long"
        )
    keyed = docs.withColumn(key_col, row_key(docs, id_col, text_col))
    joined = keyed.join(duplicates.toDF(key_col, dropped_col), key_col, "left")
    return joined.withColumns(updates).drop(key_col, dropped_col)
