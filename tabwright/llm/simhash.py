"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tabwright.functions.columns import ColumnOrName
from tabwright.llm.columns import (
    rowwise_arrow_udf,
    row_key,
    unique_column_name,
    whole_text,
)
from tabwright.llm.components import connected_components
from tabwright.llm.hamming_links import build_hamming_edges
from tabwright.operators.joins import join_lookup
from tabwright.workspace import materialize, scratch_scope

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3

# This seed makes shingle hashes match Spark's built-in ``xxhash64``.
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a signed 64-bit fingerprint by bitwise majority vote over XXH64 shingle hashes.

    Text is split on ASCII whitespace, A-Z is lowercased, and every shingle occurrence is counted.
    A text shorter than ``shingle_words`` is a single shingle. A null text or one with no words
    hashes to 0, and tied bits are 0.
    """
    return rowwise_arrow_udf(
        lambda value: _compute_fingerprint(value, shingle_words), "long"
    )(whole_text(text))


def _compute_fingerprint(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shingles = zip(
        *(islice(words, n, None) for n in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (its component's minimum id).

    Fingerprints are connected if they differ in at most ``max_distance`` bits, so all empty texts
    share a component. Duplicate rows are preserved. Rows with a null id are connected as usual,
    and a component of only such rows has a null id. Texts are read once and never shuffled, and
    fingerprints are deduplicated before the search.
    """
    hashed, representatives = _find_component_representatives(
        docs, shingle_words, max_distance, id_col, text_col
    )
    return join_lookup(hashed, representatives, "fingerprint").select(
        F.col("key.id").alias(id_col),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the minimum id in each component of :func:`simhash_components`.

    Null ids sort last, and ties are broken by a hash of the row's values.
    """
    key_col = unique_column_name(docs, "row_key")
    _, representatives = _find_component_representatives(
        docs, shingle_words, max_distance, id_col, text_col
    )
    retained_keys = representatives.filter(
        F.col("fingerprint") == F.col("root")
    ).select(F.col("first").alias(key_col))
    keyed = docs.withColumn(key_col, row_key(docs, id_col, text_col))
    return keyed.dropDuplicates([key_col]).join(retained_keys, key_col).drop(key_col)


def _find_component_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return row keys with fingerprints, and each fingerprint's component root and minimum key."""
    key = row_key(docs, id_col, text_col)
    fingerprint = simhash(text_col, shingle_words)
    hashed = materialize(
        docs.select(key.alias("key"), fingerprint.alias("fingerprint")), "simhash"
    )
    with scratch_scope() as persist:
        min_keys = hashed.groupBy("fingerprint").agg(F.min("key").alias("key"))
        distinct = materialize(min_keys, "fingerprints")
        roots = connected_components(
            build_hamming_edges(distinct.select("fingerprint"), max_distance)
        )
        components = distinct.join(
            roots.toDF("fingerprint", "root"), "fingerprint", "left"
        )
        components = components.withColumn("root", F.coalesce("root", "fingerprint"))
        representatives = components.groupBy("root").agg(F.min("key").alias("first"))
        return hashed, persist(
            join_lookup(components.drop("key"), representatives, "root"), "components"
        )
