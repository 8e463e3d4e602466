"""Document fingerprints based on content-defined chunking, and containment scores between them.

A rolling gear hash over the last 32 bytes determines chunk boundaries, so an insertion changes only
nearby chunks. Chunk sizes are normalised as in Xia et al., "FastCDC", 2016: the boundary
probability is a quarter of the base rate before the target size, and four times that rate after it.

A fingerprint is the sorted set of a text's chunk hashes, 16 hex digits each: 12 for the digest and
4 for the chunk length.
"""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from tabwright.functions.columns import ColumnOrName, quote_identifier
from tabwright.llm.columns import add_struct_fields, rowwise_arrow_udf, whole_text

CHUNK_BYTES = 64

_GEAR_TABLE = np.array(
    [xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)
_LENGTH_BITS = 16
_LENGTH_MASK = 2**_LENGTH_BITS - 1


def find_chunk_boundaries(data: bytes, chunk_bytes: int = CHUNK_BYTES) -> list[int]:
    """Return chunk end offsets. Every chunk but the last is 0.25 to 4 times ``chunk_bytes``."""
    hashes = _GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    # Doubling the window five times is equivalent to the rolling ``hash = (hash << 1) + gear``.
    for width in (1, 2, 4, 8, 16):
        hashes[width:] += hashes[:-width] << width
    size = len(data)
    base_threshold = 2**32 // chunk_bytes
    strict_cuts = [*(np.flatnonzero(hashes < base_threshold // 4) + 1).tolist(), size]
    loose_cuts = [*(np.flatnonzero(hashes < base_threshold * 4) + 1).tolist(), size]
    boundaries, start = [], 0
    while start < size:
        end = strict_cuts[
            bisect_left(strict_cuts, start + chunk_bytes // 4, 0, len(strict_cuts) - 1)
        ]
        if end > start + chunk_bytes:
            end = min(
                loose_cuts[bisect_left(loose_cuts, start + chunk_bytes)],
                start + chunk_bytes * 4,
            )
        boundaries.append(start := end)
    return boundaries


def fingerprint_documents(
    docs: DataFrame,
    compare_with: Sequence[str] = (),
    chunk_bytes: int = CHUNK_BYTES,
    text_col: str = "text",
) -> DataFrame:
    """Add a deterministic ``fingerprint`` column, which is ``""`` for null or empty text.

    For each text column ``c`` in ``compare_with``, also add ``c_fingerprint`` and ``in_c``, the
    :func:`containment` of the row's text in ``c``. No shuffle is required.
    """
    if not 8 <= chunk_bytes <= _LENGTH_MASK // 4:
        raise ValueError(f"chunk_bytes must be from 8 to {_LENGTH_MASK // 4}")

    def fingerprint_row(*texts: str) -> tuple:
        chunks, *others = (_hash_chunks(text.encode(), chunk_bytes) for text in texts)
        comparisons = (
            (_to_hex(other), _containment_ratio(chunks, other)) for other in others
        )
        return _to_hex(chunks), *(value for pair in comparisons for value in pair)

    fields = ["fingerprint string"]
    for name in compare_with:
        fields += [
            f"{quote_identifier(name + '_fingerprint')} string",
            f"{quote_identifier('in_' + name)} double",
        ]
    texts = map(whole_text, [text_col, *compare_with])
    return add_struct_fields(
        docs, rowwise_arrow_udf(fingerprint_row, ", ".join(fields))(*texts)
    )


def containment(fingerprint: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the length-weighted fraction of the chunks in ``fingerprint`` also found in ``other``.

    An empty or null ``fingerprint`` scores 1 if ``other`` is also empty or null, and 0 otherwise.
    """
    containment_udf = rowwise_arrow_udf(
        lambda a, b: _containment_ratio(_from_hex(a), _from_hex(b)), "double"
    )
    return containment_udf(whole_text(fingerprint), whole_text(other))


def _hash_chunks(data: bytes, chunk_bytes: int) -> set[int]:
    return {
        xxh3_64_intdigest(data[start:end]) & ~_LENGTH_MASK | (end - start)
        for start, end in pairwise([0, *find_chunk_boundaries(data, chunk_bytes)])
    }


def _containment_ratio(chunks: set[int], other: set[int]) -> float:
    if not chunks:
        return float(not other)
    return sum(c & _LENGTH_MASK for c in chunks & other) / sum(
        c & _LENGTH_MASK for c in chunks
    )


def _to_hex(chunks: set[int]) -> str:
    return np.array(sorted(chunks), ">u8").tobytes().hex()


def _from_hex(fingerprint: str) -> set[int]:
    return set(np.frombuffer(bytes.fromhex(fingerprint), ">u8").tolist())
