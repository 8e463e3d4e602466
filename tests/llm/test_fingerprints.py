"""Test content-defined chunking against a byte-by-byte reference, and containment after edits."""

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tabwright.llm import fingerprints
from tabwright.llm.fingerprints import (
    find_chunk_boundaries,
    containment,
    fingerprint_documents,
)
from tests.llm.support import collect_by_id, make_documents_df, generate_text


def reference_rolling_hash_ends(data, target_size):
    boundaries, start, gear_hash = [], 0, 0
    for end, byte in enumerate(data, 1):
        gear_hash = ((gear_hash << 1) + int(fingerprints._GEAR_TABLE[byte])) % 2**32
        size = end - start
        base_threshold = 2**32 // target_size
        threshold = base_threshold // 4 if size < target_size else base_threshold * 4
        if (
            size >= target_size // 4
            and gear_hash < threshold
            or size == 4 * target_size
            or end == len(data)
        ):
            boundaries.append(start := end)
    return boundaries


@settings(deadline=None, database=None)
@given(st.binary(max_size=2000), st.sampled_from([8, 20, 64]))
@example(b"a" * 3000, 64)
@example(generate_text(0, 5000).encode(), 64)
def test_chunk_boundaries_match_rolling_hash_reference(data, target_size):
    assert find_chunk_boundaries(data, target_size) == reference_rolling_hash_ends(
        data, target_size
    )


def test_containment_is_robust_to_shifts_and_proportional_to_overlap(spark):
    text = generate_text(1, 3000)
    unrelated_text = generate_text(2, 3000)
    cases = [
        (text, text, 1),
        (text, f"x{unrelated_text[:999]}{text}", 1),
        (text, text[7000:] + text[:7000], 1),
        (text[:5000], text, 1),
        (text, text[: len(text) // 3], 1 / 3),
        (text, unrelated_text, 0),
        (None, "", 1),
        ("", text, 0),
        (text, None, 0),
    ]
    rows = [
        (doc_id, original, copy) for doc_id, (original, copy, _) in enumerate(cases)
    ]
    pairs_df = spark.createDataFrame(rows, "doc_id int, text string, copy string")
    fingerprints_df = fingerprint_documents(pairs_df, ["copy"])
    actual = collect_by_id(
        fingerprints_df.withColumn(
            "stored", containment("fingerprint", "copy_fingerprint")
        )
    )
    for doc_id, (*_, expected) in enumerate(cases):
        assert (
            actual[doc_id].stored
            == actual[doc_id].in_copy
            == pytest.approx(expected, abs=0.04)
        )
    assert actual[0].fingerprint == actual[0].copy_fingerprint == actual[8].fingerprint
    assert actual[6].fingerprint == ""


def test_rejects_chunk_size_that_overflows_length_field(spark):
    with pytest.raises(ValueError, match="chunk_bytes"):
        fingerprint_documents(make_documents_df(spark, []), chunk_bytes=2**15)
