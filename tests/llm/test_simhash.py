"""Test SimHash, BK-trees and connected components against brute-force pairwise searches."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tabwright.llm import bk_trees, queries
from tabwright.llm.bk_trees import Forest
from tabwright.llm.components import connected_components
from tabwright.llm.hamming_links import bucket_masks, build_hamming_edges
from tabwright.llm.simhash import drop_near_duplicates, simhash, simhash_components
from tests.llm.support import (
    brute_force_components,
    make_documents_df,
    lower_ascii,
    generate_text,
    spaced_words,
    stored,
)
from tests.support import values


def fingerprint_by_counting(text):
    words = spaced_words(lower_ascii(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles
    ]
    votes = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if votes[bit] > len(hashes) / 2)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def make_clustered_fingerprints():
    """Generate fingerprints from random walks of 1-4 bit flips per step, plus one dense cluster."""
    rng, fingerprints = random.Random(3), set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(value)
    fingerprints |= {value ^ rng.getrandbits(11) for _ in range(500)}
    return np.array(sorted(fingerprints), np.uint64).view(np.int64)


def test_simhash_matches_bitwise_majority_of_shingle_hashes(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "a\x0bB",
        "a b c d",
        "É a\xa0b\x1cc d e",
        generate_text(0, 70_000),
    ]
    actual = values(make_documents_df(spark, texts).select("doc_id", simhash("text")))
    assert [value % 2**64 for _, value in actual] == list(
        map(fingerprint_by_counting, texts)
    )


@pytest.mark.parametrize("radius", [0, 3, 40])
def test_forest_search_returns_same_bucket_pairs_within_radius(radius, monkeypatch):
    monkeypatch.setattr(bk_trees, "_VISITS_AT_ONCE", 500)
    probes = make_clustered_fingerprints()[::2]
    buckets = np.arange(len(probes)) % 3
    forest = Forest.grow(buckets[buckets > 0], probes[buckets > 0])
    actual = [
        pair for batch in forest.search(buckets, probes, radius) for pair in zip(*batch)
    ]
    assert sorted(actual) == [
        (probe, node)
        for probe, probe_hash in enumerate(probes.tolist())
        for node, node_hash in enumerate(forest.values.tolist())
        if buckets[probe] == forest.buckets[node]
        and hamming_distance(probe_hash, node_hash) <= radius
    ]


@pytest.mark.parametrize("fingerprints, count", [(0, 4), (10**9, 10), (10**11, 20)])
def test_any_three_bits_are_excluded_by_at_least_one_mask(fingerprints, count):
    masks = bucket_masks(3, fingerprints, shard_size=4096)
    assert len(masks) == count
    for bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(not mask & sum(bits) for mask in masks)


@pytest.mark.parametrize("shard_size, broadcast_bytes", [(4096, "10m"), (16, "-1")])
def test_broadcast_and_sharded_trees_produce_same_components(
    spark, configure, shard_size, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    nodes = make_clustered_fingerprints().tolist()
    fingerprints_df = spark.createDataFrame(
        [(node,) for node in nodes], "fingerprint long"
    )
    expected_roots = brute_force_components(
        nodes, lambda a, b: hamming_distance(a, b) <= 3
    )
    roots = values(
        connected_components(build_hamming_edges(fingerprints_df, 3, shard_size))
    )
    assert roots == sorted(
        (node, root) for node, root in expected_roots.items() if node != root
    )


def test_long_chain_forms_single_component(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges_df = spark.createDataFrame(
        [*pairwise(chain), (900, 900), (801, 800)], "a long, b long"
    )
    assert values(connected_components(edges_df)) == [
        *((node, 0) for node in range(1, 300)),
        (801, 800),
    ]


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2)
    rows = [
        (5, text),
        (5, text),
        (9, f"{text} more"),
        (None, text.title()),
        (4, None),
        (2, ""),
    ]
    docs_df = make_documents_df(
        spark, [*rows, (None, other_text), (None, other_text), (5, generate_text(3))]
    )
    assert values(simhash_components(docs_df), "doc_id", "component_id") == [
        *[(None, None), (None, None), (None, 5), (2, 2), (4, 2)],
        *[(5, 5), (5, 5), (5, 5), (9, 5)],
    ]
    deduplicated = values(drop_near_duplicates(docs_df), "doc_id", "text")
    assert deduplicated == [
        (None, other_text),
        (2, ""),
        *sorted([(5, text), (5, generate_text(3))]),
    ]


def test_report_matches_brute_force_components(spark, data_dir):
    docs = stored(data_dir, "documents")
    simhashes = dict(zip(docs.doc_id, map(fingerprint_by_counting, docs.text)))
    roots = brute_force_components(
        simhashes, lambda a, b: hamming_distance(simhashes[a], simhashes[b]) <= 3
    )
    expected = [
        (doc_id, f"{simhashes[doc_id]:016x}", roots[doc_id])
        for doc_id in sorted(simhashes)
    ]
    assert values(queries.near_duplicate_components(spark, data_dir)) == expected
