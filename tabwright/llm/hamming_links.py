"""Connect all 64-bit fingerprints within a Hamming radius, using sharded BK-trees.

With a single global tree, the nodes visited per probe would grow as a fixed power of the corpus
size. However, when the bits are split into ``radius + k`` blocks, two fingerprints within the
radius match on at least k of them. Each fingerprint is therefore assigned to one bucket per
combination of k blocks, and each bucket gets its own tree, with no false negatives.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.bk_trees import Forest
from tabwright.operators.joins import join_lookup
from tabwright.workspace import materialize

SHARD_SIZE = 4096

_MAX_MATCHING_BLOCKS = 4


def bucket_masks(radius: int, num_fingerprints: int, shard_size: int) -> list[int]:
    """Return the fewest bit masks that keep buckets of random fingerprints well below shard size."""
    for matching_blocks in range(1, _MAX_MATCHING_BLOCKS + 1):
        num_blocks = radius + matching_blocks
        if (
            num_fingerprints / 2 ** (64 * matching_blocks // num_blocks)
            <= shard_size / 16
        ):
            break
    blocks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, matching_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def build_hamming_edges(
    fingerprints: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``radius``.

    ``fingerprints`` must have distinct ``fingerprint`` values. Trees are built on the executors, one
    row per shard of about ``shard_size`` nodes. They are materialized so that Spark knows their
    size: it broadcasts them if they are under the broadcast threshold, and otherwise uses a shuffle
    join. Each task emits a spanning forest of its matches, so a dense cluster never expands into
    all of its pairs.
    """
    if not 0 <= radius < 32:
        raise ValueError("the radius must be from 0 to 31 bits")
    total = fingerprints.count()
    masks = bucket_masks(radius, total, shard_size)
    buckets = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    members = fingerprints.select(
        "fingerprint", F.explode(F.array(*buckets)).alias("bucket")
    )
    sharded = _assign_shards(
        members, math.ceil(total * len(masks) / shard_size) or 1, shard_size
    )

    forest_schema = ", ".join(f"`{name}` array<long>" for name in Forest._fields)
    forests = sharded.groupBy("shard", "part").applyInArrow(
        _build_shard_forest, f"shard long, part long, {forest_schema}"
    )
    trees = materialize(forests, "bk-trees")
    probes = trees.select(
        "shard",
        F.explode(F.sequence(F.lit(0), "part")).alias("part"),
        F.col("buckets").alias("probe_buckets"),
        F.col("values").alias("probe_values"),
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.drop_null().columns):
                *forest_arrays, probe_buckets, probe_values = (
                    cell.values.to_numpy() for cell in row
                )
                yield _spanning_edges(
                    Forest(*forest_arrays), probe_buckets, probe_values, radius
                )

    # A left join lets Spark broadcast only the trees, never the probes, whose size is unknown.
    joined = probes.join(trees, ["shard", "part"], "left")
    return joined.select(*Forest._fields, "probe_buckets", "probe_values").mapInArrow(
        search_batches, "a long, b long"
    )


def _assign_shards(members: DataFrame, num_shards: int, shard_size: int) -> DataFrame:
    """Hash small buckets into shared shards; give each skewed bucket its own, split into parts."""
    bucket_parts = members.groupBy("bucket").agg(
        F.ceil(F.count("*") / shard_size).alias("parts")
    )
    skewed_buckets = materialize(
        bucket_parts.filter(F.col("parts") > 1), "crowded-buckets"
    )
    shard = F.when(F.isnull("parts"), F.pmod("bucket", num_shards)).otherwise(
        F.col("bucket")
    )
    part = F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1)))
    return join_lookup(members, skewed_buckets, "bucket").select(
        shard.alias("shard"), part.alias("part"), "bucket", "fingerprint"
    )


def _build_shard_forest(members: pa.Table) -> pa.Table:
    forest = Forest.grow(
        members["bucket"].to_numpy(), members["fingerprint"].to_numpy()
    )
    key_cols = {name: members[name][:1] for name in ("shard", "part")}
    forest_cols = {
        name: pa.array([a], pa.list_(pa.int64()))
        for name, a in forest._asdict().items()
    }
    return pa.table(key_cols | forest_cols)


def _spanning_edges(
    forest: Forest, buckets: np.ndarray, values: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Search the forest and link each fingerprint to the minimum of its connected component."""
    vertices, vertex_ids = np.unique(
        np.concatenate([values, forest.values]), return_inverse=True
    )
    roots = np.arange(len(vertices))
    for probes, nodes in forest.search(buckets, values, radius):
        src = vertex_ids[probes]
        dst = vertex_ids[len(values) + nodes]
        while (unmerged := roots[src] != roots[dst]).any():
            src = roots[src[unmerged]]
            dst = roots[dst[unmerged]]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    non_root = vertices != vertices[roots]
    return pa.record_batch({"a": vertices[non_root], "b": vertices[roots][non_root]})
