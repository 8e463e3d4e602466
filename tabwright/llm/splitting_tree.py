"""Assign each source's quota of blocks to shards using a tree of hypergeometric splits.

Each node represents a range of shards and holds a run of draw indices per source. The left child
gets a multivariate hypergeometric sample of those runs and the right child gets the remainder.
Quotas and shard sizes stay exact, each shard is mixed as if all blocks were shuffled globally, and
the cost scales with the number of shards rather than blocks. Only column expressions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import evaluate_once
from tabwright.functions.randomness import random_bits, random_fraction

_LEVELS_PER_SHUFFLE = 6
_PERMUTATION_ROUNDS = 24


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, seed: int, *keys
) -> Column:
    """Sample the number of ``successes`` in ``draws`` from ``total`` items, without replacement.

    Uses weighted reservoir sampling: each outcome replaces the current choice according to its
    share of the cumulative probability. The skipped tails have a mass below double precision.
    """
    mean = draws.cast("double") * successes / F.greatest(total, F.lit(1))
    half_width = 10 * F.sqrt(mean) + 30
    lower = F.greatest(
        F.lit(0), draws - (total - successes), F.floor(mean - half_width)
    )
    upper = F.least(successes, draws, F.ceil(mean + half_width))

    def update_reservoir(state: Column, outcome: Column) -> Column:
        pmf_ratio = ((successes - outcome) / (outcome + 1) * (draws - outcome)) / (
            total - successes - draws + outcome + 1
        )
        should_replace = random_fraction("split", seed, *keys, outcome) < state["share"]
        return F.struct(
            (1 - 1 / (1 + state["share"] * pmf_ratio)).alias("share"),
            F.when(should_replace, outcome).otherwise(state["choice"]).alias("choice"),
        )

    initial_state = F.struct(
        F.lit(1.0).alias("share"), F.lit(0).cast("long").alias("choice")
    )
    return F.aggregate(F.sequence(lower, upper), initial_state, update_reservoir)[
        "choice"
    ]


def permute_index(index: Column, size: Column, seed: int, *keys) -> Column:
    """Map ``index`` through a keyed permutation of 0 to ``size - 1``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which needs no lookup table.
    """

    def maybe_swap(position: Column, round_no: Column) -> Column:
        partner = F.pmod(
            F.pmod(random_bits("pivot", seed, *keys, round_no), size) - position, size
        )
        should_swap = (
            random_bits("swap", seed, *keys, round_no, F.greatest(position, partner))
            < 0
        )
        return F.when(should_swap, partner).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_PERMUTATION_ROUNDS)), index, maybe_swap
    )


def assign_blocks_to_shards(
    quotas: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign every block to a shard, returning (``source_no``, ``block``, ``shard``).

    ``quotas`` has one row per source, with ``source_no`` and its ``quota`` of blocks. Every shard
    but the last gets exactly ``shard_blocks`` blocks. The root node holds one entry per source, so
    this scales to thousands of sources but not millions.
    """
    quotas = quotas.filter(F.col("quota") > 0)
    (n_blocks,) = quotas.agg(F.sum("quota")).first()
    n_shards = max(1, -(-(n_blocks or 0) // shard_blocks))
    zero = F.lit(0).cast("long")
    run = F.struct(
        "source_no", "quota", zero.alias("first"), F.col("quota").alias("count")
    )
    nodes = quotas.agg(
        zero.alias("low"),
        (zero + n_shards).alias("high"),
        F.sort_array(F.collect_list(run)).alias("runs"),
    )
    sample = evaluate_once(_sample_left_half(shard_blocks, seed))
    children = F.inline(_split_range())
    depth = (n_shards - 1).bit_length()
    max_partitions = int(quotas.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for level in range(1, depth + 1):
        nodes = nodes.withColumn("left", sample).select(children).filter("low < high")
        if level == depth or level % _LEVELS_PER_SHUFFLE == 0:
            # Nodes are small but compute-heavy, so Spark must not coalesce their partitions.
            nodes = nodes.repartition(min(max_partitions, 2**level), "low")
    draws = F.explode(F.sequence("first", F.col("first") + F.col("count") - 1))
    block = permute_index(F.col("draw"), F.col("quota"), seed, "source_no")
    return (
        nodes.select(F.col("low").alias("shard"), F.inline("runs"))
        .withColumn("draw", draws)
        .select("source_no", evaluate_once(block).alias("block"), "shard")
    )


def _midpoint() -> Column:
    return F.shiftright(F.col("low") + F.col("high") + 1, 1)


def _sample_left_half(shard_blocks: int, seed: int) -> Column:
    """Sample the left child's block count per run, drawing each source against all later ones."""
    total = F.aggregate(
        "runs", F.lit(0).cast("long"), lambda acc, run: acc + run["count"]
    )
    initial_state = F.struct(
        total.alias("total"),
        F.least(total, (_midpoint() - F.col("low")) * shard_blocks).alias("draws"),
        F.array().cast("array<long>").alias("counts"),
    )

    def sample_run(state: Column, run: Column) -> Column:
        keys = ("low", "high", run["source_no"])
        sample = sample_hypergeometric(
            state["total"], run["count"], state["draws"], seed, *keys
        )
        return F.transform(
            F.array(sample),
            lambda count: F.struct(
                (state["total"] - run["count"]).alias("total"),
                (state["draws"] - count).alias("draws"),
                F.concat(state["counts"], F.array(count)).alias("counts"),
            ),
        )[0]

    return F.aggregate("runs", initial_state, sample_run)["counts"]


def _split_range() -> Column:
    def left_run(run: Column, count: Column) -> Column:
        return run.withField("count", count)

    def right_run(run: Column, count: Column) -> Column:
        return run.withField("first", run["first"] + count).withField(
            "count", run["count"] - count
        )

    def build_child(low: Column, high: Column, split_fn) -> Column:
        runs = F.filter(
            F.zip_with("runs", "left", split_fn), lambda run: run["count"] > 0
        )
        return F.struct(low.alias("low"), high.alias("high"), runs.alias("runs"))

    return F.array(
        build_child(F.col("low"), _midpoint(), left_run),
        build_child(_midpoint(), F.col("high"), right_run),
    )
