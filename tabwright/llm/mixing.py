"""Mix sources by target weight into shuffled shards, using only DataFrame functions.

Each source forms a stream: its documents in a seeded order, repeated if necessary, up to exactly
its target word count. The stream is split into blocks, and a document belongs to the block in
which it starts. A splitting tree assigns blocks to shards, and each shard is shuffled separately.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.randomness import random_bits
from tabwright.llm.columns import row_key, unique_column_name
from tabwright.llm.splitting_tree import assign_blocks_to_shards
from tabwright.operators.joins import join_lookup
from tabwright.workspace import materialize, scratch_scope

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class MixRecipe:
    """Configuration for a data mix. Sizes are measured in words.

    - ``weights``: a mapping of source to weight, where unlisted sources get 0; or a sequence that
      is cycled over the sources in code point order, nulls last.
    - ``scale``: the ratio of the mix size to the corpus size.
    - ``max_epochs``: caps a source's target at this multiple of its size. The excess is
      redistributed by weight. If every source is capped, the mix is smaller than requested.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: int = 1
    block_words: int = 1024
    shard_blocks: int = 512
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.scale < 0:
            raise ValueError("a mix needs weights and a scale, none of them negative")
        if min(self.max_epochs, self.block_words, self.shard_blocks) < 1:
            raise ValueError(
                "max_epochs, block_words and shard_blocks must be at least 1"
            )


@dataclass(frozen=True)
class Mix:
    """A planned data mix. Planning shuffles no text and depends only on the rows and the recipe.

    A null source is treated as a separate source. Null or empty texts have size 0 and are never
    sampled. Every row counts as a document, including duplicates and rows with a null id. Only the
    last document of each stream is truncated, to meet the target.
    """

    docs: DataFrame
    recipe: MixRecipe
    id_col: str
    text_col: str
    sources: DataFrame
    placed: DataFrame

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        recipe: MixRecipe,
        id_col: str = "doc_id",
        text_col: str = "text",
        source_col: str = "source",
    ) -> "Mix":
        """Compute document word counts, per-source targets and stream offsets."""
        size = F.coalesce(
            F.regexp_count(text_col, F.lit(f"[^{_WHITESPACE_CHARS}]+")), F.lit(0)
        )
        projected = docs.select(
            row_key(docs, id_col, text_col).alias("key"),
            # Wrap the source in a struct so that null joins and sorts like any other value.
            F.struct(
                F.isnull(source_col).alias("unnamed"), F.col(source_col).alias("name")
            ).alias("source"),
            size.cast("long").alias("size"),
        )
        with scratch_scope() as persist:
            doc_sizes = materialize(projected, "sizes")
            sources = persist(_source_targets(doc_sizes, recipe), "targets")
            doc_offsets = persist(
                _add_stream_offsets(doc_sizes, sources, recipe.seed), "streams"
            )
        return cls(docs, recipe, id_col, text_col, sources, doc_offsets)

    def schedule(self) -> DataFrame:
        """Return a row per sampled document and ``epoch``, with ``shard`` and ``taken`` words."""
        remaining_words = F.col("words") - F.col("offset")
        start = F.col("epoch") * F.col("source_size") + F.col("offset")
        last_epoch = _integer_divide(remaining_words - 1, F.col("source_size"))
        samples = (
            self.placed.filter((F.col("size") > 0) & (remaining_words > 0))
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
            .withColumn("taken", F.least("size", F.col("words") - start))
            .withColumn("block", _integer_divide(start, F.lit(self.recipe.block_words)))
        )
        blocks = assign_blocks_to_shards(
            self.sources, self.recipe.shard_blocks, self.recipe.seed
        )
        # Force a sort-merge join: the planner sizes the tree by its root and would broadcast it.
        return samples.join(blocks.hint("merge"), ["source_no", "block"]).select(
            "key", "source_no", "offset", "size", "epoch", "block", "shard", "taken"
        )

    def usage(self) -> DataFrame:
        """Return each document's size, its source's size and target, and its sampled word count."""
        join_keys = ["source_no", "offset", "size"]
        sampled_words = (
            self.schedule().groupBy(*join_keys).agg(F.sum("taken").alias("taken"))
        )
        return self.placed.join(sampled_words.hint("merge"), join_keys, "left").select(
            F.col("key.id").alias(self.id_col),
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            F.col("source.name").alias("source"),
        )

    def shards(self) -> DataFrame:
        """Return the sampled rows with ``shard``, ``position``, ``epoch`` and ``taken`` added."""
        key_col = unique_column_name(self.docs, "key")
        sample_col = unique_column_name(self.docs, "use")
        samples = self.schedule().select(
            F.col("key").alias(key_col), F.struct("*").alias(sample_col)
        )
        keyed = self.docs.withColumn(
            key_col, row_key(self.docs, self.id_col, self.text_col)
        )
        sample = F.col(sample_col)
        text = F.col(self.text_col)
        sample_keys = [sample["source_no"], sample["offset"], sample["epoch"]]
        shard_window = Window.partitionBy(sample["shard"]).orderBy(
            random_bits("shard order", self.recipe.seed, *sample_keys), *sample_keys
        )
        truncated = F.when(
            sample["taken"] < sample["size"], _first_words(text, sample["taken"])
        ).otherwise(text)
        output_cols = {
            self.text_col: truncated,
            "shard": sample["shard"],
            "position": F.row_number().over(shard_window) - 1,
            "epoch": sample["epoch"],
            "taken": sample["taken"],
        }
        return (
            keyed.dropDuplicates([key_col])
            .join(samples, key_col)
            .withColumns(output_cols)
            .drop(key_col, sample_col)
        )


def _source_targets(doc_sizes: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Compute each source's target. The unpartitioned windows see only one row per source.

    Sources reach their cap in order of cap-to-weight ratio. Treating each prefix of that order as
    capped gives a candidate words-per-weight level for the rest; the correct level is the maximum.
    """
    cap = F.col("source_size") * recipe.max_epochs
    weight = F.col("weight")
    cap_window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source_no")
    capped_words = (
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    uncapped_weight = F.sum(weight).over(
        Window.orderBy(
            F.try_divide(cap, weight).desc_nulls_first(), F.desc("source_no")
        )
    )
    global_window = Window.partitionBy()
    budget = F.sum("source_size").over(global_window) * float(recipe.scale)
    words_per_weight = F.coalesce(F.max("level").over(global_window), F.lit(0.0))
    block_words = F.lit(recipe.block_words)
    return (
        doc_sizes.groupBy("source")
        .agg(F.count("*").alias("rows"), F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(Window.orderBy("source")) - 1)
        .withColumn("weight", _source_weight(recipe.weights))
        .withColumn("level", F.try_divide(budget - capped_words, uncapped_weight))
        .withColumn("target", F.least(cap.cast("double"), weight * words_per_weight))
        .withColumn("words", F.round("target").cast("long"))
        .withColumn(
            "quota", _integer_divide(F.col("words") + block_words - 1, block_words)
        )
        .drop("level")
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return F.get(
            F.lit([float(w) for w in weights]), F.col("source_no") % len(weights)
        )
    cases = (
        F.when(F.col("source.name").eqNullSafe(s), float(w)) for s, w in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def _add_stream_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add ``offset``, the number of words preceding a document in its source's stream.

    The prefix sum over a source's n rows uses about sqrt(n) buckets, so no task gets all of them.
    """
    sort_key = random_bits("stream order", seed, "key")
    bucketed = join_lookup(doc_sizes, sources, "source").withColumn(
        "part", F.pmod(sort_key, F.ceil(F.sqrt("rows")))
    )
    cumsum = F.sum(F.sum("size")).over(Window.partitionBy("source_no").orderBy("part"))
    starts = bucketed.groupBy("source_no", "part").agg(
        (cumsum - F.sum("size")).alias("start")
    )
    window = Window.partitionBy("source_no", "part").orderBy(sort_key, "key")
    local_offset = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("size")
    return bucketed.join(starts, ["source_no", "part"]).select(
        *doc_sizes.columns,
        *("source_no", "source_size", "target", "words"),
        (F.col("start") + local_offset).alias("offset"),
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _first_words(text: Column, count: Column) -> Column:
    """Truncate ``text`` at the start of word ``count + 1``, which must exist."""
    stripped = F.regexp_replace(text, f"^[{_WHITESPACE_CHARS}]+", "")
    suffix = F.element_at(
        F.split(stripped, f"[{_WHITESPACE_CHARS}]+", (count + 1).cast("int")), -1
    )
    return F.left(text, F.length(text) - F.length(suffix))
