"""Sampling with replacement and class balancing.

``id_cols`` must uniquely identify a row. Draws depend only on the seed and the ids, never on row
order or partitioning. Each draw is a random position in its class, joined to the rows indexed by
:func:`~.ranking.add_position_in_group`, so no single task holds a whole class or all its draws.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import ColumnOrName, ColumnNames, as_column, as_names
from tabwright.functions.randomness import random_bits, random_fraction
from tabwright.operators.aggregates import group_counts
from tabwright.operators.joins import join_aggregate, broadcast_if_small, join_lookup
from tabwright.operators.labels import CLASS_SIZE, class_deficits
from tabwright.operators.projection import repartition_evenly
from tabwright.operators.ranking import add_position_in_group

APPEARANCES = "appearances"
DEFAULT_SEED = 42
_COPIES_PER_CHUNK = 2**16


def repeat_rows(df: DataFrame, times: ColumnOrName, index_col: str) -> DataFrame:
    """Repeat each row ``times`` times, numbering the copies from 1 in ``index_col``.

    Copies are generated in chunks distributed across tasks, so one row can expand to billions.
    """
    times = as_column(times).cast("bigint")
    chunk_starts = F.sequence(F.lit(1), times, F.lit(_COPIES_PER_CHUNK))
    chunk_end = F.least(F.col("_first") + (_COPIES_PER_CHUNK - 1), times)
    chunks = repartition_evenly(
        df.select("*", F.explode(F.when(times > 0, chunk_starts)).alias("_first"))
    )
    return chunks.select(
        *df.columns, F.explode(F.sequence("_first", chunk_end)).alias(index_col)
    )


def _draw_positions(
    group_sizes: DataFrame, group_col: str, n_draws: ColumnOrName, seed: int
) -> DataFrame:
    """Expand each group into one row per draw, with a random position within the group."""
    position = F.pmod(random_bits("draw", seed, group_col, "draw"), F.col(CLASS_SIZE))
    return repeat_rows(group_sizes, n_draws, "draw").select(
        group_col, "draw", position.alias("_position")
    )


def _with_draw_counts(
    indexed: DataFrame, counts: DataFrame, join_keys: ColumnNames
) -> DataFrame:
    """Join the draw counts with a sort-merge join, since most rows have a count.

    Without the hint, the planner would size them from the small pre-explode input and broadcast.
    """
    return join_aggregate(indexed, counts.hint("merge"), join_keys)


def sample_per_class(
    df: DataFrame,
    label: str,
    sizes: DataFrame | int | None,
    id_cols: ColumnNames,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample an exact number of rows from each class, uniformly and with replacement.

    ``sizes`` is a DataFrame of ``label`` and ``n_draws``, one size for all classes, or ``None`` to
    preserve class sizes. Each class's rows are numbered from 1 in column ``draw``.
    """
    classes = group_counts(df, label, CLASS_SIZE)
    if isinstance(sizes, DataFrame):
        classes = classes.join(sizes.select(label, "n_draws"), label)
    else:
        n_draws = F.col(CLASS_SIZE) if sizes is None else F.lit(sizes)
        classes = classes.withColumn("n_draws", n_draws)
    draws = _draw_positions(classes, label, "n_draws", seed)
    indexed = add_position_in_group(df, label, id_cols, "_position")
    return join_lookup(draws, indexed, [label, "_position"]).select(*df.columns, "draw")


def add_oversampling_weights(
    df: DataFrame, label: str, id_cols: ColumnNames, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``appearances``, the row's count after oversampling to the majority class size.

    Equivalent to :func:`oversample` expressed as sample weights, which is enough for training.
    """
    draws = _draw_positions(class_deficits(df, label), label, "deficit", seed)
    draw_counts = group_counts(draws, [label, "_position"], "_copies")
    indexed = add_position_in_group(df, label, id_cols, "_position")
    weight = 1 + F.coalesce("_copies", F.lit(0))
    return _with_draw_counts(indexed, draw_counts, [label, "_position"]).select(
        *df.columns, weight.alias(APPEARANCES)
    )


def oversample(
    df: DataFrame, label: str, id_cols: ColumnNames, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly oversample each class to the majority class size, keeping every labelled row.

    Column ``appearance`` is 1 for the original row and numbers its copies from 2.
    """
    weighted = add_oversampling_weights(df, label, id_cols, seed)
    return repeat_rows(weighted, APPEARANCES, "appearance").drop(APPEARANCES)


def add_approx_oversampling_weights(
    df: DataFrame,
    label: str,
    id_cols: ColumnNames,
    seed: int = DEFAULT_SEED,
    more_than: int = 0,
) -> DataFrame:
    """Balance classes with more than ``more_than`` rows in expectation, without indexing rows.

    ``expected_appearances`` is the majority class size divided by the row's class size.
    ``appearances`` is that ratio after unbiased stochastic rounding.
    """
    classes = class_deficits(df, label).filter(F.col(CLASS_SIZE) > more_than)
    ratio = (F.col(CLASS_SIZE) + F.col("deficit")) / F.col(CLASS_SIZE)
    ratios = broadcast_if_small(
        classes.select(label, ratio.alias("expected_appearances"))
    )
    expected = F.col("expected_appearances")
    round_up = random_fraction("rounding", seed, *as_names(id_cols)) < expected % 1
    return join_lookup(df, ratios, label, "inner").withColumn(
        APPEARANCES, F.floor(expected) + round_up.cast("bigint")
    )


def add_bootstrap_counts(
    df: DataFrame, id_cols: ColumnNames, samples: int, seed: int
) -> DataFrame:
    """Add ``draws``, an array of the row's count in each of ``samples`` bootstrap samples.

    Each sample has exactly as many rows as ``df``.
    """

    def count_draws(sample_id: int) -> Column:
        return F.count_if(F.col("sample") == sample_id)

    sample_sizes = df.agg(F.count("*").alias(CLASS_SIZE)).withColumn(
        "sample", F.explode(F.lit(list(range(samples))))
    )
    draw_counts = (
        _draw_positions(sample_sizes, "sample", CLASS_SIZE, seed)
        .groupBy("_position")
        .agg(F.array(*map(count_draws, range(samples))).alias("draws"))
    )
    zero_counts = F.array_repeat(F.lit(0).cast("bigint"), samples)
    indexed = add_position_in_group(df, (), id_cols, "_position")
    return _with_draw_counts(indexed, draw_counts, "_position").select(
        *df.columns, F.coalesce("draws", zero_counts).alias("draws")
    )
