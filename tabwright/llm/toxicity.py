"""Toxicity filtering with a CNN text classifier and per-language thresholds.

``labels`` is a table of document IDs and ``toxic`` (0 or 1). Null IDs and labels are ignored, and a
document with conflicting labels is treated as toxic. Scores depend only on the text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.columns import ColumnOrName
from tabwright.functions.randomness import random_fraction
from tabwright.llm.columns import rowwise_arrow_udf, whole_text
from tabwright.llm.text_cnn import (
    HASHES_PER_WORD,
    CnnSettings,
    TextCnn,
    hash_words,
    train_cnn,
)
from tabwright.operators.joins import join_lookup
from tabwright.workspace import materialize, scratch_scope

DEFAULT_THRESHOLD = 0.7

_UNSEEN_SHARE = 0.2
_THRESHOLD_STEPS = 100


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 4000,
    max_words: int = 5_000_000,
    settings: CnnSettings = CnnSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> TextCnn:
    """Train on the output of :func:`sample_training_data`, collecting only the model weights.

    Unless both classes have examples, the model predicts a constant score, which is 0.5 if the
    sample is empty.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        word_hashes = [np.frombuffer(row["words"], np.uint32) for row in rows]
        model = train_cnn(
            word_hashes, np.array([row["label"] for row in rows], int), settings
        )
        yield pa.record_batch({"weights": [model.to_bytes()]})

    with scratch_scope():
        sample = sample_training_data(
            docs, labels, max_per_class, max_words, id_col, text_col
        )
        single_partition = sample.repartition(1).sortWithinPartitions("chance")
        fitted = single_partition.mapInArrow(train, "weights binary").first()
    return (
        TextCnn.from_bytes(fitted.weights)
        if fitted
        else train_cnn([], np.zeros(0), settings)
    )


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int,
    max_words: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return a deterministic, deduplicated sample of full labelled texts as hashed ``words``.

    The sample has at most ``max_per_class`` IDs per class and ``max_words`` words in total. 20% of
    the IDs are held out so that :func:`calibrate_thresholds` always has unseen texts.
    """
    eligible = _known_labels(labels, id_col)
    eligible = eligible.filter(random_fraction("calibration", 0, "id") >= _UNSEEN_SHARE)
    clean_ids, toxic_ids = (
        eligible.filter(F.col("label") == label)
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_per_class)
        for label in (0, 1)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    word_hashes = rowwise_arrow_udf(lambda text: hash_words(text).tobytes(), "binary")(
        whole_text("text")
    )
    sampled_ids = F.broadcast(clean_ids.union(toxic_ids))
    examples = texts.join(sampled_ids, "id").select("label", word_hashes.alias("words"))
    sample = materialize(
        examples.withColumn("chance", F.xxhash64("words")), "toxicity-sample"
    )
    return _limit_to_word_budget(sample, max_words)


def _limit_to_word_budget(sample: DataFrame, max_words: int) -> DataFrame:
    """Deduplicate texts and keep them in hash order, up to a total of ``max_words`` words."""
    deduplicated = sample.groupBy("chance").agg(
        F.max("label").alias("label"), F.first("words").alias("words")
    )
    word_count = F.octet_length("words") / (
        HASHES_PER_WORD * np.dtype(np.uint32).itemsize
    )
    counts = sample.groupBy("chance").agg(F.max(word_count).alias("size"))
    cumulative = counts.select(
        "chance", F.sum("size").over(Window.orderBy("chance")).alias("so_far")
    )
    return deduplicated.join(cumulative.filter(F.col("so_far") <= max_words), "chance")


def toxicity_score(text: ColumnOrName, model: TextCnn) -> Column:
    """Return the probability that the full text is toxic. Null is scored as an empty string."""
    return rowwise_arrow_udf(model.probability, "double")(whole_text(text))


def calibrate_thresholds(
    scored: DataFrame,
    labels: DataFrame,
    min_per_class: int = 25,
    id_col: str = "doc_id",
) -> DataFrame:
    """Find the ``threshold`` on ``score`` that minimizes misclassifications for each ``lang``.

    Errors are counted over all labelled rows. Training rows are rarely misclassified at any
    threshold, so unseen rows drive the result. Thresholds are searched in steps of 0.01, with ties
    going to the one closest to the default, then the higher one. Null languages and languages with
    fewer than ``min_per_class`` rows in either class are omitted.
    """
    step = F.col("step")
    n_steps = F.lit(_THRESHOLD_STEPS)
    valid_labels = _known_labels(labels, id_col)
    labelled = (
        scored.select(F.col(id_col).alias("id"), "lang", "score")
        .dropna()
        .join(valid_labels, "id")
    )
    histograms = (
        labelled.groupBy("lang", F.floor(F.col("score") * n_steps).alias("bin"))
        .agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count("*").alias("all"))
        .withColumn("clean", F.col("all") - F.col("toxic"))
        .groupBy("lang")
        .agg(
            F.collect_list(F.struct("bin", "toxic", "clean")).alias("bins"),
            F.least(F.sum("toxic"), F.sum("clean")).alias("smaller_class"),
        )
        .filter(F.col("smaller_class") >= min_per_class)
    )
    errors = F.aggregate(
        "bins",
        F.lit(0).cast("long"),
        lambda acc, b: acc + F.when(b["bin"] >= step, b["clean"]).otherwise(b["toxic"]),
    )
    sort_key = F.struct(
        errors, F.abs(step - round(DEFAULT_THRESHOLD * _THRESHOLD_STEPS)), -step
    )
    candidates = histograms.withColumn(
        "step", F.explode(F.sequence(F.lit(1), n_steps - 1))
    )
    return candidates.groupBy("lang").agg(
        (F.min_by(step, sort_key) / n_steps).alias("threshold")
    )


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    model: TextCnn | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return each row's ID, ``score``, language ``threshold`` and ``rejected`` flag.

    Rows scoring at or above the threshold are rejected. Languages without a calibrated threshold,
    including null, use the default. Duplicate rows and rows with a null ID are scored normally.
    If ``model`` is omitted, one is fitted with the default limits. Texts are not shuffled.
    """
    classified = _score_and_classify(docs, labels, model, id_col, text_col, lang_col)
    return classified.select(
        F.col("id").alias(id_col), "score", "threshold", "rejected"
    )


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    model: TextCnn | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Filter out the rows that :func:`classify_toxicity` rejects."""
    classified = _score_and_classify(
        docs, labels, model, id_col, text_col, lang_col, F.struct("*").alias("row")
    )
    return classified.filter(~F.col("rejected")).select("row.*")


def _score_and_classify(
    docs: DataFrame,
    labels: DataFrame,
    model: TextCnn | None,
    id_col: str,
    text_col: str,
    lang_col: str,
    *extra_cols: Column,
) -> DataFrame:
    model = model or fit_toxicity(docs, labels, id_col=id_col, text_col=text_col)
    score = toxicity_score(text_col, model).alias("score")
    scored = docs.select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), score, *extra_cols
    )
    scored = materialize(scored, "toxicity-scores")
    labels = labels.select(F.col(id_col).alias("id"), "toxic")
    thresholds = materialize(
        calibrate_thresholds(scored, labels, id_col="id"), "thresholds"
    )
    return (
        join_lookup(scored, thresholds, "lang")
        .fillna({"threshold": DEFAULT_THRESHOLD})
        .withColumn("rejected", F.col("score") >= F.col("threshold"))
    )


def _known_labels(labels: DataFrame, id_col: str) -> DataFrame:
    label = F.col("toxic").cast("boolean").cast("int")
    valid_labels = labels.select(
        F.col(id_col).alias("id"), label.alias("label")
    ).dropna()
    return valid_labels.groupBy("id").agg(F.max("label").alias("label"))
