"""Test the toxicity classifier on held-out rows. The toxic words here are synthetic examples."""

import random
import zlib
from itertools import product

import numpy as np
import pytest

from tabwright.llm import queries
from tabwright.llm.text_cnn import CnnSettings, TextCnn, hash_words, train_cnn
from tabwright.llm.toxicity import (
    calibrate_thresholds,
    classify_toxicity,
    drop_toxic,
    sample_training_data,
)
from tests.llm.support import make_documents_df, generate_text, stored
from tests.support import values

LABEL_SCHEMA = "doc_id long, toxic int"


def make_text_with_phrase(seed, phrase):
    words = generate_text(seed, 12).split()
    words.insert(random.Random(seed).randrange(len(words) + 1), phrase)
    return " ".join(words)


def train_phrase_model(phrases, settings=CnnSettings()):
    texts = [
        hash_words(make_text_with_phrase(seed, phrases[seed % 2]))
        for seed in range(1000)
    ]
    return train_cnn(texts, np.arange(1000) % 2, settings)


@pytest.fixture(scope="module")
def model():
    return train_phrase_model(["kind", "grumbler"])


def test_wide_filters_learn_word_order():
    phrases = ["fool not", "not fool"]
    cnn = train_phrase_model(phrases)
    holdout = {
        make_text_with_phrase(seed, phrases[seed % 2]): seed % 2
        for seed in range(2000, 2200)
    }
    assert (
        np.mean(
            [round(cnn.probability(text)) == label for text, label in holdout.items()]
        )
        > 0.95
    )


def test_detects_single_toxic_word_anywhere_in_long_text(model):
    long_text = generate_text(0, 100_000)
    assert model.probability(long_text) < 0.3 and model.probability("") < 0.3
    for text in (
        f"Grumbler! {long_text}",
        f"{long_text} grumbler {long_text}",
        f"{long_text} “GRUMBLER”",
    ):
        assert model.probability(text) > 0.7


def test_generalizes_to_unseen_word_forms_by_stem():
    suffixes = ["".join(pair) for pair in product("abcdefghij", repeat=2)]
    forms = [
        ("grumpy", "grumbl")[seed % 2] + suffixes[seed // 2 % 90] for seed in range(400)
    ]
    texts = [
        hash_words(make_text_with_phrase(seed, form)) for seed, form in enumerate(forms)
    ]
    cnn = train_cnn(texts, np.arange(400) % 2, CnnSettings())
    for seed, suffix in enumerate(suffixes[90:], start=400):
        assert cnn.probability(make_text_with_phrase(seed, f"grumbl{suffix}")) > 0.7
        assert cnn.probability(make_text_with_phrase(seed, f"grumpy{suffix}")) < 0.3


def test_scores_are_unchanged_by_batch_size_and_serialization(model, monkeypatch):
    texts = [
        "",
        "a",
        generate_text(1, 50),
        make_text_with_phrase(2, "grumbler"),
        "文 \0 😀 " + "x" * 10_000,
    ]
    expected = list(map(model.probability, texts))
    monkeypatch.setattr("tabwright.llm.text_cnn._WINDOWS_AT_ONCE", 2)
    restored = TextCnn.from_bytes(model.to_bytes())
    assert list(map(restored.probability, texts)) == pytest.approx(expected)


def test_training_sample_respects_limits_and_deduplicates_texts(spark):
    docs_df = make_documents_df(
        spark, [(n, generate_text(min(n, 100), 10)) for n in [*range(400), *range(9)]]
    )
    labels_df = spark.range(400).selectExpr("id AS doc_id", "int(id < 100) AS toxic")
    sample_df = sample_training_data(
        docs_df, labels_df, max_per_class=30, max_words=10**6
    )
    assert values(sample_df, "label") == [0] + [1] * 30
    capped_df = sample_training_data(
        docs_df.repartition(3), labels_df, max_per_class=30, max_words=125
    )
    assert values(capped_df) == values(sample_df)[:12]


def test_calibrated_thresholds_minimize_errors_per_language(spark):
    scores = {
        "low": (0.1, 0.305),
        "high": (0.855, 1.0),
        "wide": (0.0, 0.9),
        None: (0.1, 0.3),
    }
    rows = [(n, lang, pair[n % 2]) for lang, pair in scores.items() for n in range(300)]
    rows += [(n, "rare", n % 2 / 5) for n in range(20)]
    scored_df = spark.createDataFrame(rows, "doc_id long, lang string, score double")
    labels_df = spark.range(300).selectExpr("id AS doc_id", "id % 2 AS toxic")
    thresholds = values(calibrate_thresholds(scored_df, labels_df))
    assert thresholds == [("high", 0.86), ("low", 0.3), ("wide", 0.7)]


def test_drop_toxic_classifies_rows_by_text_only(spark, model):
    clean_rows = [
        (1, None, None, None),
        (2, ""),
        (None, "kind"),
        (3, generate_text(0)),
        (3, generate_text(0)),
    ]
    docs_df = make_documents_df(
        spark, [*clean_rows, (None, "a grumbler", None), (3, "grumbler")]
    )
    labels_df = spark.createDataFrame(
        [(None, 1), (3, None), (2, 1), (2, 0)], LABEL_SCHEMA
    )
    assert values(drop_toxic(docs_df, labels_df, model)) == values(
        make_documents_df(spark, clean_rows)
    )


def test_no_rows_are_flagged_without_labels(spark):
    classified_df = classify_toxicity(
        make_documents_df(spark, [None, "a b"]), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert values(classified_df) == [(0, 0.5, 0.7, False), (1, 0.5, 0.7, False)]


def test_report_is_accurate_on_holdout_without_label_leakage(spark, data_dir, tmp_path):
    scores = (
        queries.toxicity_scores(spark, data_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    docs = stored(data_dir, "documents")
    labels = stored(data_dir, "labels")
    assert list(scores.index) == sorted(docs.doc_id)
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scores.index
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.7)).all()
    )
    holdout = labels.join(scores[scores.held_out], on="doc_id", how="inner")
    assert holdout.predicted[holdout.toxic == 1].mean() >= 0.6
    assert holdout.predicted[holdout.toxic == 0].mean() <= 0.03

    labels.loc[holdout.index, "toxic"] = 1 - holdout.toxic
    docs.to_parquet(tmp_path / "documents.parquet")
    labels.to_parquet(tmp_path / "labels.parquet")
    rerun_df = queries.toxicity_scores(spark, str(tmp_path))
    assert values(rerun_df, "doc_id", "score") == list(scores.score.items())
