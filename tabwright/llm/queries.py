"""Predefined reports that apply one corpus operator to a table and return a row per input row."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.columns import whole_text
from tabwright.llm.decontamination import find_contamination
from tabwright.llm.html_extraction import extract_main_text
from tabwright.llm.licenses import scan_licenses
from tabwright.llm.line_dedup import dedup_lines
from tabwright.llm.mixing import Mix, MixRecipe
from tabwright.llm.simhash import simhash_components
from tabwright.llm.tables import (
    is_held_out,
    read_corpus_table,
    read_documents,
    read_training_labels,
)
from tabwright.llm.token_counts import MergeRules, count_tokens
from tabwright.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity
from tabwright.sources.tables import ensure_min_partitions

MIX_RECIPE = MixRecipe(weights=(5, 2, 1), scale=1.5, max_epochs=2)
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
BASE_NOTICES = ("mit license", "apache license", "general public license")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return Mix.plan(read_corpus_table(spark, data_dir, "documents"), MIX_RECIPE).usage()


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines and those seen in earlier documents, and hash the rest."""
    n_lines = F.size(F.split(whole_text("text"), "\n")).cast("long").alias("n_lines")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", n_lines
    )
    return dedup_lines(docs, count_col="n_dropped").select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(whole_text("text"), 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(
        read_documents(spark, data_dir), MergeRules.from_file(path)
    ).select(
        "doc_id",
        F.octet_length(whole_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(
        ensure_min_partitions(read_corpus_table(spark, data_dir, "pages"))
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and apply the default and per-language thresholds.

    Labels of ``held_out`` documents are excluded from both training and threshold calibration.
    """
    docs = read_documents(spark, data_dir)
    labels = read_training_labels(spark, data_dir)
    return classify_toxicity(docs, labels).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items and list each item's similarity and location."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.to_json("leaks").alias("matches"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate component."""
    hex_hash = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return simhash_components(read_documents(spark, data_dir)).withColumn(
        "fingerprint", hex_hash
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's mentions of the three most common licenses, all labels and terms.

    ``score`` measures the evidence that the document is licensed: 1 for a well-formed tag,
    otherwise ``1 - 0.5 ** n`` for ``n`` decisive notices.
    """
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_NOTICES)
    )
    base_labels = F.array_distinct(base_notices["family"])
    n_decisive = F.size(F.filter("notices", lambda notice: notice["decisive"]))
    has_valid_tag = F.exists("tags", lambda tag: tag["postfix"].isNotNull())
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["word"]).alias("first_word"),
        F.array_max(base_notices["word"]).alias("last_word"),
        F.array_join(F.sort_array(base_labels), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base_labels, "families")), ",").alias(
            "labels"
        ),
        F.when(has_valid_tag, 1.0).otherwise(1 - F.pow(0.5, n_decisive)).alias("score"),
        "terms",
        "usable",
    )
