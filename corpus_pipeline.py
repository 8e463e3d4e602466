"""Build a training mix from raw documents in five :mod:`tabwright.llm` stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the corpus tables. All stages
but the last preserve the input columns, including extra ones. Handling of null or empty text, null
ids, duplicate rows and ties follows each stage's operator. Empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.decontamination import drop_contaminated
from tabwright.llm.line_dedup import dedup_lines
from tabwright.llm.mixing import Mix
from tabwright.llm.queries import MIX_RECIPE
from tabwright.llm.simhash import drop_near_duplicates
from tabwright.llm.tables import read_corpus_table, read_documents, read_training_labels
from tabwright.llm.toxicity import drop_toxic, fit_toxicity
from tabwright.session import build_session
from tabwright.sources.stored import StoredTable
from tabwright.workspace import scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above their language's threshold.

    The model is trained on the stored documents, since those are the texts that were labelled.
    """
    labels = read_training_labels(spark, sf_dir)
    model = fit_toxicity(read_corpus_table(spark, sf_dir, "documents"), labels)
    return drop_toxic(docs, labels, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each line only in the first document containing it. Emptied documents are retained."""
    return _recounted(dedup_lines(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash cluster; empty texts form a single cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or a passage from one."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document use, with ``shard``, ``position``, ``epoch`` and ``taken``."""
    return _recounted(Mix.plan(docs, MIX_RECIPE).shards())


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope() as materialize_output:
            docs = materialize_output(stage(spark, docs, sf_dir), name)
    return docs


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Write a corpus's training mix as the current version of the output table."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output")
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope():
        StoredTable(spark, args.output).replace(run(spark, args.corpus))


if __name__ == "__main__":
    main()
