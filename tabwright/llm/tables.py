"""Schemas and readers for the corpus tables, stored as ``<name>.parquet`` in one directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tabwright.schemas import conform_to_schema
from tabwright.sources.tables import ensure_min_partitions

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table and conform it to its declared schema."""
    table = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return conform_to_schema(table, DataType.fromDDL(TABLES[name]))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use every core."""
    return ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third split held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table, excluding the held-out split."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
