"""Readers for the input tables, stored as ``<name>.parquet`` in one folder."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.schemas import TABLES, conform_to_schema


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    return conform_to_schema(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), TABLES[name]
    )


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read an input table with enough partitions for expensive per-row work before any shuffle."""
    return ensure_min_partitions(read_table(spark, data_dir, name))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores.

    A small table may be a single row group, which only one task can read. A DataFrame with more
    partitions than cores is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )
