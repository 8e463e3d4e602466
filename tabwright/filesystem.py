"""Helpers for listings and small marker files on any file system the Spark session can access."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including the file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def parent(spark: SparkSession, path: str) -> str:
    """Return the parent directory of ``path``, or ``path`` itself if it is the root."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    return (hadoop_path.getParent() or hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List entry names in ``folder`` non-recursively; return an empty list if it is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``, reusing Spark's existing file listing.

    The listing is parallelized directly in the JVM, without relisting or passing through Python.
    """
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uris = spark._jsc.parallelize(
        jvm.scala.jdk.javaapi.CollectionConverters.asJava(input_files)
    )
    encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris.rdd(), encoder), spark
    ).toDF("uri")


def size_in_bytes(spark: SparkSession, path: str) -> int | None:
    """Return the total size of a file or directory, or ``None`` if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength()
        if fs.exists(hadoop_path)
        else None
    )


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def relative_path(spark: SparkSession, uri: Column, folder: str) -> Column:
    """Convert a column of URL-encoded file URIs to decoded paths relative to ``folder``."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    prefix = fs.makeQualified(hadoop_path).toUri().getPath().rstrip("/") + "/"
    # Escape literal plus signs, which url_decode would convert to spaces.
    decoded_uri = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded_uri, f"^[^:]+:(//[^/]*)?{re.escape(prefix)}", "")
