"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from itertools import product

import pandas as pd
from pyspark.sql import functions as F

from tabwright.llm.tables import TABLES

VOCABULARY = list(
    map("".join, product(["ka", "lo", "mi", "su", "té"], "bdfgnprstv", "aeiou"))
)

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = """key _key row_key use findings score size part shard leaks leaks_so_far fingerprint
    n_tokens secrets terms host frequent digest dropped line_numbers id first row a.b a`b""".split()


def generate_text(seed, num_words=40):
    rng = random.Random(seed)
    return " ".join(rng.choices(VOCABULARY, k=num_words))


def make_documents_df(spark, rows):
    """Build a documents DataFrame from strings or ``(id, text[, language[, source]])`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2), TABLES["documents"]
    )


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def stored(data_dir, table_name):
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def collect_by_id(df, id_col="doc_id"):
    return {row[id_col]: row for row in df.collect()}


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component, using pairwise comparison."""
    component_ids, unvisited = {}, set(nodes)
    while unvisited:
        root = min(unvisited)
        queue = [root]
        unvisited.remove(root)
        for node in queue:
            component_ids[node] = root
            neighbours = [other for other in unvisited if has_edge(node, other)]
            unvisited.difference_update(neighbours)
            queue.extend(neighbours)
    return component_ids
