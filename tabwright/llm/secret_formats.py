"""Learn credential formats from labeled examples, and a background model of ordinary text."""

import json
import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.randomness import random_bits
from tabwright.llm.automata import Automaton, infer_automaton, log_likelihood
from tabwright.llm.columns import rowwise_arrow_udf, iter_batch_slices, whole_text

_BASE62 = string.ascii_letters + string.digits
ALPHABET = _BASE62 + "+/_.=-"

# Publicly documented credential formats: (kind, prefix, suffix alphabet, suffix length).
PUBLIC_FORMATS = (
    ("aws_session_key", "ASIA", string.ascii_uppercase + string.digits, 16),
    ("github_token", "ghp_", _BASE62, 36),
    ("github_token", "gho_", _BASE62, 36),
    ("github_token", "ghs_", _BASE62, 36),
    ("gitlab_token", "glpat-", _BASE62 + "_-", 20),
    ("google_key", "AIza", _BASE62 + "_-", 35),
    ("huggingface_token", "hf_", string.ascii_letters, 34),
    ("npm_token", "npm_", _BASE62, 36),
    ("stripe_key", "sk_live_", _BASE62, 24),
    ("stripe_key", "sk_live_", _BASE62, 99),
    ("upper_hex", "", string.digits + "ABCDEF", 32),
    ("upper_hex", "", string.digits + "ABCDEF", 64),
)

# Characters map to their 1-based index in the alphabet; all others map to 0, a token boundary.
_CHAR_CODES = bytes(ALPHABET.find(chr(byte)) + 1 for byte in range(256))
_NUM_SYMBOLS = len(ALPHABET) + 1


@dataclass(frozen=True)
class SecretFormat:
    """A credential kind, with its automaton and the length range of its training examples."""

    kind: str
    automaton: Automaton
    shortest: int
    longest: int


@dataclass(frozen=True)
class SecretModel:
    """Learned credential formats and the background character bigram model used to score them."""

    formats: list[SecretFormat]
    pair_bits: list[list[float]]

    def best_format(self, token: str) -> tuple[float, str | None]:
        """Return the score, in bits, and the kind of the token's most likely format.

        The score is the log-likelihood ratio against the better of two null models: the corpus
        bigram model and uniformly random characters.
        """
        candidates = (f for f in self.formats if f.shortest <= len(token) <= f.longest)
        log_probs = ((log_likelihood(f.automaton, token), f.kind) for f in candidates)
        log_prob, kind = max(log_probs, default=(-math.inf, None))
        if log_prob == -math.inf:
            return log_prob, None
        codes = f" {token} ".encode().translate(_CHAR_CODES)
        bigram_log_prob = sum(
            self.pair_bits[first][second] for first, second in pairwise(codes)
        )
        uniform_log_prob = -(len(token) + 1) * math.log2(_NUM_SYMBOLS)
        return log_prob - max(bigram_log_prob, uniform_log_prob), kind


def generate_synthetic_credentials(
    spark: SparkSession, per_format: int = 400
) -> DataFrame:
    """Generate random, fake credentials (``kind``, ``value``) in each of the public formats."""
    formats = F.inline(
        F.array(*(F.struct(*map(F.lit, spec)) for spec in PUBLIC_FORMATS))
    )
    df = spark.range(per_format).select(
        "id", formats.alias("kind", "prefix", "letters", "size")
    )

    def random_char(position):
        bits = random_bits("credential", 0, "prefix", "size", "id", position)
        return F.col("letters").substr(F.pmod(bits, F.length("letters")) + 1, F.lit(1))

    suffix = F.array_join(F.transform(F.sequence(F.lit(1), "size"), random_char), "")
    return df.select("kind", F.concat("prefix", suffix).alias("value"))


def learn_formats(
    examples: DataFrame,
    max_examples: int = 1000,
    min_examples: int = 20,
    max_length: int = 256,
) -> list[SecretFormat]:
    """Infer an automaton for each ``kind`` of credential from its distinct ``value`` strings.

    Kinds are learned in parallel, each from a deterministic sample of at most ``max_examples``
    values of up to ``max_length`` characters. Kinds with fewer than ``min_examples`` values are
    skipped, as there is too little data to infer a format. Nulls are ignored.
    """
    valid_df = (
        examples.select("kind", "value")
        .dropna()
        .filter(F.length("value") <= max_length)
    )
    sample_window = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    ranked_df = valid_df.distinct().withColumn(
        "place", F.row_number().over(sample_window)
    )
    kinds_df = (
        ranked_df.filter(F.col("place") <= max_examples)
        .groupBy("kind")
        .agg(
            F.collect_list("value").alias("values"),
            F.min(F.length("value")).alias("shortest"),
            F.max(F.length("value")).alias("longest"),
        )
        .filter(F.size("values") >= min_examples)
    )
    infer_udf = rowwise_arrow_udf(
        lambda _, values: json.dumps(infer_automaton(values)), "string"
    )
    rows = kinds_df.select(
        "kind", infer_udf("kind", "values"), "shortest", "longest"
    ).collect()
    return [
        SecretFormat(kind, json.loads(spec), *bounds)
        for kind, spec, *bounds in sorted(rows)
    ]


def learn_character_bigrams(
    docs: DataFrame, text_col: str = "text"
) -> list[list[float]]:
    """Estimate log2 transition probabilities between character codes over all texts."""

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_SYMBOLS**2, np.int64)
        for texts in (batch.column(0) for batch in batches):
            for row_slice in iter_batch_slices(texts):
                joined = " ".join(["", *texts[row_slice].to_pylist(), ""]).encode()
                codes = np.frombuffer(joined.translate(_CHAR_CODES), np.uint8).astype(
                    np.uint16
                )
                counts += np.bincount(
                    codes[:-1] * _NUM_SYMBOLS + codes[1:], minlength=len(counts)
                )
        bigrams = np.flatnonzero(counts)
        yield pa.record_batch({"pair": bigrams, "count": counts[bigrams]})

    counts_df = docs.select(whole_text(text_col)).mapInArrow(
        count_bigrams, "pair long, count long"
    )
    smoothed_counts = np.ones((_NUM_SYMBOLS, _NUM_SYMBOLS))
    # Skip bigram 0 (two consecutive boundaries), which only occurs between tokens.
    for bigram, total in (
        counts_df.filter("pair > 0").groupBy("pair").sum("count").collect()
    ):
        smoothed_counts.flat[bigram] += total
    return np.log2(
        smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    ).tolist()
