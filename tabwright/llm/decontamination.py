"""Benchmark decontamination by approximate matching: pigeonhole filter, then Myers' edit distance.

If a pattern is split into k + 1 disjoint segments, any match with at most k edits contains one
segment exactly. Verifying only the regions around exact segment hits therefore misses no matches.
Edit distance is measured in words, ignoring case, punctuation and whitespace.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabwright.llm.columns import rowwise_arrow_udf, unique_column_name, whole_text
from tabwright.llm.words import PhraseFinder, Words, folded_words
from tabwright.workspace import materialize

BLOCK_BYTES = 2 * 2**20


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    - ``error_rate``: the fraction of a pattern's words that may be substituted, inserted or
      deleted.
    - ``passage_words``: longer items are also matched as overlapping passages of this length; with
      the defaults, any 13 consecutive words trigger a match. ``None`` matches whole items only.
    - ``min_words``: shorter items, such as "yes", do not indicate contamination and are skipped.
    """

    error_rate: float = 0.2
    passage_words: int | None = 16
    min_words: int = 5

    def __post_init__(self):
        if not 0 <= self.error_rate < 1 or self.min_words < 1:
            raise ValueError(
                "error_rate must be from 0 to below 1, and min_words at least 1"
            )

    def budget(self, length: int) -> int:
        """Return the maximum number of edits allowed for a pattern of ``length`` words."""
        return math.floor(length * self.error_rate)


class _Pattern(NamedTuple):
    item: int
    words: Words
    budget: int
    whole: bool


def find_best_match(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return (edit distance, end offset) for the first best match of ``pattern`` in ``text``.

    Uses Myers' bit-vector algorithm (1999): one column of the edit distance matrix is encoded as
    two bit vectors, marking the rows with positive (``vp``) and negative (``vn``) vertical deltas.
    """
    match_masks = defaultdict(int)
    for row, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vp, vn, distance = full_mask, 0, len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, start=1):
        match_mask = match_masks.get(symbol, 0)
        diagonal_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp = vn | ~(diagonal_zero | vp)
        hn = vp & diagonal_zero
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        vp = (hn << 1 | ~(diagonal_zero | hp << 1)) & full_mask
        vn = hp << 1 & diagonal_zero & full_mask
        best = min(best, (distance, end))
    return best


class ItemMatcher:
    """Matches a block of benchmark items, given as (id, text), against one text at a time."""

    def __init__(self, items: Iterable[tuple[object, str]], rule: MatchRule):
        self._ids, self._patterns = [], []
        for item_idx, (item_id, text) in enumerate(items):
            self._ids.append(item_id)
            self._patterns += _patterns(item_idx, folded_words(text), rule)
        segments = defaultdict(list)
        for pattern_idx, (_, words, max_edits, _) in enumerate(self._patterns):
            for start, end in pairwise(
                len(words) * n // (max_edits + 1) for n in range(max_edits + 2)
            ):
                segments[tuple(words[start:end])].append((pattern_idx, start))
        self._pieces = PhraseFinder(segments)

    def find(self, text: str) -> list[tuple]:
        """Return each item's best (id, whole, distance, end word), preferring whole matches."""
        words = folded_words(text)
        candidate_starts = defaultdict(set)
        for position, postings in self._pieces.find(words):
            for pattern_idx, offset in postings:
                candidate_starts[pattern_idx].add(position - offset)
        matches, fully_matched = defaultdict(list), set()
        for pattern_idx in sorted(candidate_starts):
            pattern = self._patterns[pattern_idx]
            if pattern.item in fully_matched:
                continue
            for start, end in _candidate_regions(
                candidate_starts[pattern_idx], pattern
            ):
                distance, end_offset = find_best_match(pattern.words, words[start:end])
                if distance <= pattern.budget:
                    matches[pattern.item].append((distance, start + end_offset))
                    if pattern.whole:
                        fully_matched.add(pattern.item)
        return [
            (self._ids[i], i in fully_matched, *min(hits))
            for i, hits in matches.items()
        ]


def _patterns(item_idx: int, words: Words, rule: MatchRule) -> Iterator[_Pattern]:
    """Yield a pattern for the whole item, then one for each overlapping passage."""
    if len(words) < rule.min_words:
        return
    yield _Pattern(item_idx, words, rule.budget(len(words)), True)
    length = rule.passage_words
    if length and len(words) > length:
        max_edits = rule.budget(length)
        last_start = len(words) - length
        for start in [*range(0, last_start, max_edits + 1), last_start]:
            yield _Pattern(item_idx, words[start : start + length], max_edits, False)


def _candidate_regions(
    candidate_starts: set[int], pattern: _Pattern
) -> list[list[int]]:
    """Return word ranges that may contain a match, merged so no word is verified twice."""
    regions = []
    for start in sorted(candidate_starts):
        lower = max(0, start - pattern.budget)
        upper = start + len(pattern.words) + pattern.budget
        if regions and lower <= regions[-1][1]:
            regions[-1][1] = upper
        else:
            regions.append([lower, upper])
    return regions


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    text_col: str = "text",
    output_col: str = "leaks",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the array column ``output_col``, with one entry per ``benchmark`` item found in the text.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each entry contains ``item_id``,
    ``whole`` (whether the entire item matched), the edit ``distance``, and ``end_word`` (the
    match's exclusive end offset in words). Null or empty texts and items never match, and duplicate
    items count once. Ties in distance go to the earliest match.

    Documents are never shuffled. The benchmark's size is computed so it can be sent to tasks in
    blocks of about ``block_bytes``. Each block requires one pass over the documents.
    """
    items = benchmark.select("item_id", whole_text("text").alias("text")).distinct()
    id_type = items.schema["item_id"].dataType.simpleString()
    return_type = f"array<struct<item_id: {id_type}, whole: boolean, distance: int, end_word: long>>"
    acc_col = unique_column_name(docs, f"{output_col}_so_far")
    annotated = docs.withColumn(acc_col, F.array().cast(return_type))
    for block_idx, block in enumerate(_iter_item_blocks(items, block_bytes)):
        if block_idx:
            annotated = materialize(annotated, "leaks")
        matches = rowwise_arrow_udf(ItemMatcher(block, rule).find, return_type)(
            whole_text(text_col)
        )
        annotated = annotated.withColumn(acc_col, F.concat(acc_col, matches))
    return annotated.withColumn(output_col, F.sort_array(acc_col)).drop(acc_col)


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    items = items.filter(F.col("text") != "")
    (total_bytes,) = items.agg(F.sum(F.octet_length("text"))).first()
    num_blocks = math.ceil((total_bytes or 0) / block_bytes)
    for block_idx in range(num_blocks):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_idx
        ).collect()


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    text_col: str = "text",
) -> DataFrame:
    """Drop rows flagged by :func:`find_contamination`. An empty benchmark keeps all rows."""
    matches_col = unique_column_name(docs, "leaks")
    return (
        find_contamination(docs, benchmark, rule, text_col, matches_col)
        .filter(F.size(matches_col) == 0)
        .drop(matches_col)
    )
