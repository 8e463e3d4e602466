"""Count BPE tokens using a min-heap and a linked list, without generating token IDs."""

import json
import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from tabwright.llm.columns import rowwise_arrow_udf, whole_text

# Byte-level pre-tokenization pattern. Merges never cross piece boundaries.
_PRETOKENIZER_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_NON_LATIN_1_PATTERN = re.compile(r"[^\x00-\xff]")

_MAX_CACHED_PIECES = 2**19
_MAX_CACHED_PIECE_LENGTH = 64

MergeRanks = dict[tuple[bytes, bytes], int]


@dataclass(frozen=True)
class MergeRules:
    """Merge ranks and special tokens of a byte-level BPE tokenizer."""

    ranks: MergeRanks
    special_tokens: tuple[str, ...] = ()

    @classmethod
    def from_file(cls, path: str) -> "MergeRules":
        """Load a ``tokenizers`` JSON file. Raise ``ValueError`` unless it is plain byte-level BPE."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        unicode_to_byte = _unicode_to_byte_map()
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        ranks = {
            tuple(
                symbol.translate(unicode_to_byte).encode("latin-1") for symbol in pair
            ): rank
            for rank, pair in enumerate(pairs)
        }
        return cls(ranks, tuple(token["content"] for token in config["added_tokens"]))


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(map(model.get, unsupported))
        and not any(
            t["single_word"] or t["lstrip"] or t["rstrip"]
            for t in config["added_tokens"]
        )
    )


def _unicode_to_byte_map() -> dict[int, int]:
    """Map placeholder code points (U+0100 and up) back to space and non-printable Latin-1 bytes."""
    escaped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, start=256))


def pretokenize(text: str) -> list[str]:
    """Split text into the pieces that BPE encodes independently.

    Regex engines disagree on whether recently added Unicode characters are letters, so the rare
    text containing one falls back to the ``tokenizers`` pre-tokenizer, which is exact but slow.
    """
    non_latin1_chars = () if text.isascii() else set(_NON_LATIN_1_PATTERN.findall(text))
    if "Cn" in map(unicodedata.category, non_latin1_chars):
        pieces = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in pieces]
    return _PRETOKENIZER_PATTERN.findall(text)


def count_bpe_tokens(piece: bytes, ranks: MergeRanks) -> int:
    """Count the tokens in ``piece``, applying merges by lowest rank, then leftmost position.

    Each symbol is identified by the offset of its first byte. The heap holds adjacent pairs as
    (rank, start, middle, end), and an entry is stale once either symbol's link has changed.
    """
    n_bytes, get_rank = len(piece), ranks.get
    next_offset = list(range(1, n_bytes + 1))
    prev_offset = list(range(-1, n_bytes - 1))
    heap = [
        (rank, start, start + 1, start + 2)
        for start in range(n_bytes - 1)
        if (rank := get_rank((piece[start : start + 1], piece[start + 1 : start + 2])))
        is not None
    ]
    heapify(heap)

    def push_candidate(start: int, middle: int, end: int) -> None:
        rank = get_rank((piece[start:middle], piece[middle:end]))
        if rank is not None:
            heappush(heap, (rank, start, middle, end))

    n_merges = 0
    while heap:
        _, start, middle, end = heappop(heap)
        if next_offset[start] != middle or next_offset[middle] != end:
            continue
        n_merges += 1
        next_offset[start], next_offset[middle] = end, -1
        if start > 0:
            push_candidate(prev_offset[start], start, end)
        if end < n_bytes:
            prev_offset[end] = start
            push_candidate(start, end, next_offset[end])
    return n_bytes - n_merges


class _TokenCountCache(dict):
    """Lazily computed token counts, keyed by piece. The cache is cleared when full."""

    def __init__(self, ranks: MergeRanks):
        self.ranks = ranks

    def __missing__(self, piece: str) -> int:
        count = count_bpe_tokens(piece.encode(), self.ranks)
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = count
        return count


def make_token_counter(rules: MergeRules) -> Callable[[str], int]:
    """Return a function that counts the tokens in a text, caching counts by piece."""
    cache = _TokenCountCache(rules.ranks)
    longest_first = sorted(rules.special_tokens, key=len, reverse=True)
    special_token_pattern = regex.compile(
        "|".join(map(regex.escape, longest_first)) or "(?!)"
    )

    def count(text: str) -> int:
        parts = special_token_pattern.split(text)
        part_counts = (sum(map(cache.__getitem__, pretokenize(part))) for part in parts)
        return sum(part_counts) + len(parts) - 1

    return count


def count_tokens(
    docs: DataFrame, rules: MergeRules, text_col: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column. Null or empty text counts as 0, and each special token as 1.

    No BOS or EOS token is added. Rows are counted independently without a shuffle, so duplicate
    rows get the same count and other columns have no effect.
    """
    return docs.withColumn(
        "n_tokens",
        rowwise_arrow_udf(make_token_counter(rules), "long")(whole_text(text_col)),
    )
