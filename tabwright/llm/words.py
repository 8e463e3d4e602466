"""Word tokenization and multi-phrase matching."""

import re
import unicodedata
from collections.abc import Iterator, Mapping

import ahocorasick

Words = list[bytes]

_ASCII_SEPARATOR_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
# Match the Unicode punctuation, symbol and emoji blocks, or capture a kana or CJK ideograph.
_UNICODE_SEPARATOR_OR_CJK_PATTERN = re.compile(
    "[\x80-\xbf\u2000-\u2bff\u3000-\u303f\ufe00-\ufe0f\ufeff\U0001f000-\U0001faff]"
    "|([\u3040-\u30ff\u3400-\u9fff])"
)


def alphanumeric_words(text: str) -> Words:
    """Split text into UTF-8 runs of alphanumeric and non-ASCII characters, lowercasing A-Z."""
    return text.encode().lower().translate(_ASCII_SEPARATOR_TABLE).split()


def folded_words(text: str) -> Words:
    """Split text into NFKC-normalized, case-folded words, dropping punctuation.

    Each kana or CJK ideograph is treated as a separate word.
    """
    if not text.isascii():
        text = _UNICODE_SEPARATOR_OR_CJK_PATTERN.sub(
            r" \1 ", unicodedata.normalize("NFKC", text).casefold()
        )
    return alphanumeric_words(text)


class PhraseFinder:
    """An Aho-Corasick matcher for whole-word phrases, each mapped to a value."""

    def __init__(self, phrases: Mapping[tuple[bytes, ...], object]):
        self._values = [(len(words), value) for words, value in phrases.items()]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for phrase_id, words in enumerate(phrases):
            self._automaton.add_word(_join_padded(words), phrase_id)
        self._automaton.make_automaton()

    def find(self, words: Words) -> Iterator[tuple[int, object]]:
        """Yield the starting word index and value of every match, including overlapping ones."""
        if not self._values:
            return
        text = _join_padded(words)
        offset = 1
        words_read = 0
        for end, phrase_id in self._automaton.iter(text):
            words_read += text.count(" ", offset, end + 1)
            offset = end + 1
            phrase_length, value = self._values[phrase_id]
            yield words_read - phrase_length, value


def _join_padded(words: Words | tuple[bytes, ...]) -> str:
    # Decode as Latin-1 so the automaton sees one character per byte.
    return b" ".join([b"", *words, b""]).decode("latin-1")
