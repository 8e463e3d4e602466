"""Test token counts against the Hugging Face ``tokenizers`` library."""

import os

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabwright.llm import queries
from tabwright.llm.token_counts import (
    MergeRules,
    count_bpe_tokens,
    count_tokens,
    make_token_counter,
)
from tests.llm.support import make_documents_df, stored
from tests.support import values


def vocabulary_path(filename=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module")
def own_count():
    return make_token_counter(MergeRules.from_file(vocabulary_path()))


fragments = st.sampled_from(
    [" ", "\n", "\x1c", "\x85", "\xa0", "'s", "'LL", "aa", "<|endoftext|>"]
)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(fragments | st.text(max_size=6)).map("".join))
@example("a" * 50_001)
@example(" " * 5000 + "x")
@example("a\U000323b0b \U00010940c \U00010d4ad")
def test_counts_match_reference_tokenizer(own_count, library_count, text):
    assert own_count(text) == library_count(text)


def test_bpe_merges_by_lowest_rank_then_leftmost_position():
    assert (
        count_bpe_tokens(b"abcd", {(b"b", b"c"): 0, (b"a", b"b"): 1, (b"c", b"d"): 2})
        == 3
    )
    assert count_bpe_tokens(b"aaa", {(b"a", b"a"): 0, (b"aa", b"a"): 1}) == 1
    assert count_bpe_tokens(b"aaa", {(b"a", b"a"): 0, (b"a", b"aa"): 1}) == 2


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        MergeRules.from_file(vocabulary_path("word_bpe_49k.json"))


def test_null_and_empty_texts_have_no_tokens(spark):
    docs_df = make_documents_df(spark, [None, "", "ab<s>ab"])
    counts_df = count_tokens(docs_df, MergeRules({(b"a", b"b"): 0}, ("<s>",)))
    assert values(counts_df, "doc_id", "n_tokens") == [(0, 0), (1, 0), (2, 3)]


def test_report_counts_tokens_for_every_document(spark, data_dir, library_count):
    expected = [
        (
            doc.doc_id,
            len(doc.text.encode()),
            count := library_count(doc.text),
            count > 512,
        )
        for doc in stored(data_dir, "documents").itertuples()
    ]
    assert values(queries.token_counts(spark, data_dir)) == sorted(expected)
