"""Test approximate matching against a dynamic programming edit distance reference."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm import queries
from tabwright.llm.decontamination import (
    ItemMatcher,
    MatchRule,
    find_best_match,
    drop_contaminated,
    find_contamination,
)
from tabwright.llm.tables import TABLES
from tabwright.llm.words import folded_words
from tests.llm.support import collect_by_id, make_documents_df, generate_text, stored
from tests.support import values


def reference_edit_distances(pattern, text):
    """Return the pattern's minimum edit distance to a substring ending at each ``text`` offset."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (text_char != pattern_char),
                )
            )
    return row


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    distances = reference_edit_distances(pattern, text)
    assert find_best_match(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=14), max_size=6), st.text("abc"), st.floats(0, 0.45)
)
def test_pigeonhole_filter_has_no_false_negatives(items, text, error_rate):
    rule = MatchRule(error_rate, passage_words=None, min_words=1)
    min_distances = [
        (n, min(reference_edit_distances(item, text)))
        for n, item in enumerate(items)
        if item
    ]
    expected = [
        (n, distance)
        for n, distance in min_distances
        if distance <= rule.budget(len(items[n]))
    ]
    matches = ItemMatcher(enumerate(map(" ".join, items)), rule).find(" ".join(text))
    assert [(item, distance) for item, _, distance, _ in matches] == expected


def test_any_13_gram_overlap_matches_item():
    item_words = [f"w{i}" for i in range(47)]
    matcher = ItemMatcher([(7, " ".join(item_words))], MatchRule())
    for start in range(len(item_words) - 12):
        assert matcher.find(" ".join(["x", *item_words[start : start + 13], "y"]))
        assert not matcher.find(" ".join(["x", *item_words[start : start + 12], "y"]))


def test_tokenization_ignores_case_unicode_form_and_punctuation():
    assert folded_words("“Straße”—ＣAFÉ, 漢字!") == folded_words("STRASSE café 漢 字")


def test_detects_edited_items_regardless_of_block_size(spark):
    first = generate_text(1, 30)
    second = generate_text(2, 30)
    items = [(1, first), (1, first), (None, second), (3, None), (4, ""), (5, "yes")]
    benchmark_df = spark.createDataFrame(items, TABLES["benchmark"])
    edited = "! ".join(
        "new" if n % 6 == 3 else w.upper() for n, w in enumerate(first.split())
    )
    docs_df = make_documents_df(
        spark, [None, "", "yes", f"a b {edited}", f"{second} {first} {first}"]
    )
    expected = [[], [], [], [(1, True, 5, 32)], [(None, True, 0, 30), (1, True, 0, 60)]]
    for block_bytes in (2**20, 120):
        actual = values(
            find_contamination(docs_df, benchmark_df, block_bytes=block_bytes),
            "doc_id",
            "leaks",
        )
        assert actual == list(enumerate(expected))
    assert values(drop_contaminated(docs_df, benchmark_df), "doc_id") == [0, 1, 2]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 5


def test_contamination_query_flags_documents_with_13_gram_overlap(spark, data_dir):
    def get_ngrams(text):
        words = folded_words(text)
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(*map(get_ngrams, stored(data_dir, "benchmark").text))
    docs = stored(data_dir, "documents").itertuples()
    expected = {
        doc.doc_id: bool(get_ngrams(doc.text) & benchmark_ngrams) for doc in docs
    }
    actual = collect_by_id(queries.benchmark_contamination(spark, data_dir))
    assert {doc_id: row.contaminated for doc_id, row in actual.items()} == expected
    assert any(expected.values())
