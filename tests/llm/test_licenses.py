"""Test license scanning against a brute-force search, and expressions against Python's parser."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm import queries
from tabwright.llm.license_expressions import evaluate, to_postfix
from tabwright.llm.licenses import scan_licenses
from tabwright.llm.words import PhraseFinder
from tests.llm.support import collect_by_id, make_documents_df, lower_ascii, stored
from tests.support import values

words = st.lists(st.sampled_from([b"a", b"b", b"ab", "é".encode()]), min_size=1)


@settings(deadline=None, database=None)
@given(st.sets(words.map(lambda phrase: tuple(phrase[:3]))), words)
def test_phrase_finder_returns_all_occurrences(phrases, text):
    expected = [
        (i, p)
        for p in phrases
        for i in range(len(text))
        if tuple(text[i : i + len(p)]) == p
    ]
    assert sorted(PhraseFinder({p: p for p in phrases}).find(text)) == sorted(expected)


license_expressions = st.recursive(
    st.sampled_from(["MIT", "BUSL"]),
    lambda inner: inner.map("({})".format)
    | st.tuples(inner, st.sampled_from(["and", "or"]), inner).map(" ".join),
)


@settings(deadline=None, database=None)
@given(license_expressions)
def test_expressions_follow_boolean_operator_precedence(expression):
    is_permissive = eval(expression, {"MIT": True, "BUSL": False})
    assert evaluate(to_postfix(expression)).terms == (
        "permissive" if is_permissive else "restricted"
    )


def test_with_has_highest_precedence_and_deep_nesting_parses():
    postfix = to_postfix("MIT AND GPL-2.0+ WITH Classpath-exception-2.0 */ or more")
    assert postfix == ["mit", "gpl-2.0+", "classpath-exception-2.0", "with", "and"]
    assert evaluate(postfix) == ("weak-copyleft", {"mit", "gpl"})
    assert to_postfix("(" * 5000 + "ISC" + ")" * 5000) == ["isc"]


@pytest.mark.parametrize(
    "expression", ["", "MIT OR", "(MIT", "AND MIT", "()", "MIT OR\nISC"]
)
def test_rejects_incomplete_expression(expression):
    with pytest.raises(ValueError, match="incomplete"):
        to_postfix(expression)


def test_scan_applies_most_restrictive_license(spark):
    cases = {
        None: ([], None, None),
        "": ([], None, None),
        "submit license": ([], None, None),
        "é // SPDX-License-Identifier: (GPL-3.0-only OR MIT)": (
            ["gpl", "mit"],
            "permissive",
            True,
        ),
        "SPDX-License-Identifier: MIT AND": ([], "unknown", False),
        "the GNU Lesser General\nPublic License": (["lgpl"], "weak-copyleft", False),
        "MIT-License; images: CC BY-NC 4.0": (["cc-by-nc", "mit"], "restricted", False),
    }
    scanned_df = scan_licenses(make_documents_df(spark, cases))
    actual = values(scanned_df, "doc_id", "families", "terms", "usable")
    assert [row[1:] for row in actual] == list(cases.values())


def test_report_matches_brute_force_search(spark, data_dir):
    labels = dict(zip(queries.BASE_NOTICES, ("mit", "apache", "gpl")))
    findings_by_id = collect_by_id(queries.license_findings(spark, data_dir))
    for doc in stored(data_dir, "documents").itertuples():
        tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(doc.text))
        ngrams = (
            (i, " ".join(tokens[i : i + n]))
            for n in (2, 3)
            for i in range(len(tokens) - n + 1)
        )
        matches = {i: labels[ngram] for i, ngram in ngrams if ngram in labels}
        bounds = min(matches, default=None), max(matches, default=None)
        row = findings_by_id.pop(doc.doc_id)
        assert row[1:6] == (
            len(tokens),
            len(matches),
            *bounds,
            ",".join(sorted({*matches.values()})),
        )
        assert {*matches.values()} <= {*row.labels.split(",")}
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
    assert not findings_by_id
