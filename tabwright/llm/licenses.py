"""License scanning: match notices and SPDX tags with a single automaton, then evaluate each tag."""

import re
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.columns import add_struct_fields, rowwise_arrow_udf, whole_text
from tabwright.llm.license_expressions import (
    LicenseGrant,
    evaluate,
    get_license_grant,
    most_restrictive_category,
    to_postfix,
)
from tabwright.llm.words import PhraseFinder, alphanumeric_words

# Names and well-known phrases of common licenses, mapped to their license family.
NOTICES = {
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license": "apache",
    "apache licence": "apache",
    "apache software license": "apache",
    "general public license": "gpl",
    "general public licence": "gpl",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "cc0": "cc0",
    "into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
ALLOWED_CATEGORIES = ("public-domain", "permissive")

_SPDX_TAG = "spdx license identifier"
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_TAG_SEPARATOR_PATTERN = re.compile(r"""[ \t:="']*""")
_FINDINGS_SCHEMA = """
    n_words long,
    notices array<struct<word: long, phrase: string, family: string, decisive: boolean>>,
    tags array<struct<word: long, postfix: array<string>, terms: string>>,
    families array<string>,
    terms string
"""


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    allowed_categories: Collection[str] = ALLOWED_CATEGORIES,
    text_col: str = "text",
) -> DataFrame:
    """Add license detection columns. Matching ignores case and punctuation between words.

    - ``n_words``: the word count. Positions below are zero-based word offsets.
    - ``notices``: every phrase match. A match nested in a longer one is not ``decisive``, such as
      "general public license" preceded by "lesser".
    - ``tags``: every ``SPDX-License-Identifier``. A malformed expression has a null ``postfix`` and
      the category "unknown".
    - ``families``: the sorted license families of the decisive notices and of the tags.
    - ``terms``: their most restrictive category, or null if no license is detected.
    - ``usable``: whether ``terms`` is in ``allowed_categories``; null if ``terms`` is null.

    Null or empty text has no words and no matches. Rows are scanned independently, with no shuffle.
    """
    phrases = {
        tuple(alphanumeric_words(phrase)): phrase for phrase in [*notices, _SPDX_TAG]
    }
    finder = PhraseFinder(
        {words: (len(words), phrase) for words, phrase in phrases.items()}
    )
    scan_udf = rowwise_arrow_udf(
        lambda text: _scan(text, finder, notices), _FINDINGS_SCHEMA
    )
    scanned = add_struct_fields(docs, scan_udf(whole_text(text_col)))
    return scanned.withColumn("usable", F.col("terms").isin(*allowed_categories))


def _scan(
    text: str, finder: PhraseFinder, family_by_phrase: Mapping[str, str]
) -> tuple:
    words = alphanumeric_words(text)
    spans = [
        (start, start + length, phrase)
        for start, (length, phrase) in finder.find(words)
    ]
    spans.sort(key=lambda span: (span[0], -span[1]))
    notices = []
    tags = []
    grants = []
    word_ends = []
    last_decisive_end = 0
    for start, end, phrase in spans:
        if phrase == _SPDX_TAG:
            word_ends = word_ends or [
                match.end() for match in _WORD_PATTERN.finditer(text)
            ]
            postfix, grant = _parse_spdx_tag(text, word_ends[end - 1])
            tags.append((start, postfix, grant.terms))
            grants.append(grant)
            continue
        family, is_decisive = family_by_phrase[phrase], end > last_decisive_end
        notices.append((start, phrase, family, is_decisive))
        if is_decisive:
            grants.append(
                LicenseGrant(get_license_grant(family).terms, frozenset([family]))
            )
            last_decisive_end = end
    families = sorted({family for grant in grants for family in grant.families})
    category = (
        most_restrictive_category(*(grant.terms for grant in grants))
        if grants
        else None
    )
    return len(words), notices, tags, families, category


def _parse_spdx_tag(text: str, tag_end: int) -> tuple[list[str] | None, LicenseGrant]:
    try:
        postfix = to_postfix(text, _TAG_SEPARATOR_PATTERN.match(text, tag_end).end())
    except ValueError:
        return None, LicenseGrant("unknown", frozenset())
    return postfix, evaluate(postfix)
