"""Parse delimited strings such as ``a;b;c`` and ``key:v1,v2;key:v3``.

Order, duplicates and empty tokens are preserved, nothing is trimmed, and null input returns null.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.functions.columns import ColumnOrName, as_column

# Captures an entry's second token and consumes the rest of the entry.
_PAIR_VALUE_PATTERN = ":([^;:]*)[^;]*"


def split_list(text: ColumnOrName, sep: str = ";") -> Column:
    """Split on a literal separator; an empty string yields one empty token."""
    return F.split(text, re.escape(sep))


def split_pairs(text: ColumnOrName, entry_sep: str = ";", kv_sep: str = ":") -> Column:
    """Split key-value entries into nested arrays, not a map: keys may repeat or lack a value."""
    return F.transform(
        split_list(text, entry_sep), lambda entry: split_list(entry, kv_sep)
    )


def pair_keys(pairs: ColumnOrName) -> Column:
    """Return the key (first token) of each entry."""
    return F.transform(pairs, lambda entry: entry[0])


def pair_values(pairs: ColumnOrName, value_sep: str | None = None) -> Column:
    """Return each entry's value (second token) where present, split on ``value_sep`` if given."""
    return _split_and_flatten(
        F.array_compact(F.transform(pairs, lambda entry: F.get(entry, 1))), value_sep
    )


def _split_and_flatten(values: Column, value_sep: str | None) -> Column:
    if value_sep is None:
        return values
    return F.flatten(F.transform(values, lambda value: split_list(value, value_sep)))


def count_members(tokens: ColumnOrName, allowed: ColumnOrName) -> Column:
    """Count the ``tokens`` that occur in ``allowed``, including duplicate tokens."""
    tokens = as_column(tokens)

    def count_matches(members: Column) -> Column:
        matches = F.filter(tokens, lambda token: F.array_contains(members, token))
        return F.when(members.isNotNull(), F.array_size(matches))

    # Bind ``allowed`` as a lambda argument so it is evaluated once per row, not once per token.
    return F.transform(F.array(allowed), count_matches)[0]


def category_match(categories: ColumnOrName, predictions: ColumnOrName) -> Column:
    """Count the delimited ``categories`` that are keys in the ``category:property`` predictions."""
    keys = F.transform(
        split_list(predictions), lambda entry: F.substring_index(entry, ":", 1)
    )
    return count_members(split_list(categories), keys)


def property_match(
    properties: ColumnOrName, predictions: ColumnOrName, value_sep: str | None = None
) -> Column:
    """Count the delimited ``properties`` that are values in the ``category:property`` predictions.

    A value such as ``p1,p2`` is treated as one token unless ``value_sep`` is given to split it.
    """
    values = F.regexp_extract_all(predictions, F.lit(_PAIR_VALUE_PATTERN))
    return count_members(split_list(properties), _split_and_flatten(values, value_sep))
