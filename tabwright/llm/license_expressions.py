"""Parse SPDX license expressions with the shunting-yard algorithm and resolve their category."""

import re
from typing import NamedTuple

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "unknown",
    "restricted",
)

# License families in each category, named by their SPDX identifier prefix.
_FAMILIES_BY_CATEGORY = {
    "public-domain": "cc0 unlicense 0bsd wtfpl public-domain",
    "permissive": "mit apache bsd isc zlib bsl psf python postgresql artistic cc-by",
    "weak-copyleft": "lgpl mpl epl cddl",
    "copyleft": "gpl agpl gfdl eupl odbl cc-by-sa",
    "restricted": "cc-by-nc cc-by-nd cc-by-nc-sa cc-by-nc-nd busl sspl all-rights-reserved",
}
_CATEGORY_BY_FAMILY = {
    name: category
    for category, names in _FAMILIES_BY_CATEGORY.items()
    for name in names.split()
}

# Linking exceptions, which relax copyleft to weak copyleft.
_LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "llvm-exception",
    "linux-syscall",
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(
    r"[ \t]*([()]|[a-z0-9]+(?:[.:-][a-z0-9]+)*\+?)", re.ASCII | re.IGNORECASE
)


class LicenseGrant(NamedTuple):
    """The least restrictive category a license statement allows, and the families it names."""

    terms: str
    families: frozenset[str]


def most_restrictive_category(*categories: str) -> str:
    """Return the effective category when all of the given categories apply."""
    return max(categories, key=LICENSE_CATEGORIES.index)


def get_license_grant(identifier: str) -> LicenseGrant:
    """Return the grant for a lower-case license identifier or family name."""
    matches = (
        f
        for f in _CATEGORY_BY_FAMILY
        if f"{identifier.rstrip('+')}-".startswith(f"{f}-")
    )
    family = max(matches, key=len, default="other")
    return LicenseGrant(_CATEGORY_BY_FAMILY.get(family, "unknown"), frozenset([family]))


def to_postfix(text: str, start: int = 0) -> list[str]:
    """Parse the expression at ``start`` into postfix order, raising ``ValueError`` if malformed.

    WITH binds tighter than AND, and AND tighter than OR. Parsing stops at the end of the line or at
    the first token that cannot continue the expression, such as prose or a comment terminator.
    """
    output = []
    operator_stack = []
    depth = 0
    needs_operand = True
    while match := _TOKEN_PATTERN.match(text, start):
        token, start = match[1].lower(), match.end()
        if needs_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif needs_operand and token != ")" and token not in _PRECEDENCE:
            output.append(token)
            needs_operand = False
        elif not needs_operand and token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            needs_operand = True
        elif not needs_operand and token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        else:
            break
    if needs_operand or depth:
        raise ValueError("the licence expression is incomplete")
    return output + operator_stack[::-1]


def evaluate(postfix: list[str]) -> LicenseGrant:
    """Evaluate a postfix license expression.

    OR takes the less restrictive operand's category, and AND the more restrictive. WITH applies an
    exception to its left operand.
    """
    stack: list[tuple[str, LicenseGrant]] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append((token, get_license_grant(token)))
            continue
        (right_token, right), (_, left) = stack.pop(), stack.pop()
        if token == "with":
            relaxes_copyleft = left.terms == "copyleft" and right_token.startswith(
                _LINKING_EXCEPTIONS
            )
            result = LicenseGrant(
                "weak-copyleft" if relaxes_copyleft else left.terms, left.families
            )
        else:
            looser, stricter = sorted(
                (left.terms, right.terms), key=LICENSE_CATEGORIES.index
            )
            result = LicenseGrant(
                looser if token == "or" else stricter, left.families | right.families
            )
        stack.append((token, result))
    return stack[0][1]
