"""Locate a page's main content and extract its text without site templates or other boilerplate."""

import re
from collections.abc import Container
from itertools import groupby

from tabwright.llm.html_tree import Element, Page

# Tags, and tokens in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related share sidebar social sponsor
    sponsored subscribe""".split()
)
# Classes with these prefixes are modifiers: "has-sidebar" does not mean the element is a sidebar.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display:\s*none|visibility:\s*hidden")
_NAME_TOKEN_PATTERN = re.compile("[a-z0-9]+")


class PageLayout:
    """A parsed page and its main content element, ``core``.

    The core is an explicit article or main element, or else the block with the most paragraph text.
    """

    def __init__(self, html: str):
        self.page = Page(html)
        self._root, *self._elements = self.page.elements
        self._furniture = self._outermost_furniture()
        candidates = [
            e
            for e in _exclude_subtrees(self._elements, self._furniture)
            if e.chars > e.link_chars
        ]
        articles = [e for e in candidates if e.tag == "article"] or [
            e for e in candidates if _has_main_role(e)
        ]
        if articles:
            self.core = self._scope = max(
                articles, key=lambda e: e.chars - e.link_chars
            )
            self._furniture -= {e for e in self._furniture if self._heads_article(e)}
        else:
            self.core = max([self._root, *candidates], key=lambda e: e.paragraph_chars)
            self._scope = self._root

    def subtrees(self) -> list[int]:
        """Return the sorted, distinct digests of the blocks that contain text."""
        return sorted({element.digest for element in self._elements if element.chars})

    def text(self, frequent: Container[int], constant: Container[int]) -> str:
        """Return the text left after boilerplate removal, one block per line.

        ``constant`` subtrees are removed everywhere, and ``frequent`` ones only outside the core.
        Elements marked up as boilerplate are also removed, as are link-dense blocks outside the core.
        """
        pieces, skip_until = list(self.page.pieces), 0
        for element in self._elements:
            if element.start < skip_until:
                continue
            outside_core = not (self.core.holds(element) or element.holds(self.core))
            is_template = (
                element.digest in constant
                or outside_core
                and element.digest in frequent
            )
            is_link_list = outside_core and element.link_chars > element.chars * 2 / 3
            if is_template or is_link_list or element in self._furniture:
                pieces[element.start : element.end] = [""] * (
                    element.end - element.start
                )
                skip_until = element.end
        groups = groupby(
            pieces[self._scope.start : self._scope.end], lambda piece: piece is None
        )
        blocks = (
            " ".join("".join(group).split())
            for is_break, group in groups
            if not is_break
        )
        return "\n".join(filter(None, blocks))

    def _outermost_furniture(self) -> set[Element]:
        """Return the outermost boilerplate elements, except content wrappers like page-wide forms."""
        main = next(filter(_has_main_role, self._elements), None)
        headline = next((e for e in reversed(self._elements) if e.tag == "h1"), None)
        half_page_chars = (self._root.chars - self._root.link_chars) / 2
        boilerplate, skip_until = set(), 0
        for element in self._elements:
            if element.start >= skip_until and _boilerplate_markers(element):
                has_most_text = (
                    element.tag != "header"
                    and element.chars - element.link_chars > half_page_chars
                )
                content = filter(None, (main, has_most_text and headline))
                if not any(map(element.holds, content)):
                    boilerplate.add(element)
                    skip_until = element.end
        return boilerplate

    def _heads_article(self, element: Element) -> bool:
        return self.core.holds(element) and _boilerplate_markers(element) == {"header"}


def _exclude_subtrees(elements: list[Element], excluded: set[Element]) -> list[Element]:
    remaining, skip_until = [], 0
    for element in elements:
        if element in excluded:
            skip_until = element.end
        elif element.start >= skip_until:
            remaining.append(element)
    return remaining


def _parse_attributes(element: Element) -> dict[str, str]:
    matches = _ATTRIBUTE_PATTERN.findall(element.attributes.lower())
    return {name: "".join(values) for name, *values in matches}


def _has_main_role(element: Element) -> bool:
    if element.tag == "main":
        return True
    return (
        "main" in element.attributes
        and _parse_attributes(element).get("role") == "main"
    )


def _boilerplate_markers(element: Element) -> set[str]:
    """Return the boilerplate markers found in an element's tag and attributes."""
    markers = {element.tag} & _BOILERPLATE_TAGS
    if element.attributes and element.tag != "body":
        attributes = _parse_attributes(element)
        names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        ).split()
        for name in names:
            if not name.startswith(_MODIFIER_PREFIXES):
                markers |= _BOILERPLATE_WORDS.intersection(
                    _NAME_TOKEN_PATTERN.findall(name)
                )
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        ):
            markers.add("hidden")
    return markers
