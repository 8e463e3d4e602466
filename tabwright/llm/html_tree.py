"""A lenient, linear-time HTML parser that hashes the subtree of every block element."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Tag names, grouped by their role in the HTML standard.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_CONTENTLESS_TAGS = frozenset(
    "area base br col embed head hr html img input link meta param source track wbr".split()
)
_LINE_BREAK_TAGS = ("br", "hr")
_UNRENDERED_TAGS = "script|style|title|textarea|noscript|template|iframe"
# The open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

# Every branch also matches at end of input, so unclosed markup is never scanned twice.
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
        | (?P<raw>{_UNRENDERED_TAGS})(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
        | (?P<ends>/?)(?P<tag>[a-z][^\s/>]*)
          (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
        | [!?/][^>]*(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


@dataclass(eq=False)
class Element:
    """An HTML element spanning ``pieces[start:end]`` of its page.

    The fields from ``digest`` onwards are populated only for block elements. The digest covers tags
    and text but not attributes, which often differ between pages that share a template.
    """

    tag: str
    attributes: str
    start: int
    end: int = 0
    digest: int | None = None
    chars: int = 0
    link_chars: int = 0
    paragraph_chars: int = 0
    parts: list[str] = field(default_factory=list)

    def holds(self, other: "Element") -> bool:
        """Return whether ``other`` is this element or is contained in it."""
        return self.start <= other.start and other.end <= self.end


class Page:
    """A page parsed into ``elements`` and decoded text ``pieces``, with ``None`` between blocks.

    Elements are in document order, starting with the root. Scripts, styles and comments are
    dropped. Unclosed elements are closed with their parent, and unmatched end tags are ignored.
    """

    def __init__(self, html: str):
        self.pieces: list[str | None] = []
        self.elements = [Element("", "", 0)]
        self._open = [self.elements[0]]
        self._block_depths = [0]
        self._depths_of = defaultdict(list, {"": [0]})
        position = 0
        for match in _MARKUP_PATTERN.finditer(html):
            if match.start() > position:
                self._text(html[position : match.start()])
            position = match.end()
            closing_slash, tag, attributes = match.group("ends", "tag", "attributes")
            if tag:
                self._tag(tag.lower(), attributes, bool(closing_slash))
        self._text(html[position:])
        self._close_down_to(0)

    def _text(self, raw_text: str) -> None:
        text = unescape(raw_text)
        block = self._open[self._block_depths[-1]]
        self.pieces.append(text)
        block.parts.append(text)
        num_chars = len(text.strip())
        block.chars += num_chars
        if self._depths_of["a"]:
            block.link_chars += num_chars
        else:
            block.paragraph_chars += num_chars

    def _tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        is_block = tag in _BLOCK_TAGS
        depths = self._depths_of[tag]
        if tag in _LINE_BREAK_TAGS or is_end_tag and tag == "p" and not depths:
            self.pieces.append(None)
        elif is_end_tag:
            if depths and (
                is_block or tag == "a" or depths[-1] > self._block_depths[-1]
            ):
                self._close_down_to(depths[-1])
        elif is_block or not (
            tag in _CONTENTLESS_TAGS or attributes.endswith("/") and tag != "a"
        ):
            if is_block:
                while self._open[
                    self._block_depths[-1]
                ].tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ("p",)):
                    self._close_down_to(self._block_depths[-1])
                self._block_depths.append(len(self._open))
                self.pieces.append(None)
            depths.append(len(self._open))
            self._open.append(Element(tag, attributes, len(self.pieces)))
            self.elements.append(self._open[-1])

    def _close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            element.end = len(self.pieces)
            self._depths_of[element.tag].pop()
            if self._block_depths[-1] == len(self._open):
                self._block_depths.pop()
                self._finish_block(element)

    def _finish_block(self, block: Element) -> None:
        content = b" ".join(f"{block.tag} {''.join(block.parts)}".encode().split())
        block.digest = xxh3_64_intdigest(content) >> 1
        self.pieces.append(None)
        if self._block_depths:
            parent = self._open[self._block_depths[-1]]
            parent.parts.append(f" {block.digest} ")
            parent.chars += block.chars
            parent.link_chars += block.link_chars
            if block.tag == "p":
                parent.paragraph_chars += block.paragraph_chars
