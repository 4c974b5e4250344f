"""Parse HTML into a tree of block elements whose leaves are blocks of visible text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML element categories: inline elements, void elements, elements with no readable text, and
# elements that implicitly close an open paragraph.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture"
    " q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea"
    " title video".split()
)
_PARAGRAPH_CLOSING_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure"
    " footer form header hr li main menu nav ol p pre section table td th tr ul".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_ROOT_TAGS = frozenset({"html", "head", "body"})
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")


@dataclass(slots=True)
class Node:
    """An element or text block. ``parent`` is the index of an earlier node, or -1 for the root."""

    parent: int
    tag: str
    classes: str = ""
    names: str = ""
    text: str = ""
    linked_chars: int = 0
    n_links: int = 0


def parse(html: str) -> tuple[list[Node], str]:
    """Return the nodes in document order and the page title. Like a browser, accepts any input."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    builder.end_block()
    return builder.nodes, " ".join(builder.title.split())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes, self.title = [Node(-1, "body")], ""
        # Stack of open elements: (tag, index of the node receiving its text, whether it is skipped).
        self._open = [("body", 0, False)]
        self._n_open = Counter()
        self._pieces = []
        self._links = []
        self._line_is_empty = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _ROOT_TAGS:
            return
        self._close_implied(tag)
        _, node_idx, is_skipped = self._open[-1]
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not is_skipped:
                self._break_line(ends_block=tag == "hr" or self._line_is_empty)
            return
        attributes = {name: value or "" for name, value in attrs}
        is_skipped = (
            is_skipped
            or tag in _SKIPPED_TAGS
            or (bool(attributes) and _is_hidden(attributes))
        )
        if not is_skipped and tag not in _INLINE_TAGS:
            self.end_block()
            names = " ".join(
                [attributes[name] for name in _NAMING_ATTRIBUTES if name in attributes]
            )
            self.nodes.append(Node(node_idx, tag, attributes.get("class", ""), names))
            node_idx = len(self.nodes) - 1
        self._open.append((tag, node_idx, is_skipped))
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag]:
            depth = len(self._open) - 1
            while self._open[depth][0] != tag:
                depth -= 1
            if self._open[depth - 1][1] != self._open[-1][1]:
                self.end_block()
            while len(self._open) > depth:
                self._n_open[self._open.pop()[0]] -= 1

    def handle_data(self, data: str) -> None:
        tag, _, is_skipped = self._open[-1]
        if not is_skipped:
            self._pieces.append(data)
            self._line_is_empty &= data.isspace()
            if self._n_open["a"]:
                self._links.append(len(data.strip()))
        elif tag == "title" and not self._n_open["svg"]:
            self.title += data

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i: int, j: int) -> int:
        """Skip line number tracking, which is unused and takes a significant part of parse time."""
        return j

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                # Count separators between links, such as " | ", as link text rather than prose.
                linked_chars = min(
                    sum(self._links) + 3 * len(self._links[1:]), len(text)
                )
                link_stats = {"linked_chars": linked_chars, "n_links": len(self._links)}
                self.nodes.append(
                    Node(self._open[-1][1], TEXT_TAG, text=text, **link_stats)
                )
            self._pieces, self._links = [], []

    def _break_line(self, ends_block: bool) -> None:
        """Treat a line break as a space. A second consecutive break ends the paragraph."""
        self._pieces.append(" ")
        self._line_is_empty = True
        if ends_block:
            self.end_block()

    def _close_implied(self, tag: str) -> None:
        """Close the open elements whose end tags are implied by this start tag."""
        if tag == "a":
            self.handle_endtag("a")
        elif tag in _PARAGRAPH_CLOSING_TAGS:
            self.handle_endtag("p")
            for sibling in _IMPLIED_END_TAGS.get(tag, ()):
                if sibling in (self._open[-1][0], self.nodes[self._open[-1][1]].tag):
                    self.handle_endtag(sibling)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )
