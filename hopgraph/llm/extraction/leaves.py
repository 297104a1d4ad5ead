"""Parse an HTML page into a sequence of leaves: the runs of text between block-level tags."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from html.parser import HTMLParser

# Block tags start a new text block, void tags never have content, and non-content tags are not rendered as text.
BLOCK_TAGS = frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table td th tr ul
    """.split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# The start tags that implicitly close an open element whose end tag was omitted.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# An element containing one of these tags is a page or article wrapper. Its names describe layout and topic more than
# the blocks inside it, so in a path they are prefixed with OUTER_PREFIX instead of a dot.
FRAMED_TAGS = ("h1", "main")
OUTER_PREFIX = "^"

_NAME_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
# Modifier classes such as "has-sidebar" or "tag-social" describe an element's neighbours or topic, not its role.
_MODIFIER_PATTERN = re.compile(
    r"(?:\b(?:has|with|no)|(?<!\S)(?:category|tag|topic))[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with the `words` of its class, id and role, its `parent`, and its enclosing block `container`."""

    tag: str
    words: tuple[str, ...]
    parent: Element | None
    container: Element | None
    depth: int
    is_seen: bool = True
    is_frame: bool = False

    def names(self) -> list[str]:
        """Return the names this element contributes to a tag path."""
        prefix = OUTER_PREFIX if self.is_frame else "."
        return (
            []
            if self.tag in ("", "html", "head", "body")
            else [self.tag, *(prefix + word for word in self.words)]
        )


@dataclass
class Leaf:
    """A block's whitespace-normalised text, the path common to all its text nodes, its element and its link density."""

    text: str
    path: frozenset[str]
    element: Element
    link_share: float


def parse_leaves(html: str, known: Container[str] | None = None) -> list[Leaf]:
    """Parse a page into leaves in document order, tolerating unbalanced tags and decoding character references.

    A path holds the names of all ancestors at any depth, restricted to `known` if given. In that case path size is
    bounded by the vocabulary, so the running time is linear in the page size regardless of nesting.
    """
    parser = _LeafParser(html)
    paths = {None: frozenset()}
    leaves = []
    for element in parser.elements:
        path = paths[element.parent]
        new_names = [
            name
            for name in element.names()
            if name not in path and (known is None or name in known)
        ]
        paths[element] = path.union(new_names) if new_names else path
    for text, parents, block, link_density in parser.runs:
        leaves.append(
            Leaf(
                text,
                frozenset.intersection(*(paths[parent] for parent in parents)),
                block,
                link_density,
            )
        )
    return leaves


def names_in(html: str) -> set[str]:
    """Return every name that can appear in the page's tag paths."""
    return {name for element in _LeafParser(html).elements for name in element.names()}


class _LeafParser(HTMLParser):
    """Parses a page into `elements` in document order, and text `runs` with the parents of their text nodes."""

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("", (), None, None, 0, is_frame=True)]
        self.runs: list[tuple[str, list[Element], Element, float]] = []
        self._open, self._blocks = self.elements.copy(), self.elements.copy()
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._holders: list[Element] = []
        self._n_link_characters = 0
        self._after_break = False
        # Browsers treat marked sections as comments, and some versions of HTMLParser fail on them.
        # Do not call close(), since it would emit a truncated final tag as text.
        self.feed(html.replace("<![", "<!-[") + "\n")
        self.end_leaf()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag == "br" and self._after_break:
            self.end_leaf()
            while tag in IMPLICITLY_CLOSED_BY.get(self._blocks[-1].tag, ()):
                self._close(self._blocks[-1].tag)
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag in VOID_TAGS:
            return
        parent = self._open[-1]
        container = self._blocks[-1]
        attributes = dict(attrs)
        is_visible = (
            parent.is_seen
            and tag not in NON_CONTENT_TAGS
            and not _is_hidden(attributes)
        )
        element = Element(
            tag, _words(attributes), parent, container, container.depth + 1, is_visible
        )
        self.elements.append(element)
        self._open.append(element)
        self._n_open[tag] += 1
        if tag in BLOCK_TAGS:
            self._blocks.append(element)
        while tag in FRAMED_TAGS and not element.is_frame:
            element.is_frame, element = True, element.parent

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_leaf()
        if self._n_open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_seen:
            return
        self._pieces.append(data)
        if stripped := data.strip():
            self._holders.append(self._open[-1])
            self._n_link_characters += len(stripped) if self._n_open["a"] else 0
            self._after_break = False

    def end_leaf(self) -> None:
        if self._holders:
            text = " ".join("".join(self._pieces).split())
            self.runs.append(
                (
                    text,
                    self._holders,
                    self._blocks[-1],
                    min(self._n_link_characters / len(text), 1),
                )
            )
        self._pieces, self._holders, self._n_link_characters, self._after_break = (
            [],
            [],
            0,
            False,
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` and any elements still open inside it."""
        while True:
            element = self._open.pop()
            self._n_open[element.tag] -= 1
            if element is self._blocks[-1]:
                self.end_leaf()
                self._blocks.pop()
            if element.tag == tag:
                return


def _words(attributes: dict[str, str | None]) -> tuple[str, ...]:
    attribute_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    )
    return tuple(
        word.lower()
        for word in _NAME_PATTERN.findall(_MODIFIER_PATTERN.sub("", attribute_text))
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
    )
