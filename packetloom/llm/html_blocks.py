"""Parse HTML into text blocks, each annotated with its location in the page structure."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML element categories.
HEADINGS = _name_set("h1 h2 h3 h4 h5 h6")
TEXT_ELEMENTS = HEADINGS | _name_set(
    "p li dd dt blockquote pre td th caption figcaption"
)
_CONTAINERS = _name_set(
    "html body main article section div center nav header footer aside form menu dialog"
)
_BLOCKS = (
    TEXT_ELEMENTS
    | _CONTAINERS
    | _name_set("ul ol dl table tr hr figure address details summary fieldset legend")
)
_VOID = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_CONTENT_TAGS = _name_set(
    "title script style template noscript svg canvas iframe object video audio select textarea button"
)
_BOILERPLATE_TAGS = _name_set("nav header footer aside form menu dialog")
# Maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "a": ("a",),
}
# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = _name_set(
    "navigation banner contentinfo complementary search form dialog alertdialog alert menu"
)
_BOILERPLATE_WORDS = _name_set(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead topbar footer foot sidebar
    side aside widget cookie cookies consent gdpr notice banner popup modal ad ads advert adverts advertisement
    sponsor sponsored promo newsletter subscribe signup login share sharing social related recommended comment
    comments commentlist replies reply disqus copyright"""
)
# Class names with these prefixes describe a layout (e.g. "has-sidebar") or a topic, not the element itself.
_MODIFIER_WORDS = _name_set("has with without no tag category")
# Some sites wrap the whole page in a form, or in an element with a name like "content-sidebar-wrap".
_POSSIBLE_WRAPPERS = _name_set("div section form")
_MIN_WRAPPER_TEXT_LENGTH = 200
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Zone(IntEnum):
    """Page region inferred from the markup, ordered from least to most likely to be main content."""

    UNSEEN = 0
    FURNITURE = 1
    UNMARKED = 2
    MAIN = 3
    ARTICLE = 4


@dataclass(frozen=True, slots=True)
class Block:
    """A text block. ``container`` identifies its enclosing element, and ``layout`` that element's tag/class path."""

    text: str
    link_density: float
    zone: Zone
    tag: str
    container: int
    layout: int


@dataclass(frozen=True, slots=True)
class _Element:
    tag: str
    zone: Zone
    block_tag: str
    # (container, layout) IDs for this element's own text and for its nested blocks, respectively.
    place: tuple[int, int]
    inner_place: tuple[int, int]

    def block(self, text: str, link_density: float) -> Block:
        return Block(text, link_density, self.zone, self.block_tag, *self.place)


def _has_boilerplate_attributes(
    tag: str, attributes: dict[str, str], parent_zone: Zone
) -> bool:
    keywords = {tag} & _BOILERPLATE_TAGS
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        parts = [part.lower() for part in _NAME_PARTS.findall(name)]
        if _MODIFIER_WORDS.isdisjoint(parts[:-1]):
            keywords.update(_BOILERPLATE_WORDS.intersection(parts))
    if parent_zone > Zone.UNMARKED:
        # A header inside an article contains its title, so it is not boilerplate.
        keywords.discard("header")
    return bool(keywords) or attributes.get("role") in _BOILERPLATE_ROLES


def _classify_zone(tag: str, attributes: dict[str, str], parent_zone: Zone) -> Zone:
    if parent_zone == Zone.UNSEEN or tag in ("html", "body"):
        return parent_zone
    if (
        tag in _NON_CONTENT_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    ):
        return Zone.UNSEEN
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_zone, Zone.MAIN)
    if parent_zone == Zone.FURNITURE or _has_boilerplate_attributes(
        tag, attributes, parent_zone
    ):
        return Zone.FURNITURE
    if parent_zone == Zone.ARTICLE and tag == "article":
        # By HTML convention, a nested <article> is a user comment.
        return Zone.FURNITURE
    return (
        Zone.ARTICLE
        if tag == "article" or attributes.get("itemprop") == "articleBody"
        else parent_zone
    )


class _BlockParser(HTMLParser):
    def __init__(self, wrapper_ids: frozenset[int] = frozenset()):
        """Create a parser that ignores boilerplate markers on the containers in ``wrapper_ids``."""
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._unlabelled = wrapper_ids
        # Counts of non-link paragraph characters and <h1> tags: running, before each candidate wrapper, and inside it.
        self._prose = self._titles = 0
        self._before: dict[int, tuple[int, int]] = {}
        self._prose_beside_title: dict[int, int] = {}
        self._open = [_Element("", Zone.UNMARKED, "", (0, 0), (0, 0))]
        self._layouts: dict[tuple, int] = {}
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._containers = 0
        self._in_link = False
        self._owner = self._open[0]

    def read(self, html: str) -> _BlockParser:
        self.feed(html)
        self.close()
        self.end_block()
        while len(self._open) > 1:
            self._close(self._open[-1].tag)
        return self

    def wrappers(self) -> frozenset[int]:
        """Return the IDs of containers marked as boilerplate that contain an h1 and most of the paragraph text."""
        threshold = max(self._prose / 2, _MIN_WRAPPER_TEXT_LENGTH)
        return frozenset(
            container
            for container, length in self._prose_beside_title.items()
            if length > threshold
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self.end_block()
            self._close("p")
        if self._open[-1].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
            self._close(self._open[-1].tag)
        if tag == "br":
            self._line_break()
        elif tag not in _VOID:
            attributes = {name: value or "" for name, value in attrs}
            self._open.append(self._nested_element(tag, attributes))
            self._open_tags[tag] += 1
            self._titles += tag == "h1"
            if tag == "a":
                self._in_link = "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if (
            element.block_tag == "p"
            and element.zone != Zone.UNSEEN
            and not self._open_tags["a"]
        ):
            self._prose += len(data)
        if element.zone <= Zone.FURNITURE:
            self._note_furniture(element)
        elif self._pieces or not data.isspace():
            self._owner = self._owner if self._pieces else element
            self._pieces.append(data)
            if self._in_link and self._open_tags["a"]:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(self._owner.block(text, self._link_chars / len(text)))
        self._pieces, self._link_chars = [], 0

    def _nested_element(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._open[-1]
        inner_location = parent.inner_place
        if tag in _CONTAINERS:
            self._containers += 1
            layout = self._layouts.setdefault(
                (inner_location[1], tag, attributes.get("class")), self._containers
            )
            inner_location = self._containers, layout
        block_tag, location = (
            (tag, parent.inner_place)
            if tag in _BLOCKS
            else (parent.block_tag, parent.place)
        )
        zone = _classify_zone(tag, attributes, parent.zone)
        if zone == Zone.FURNITURE and tag in _POSSIBLE_WRAPPERS:
            self._before[self._containers] = self._prose, self._titles
            zone = parent.zone if self._containers in self._unlabelled else zone
        return _Element(tag, zone, block_tag, location, inner_location)

    def _note_furniture(self, element: _Element) -> None:
        """Emit one empty placeholder block per run of boilerplate, which is only needed to classify its neighbours."""
        if element.zone == Zone.FURNITURE and not (
            self.blocks and self.blocks[-1].zone == Zone.FURNITURE
        ):
            self.blocks.append(element.block("", 0.0))

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as a block boundary."""
        while self._pieces and self._pieces[-1].isspace():
            if self._pieces.pop() == "\N{LINE SEPARATOR}":
                self.end_block()
        if self._pieces:
            self._pieces.append("\N{LINE SEPARATOR}")

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and its unclosed descendants. Unmatched end tags are ignored."""
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            element = self._open.pop()
            closed_tag = element.tag
            container = element.inner_place[0]
            self._open_tags[closed_tag] -= 1
            if closed_tag in _POSSIBLE_WRAPPERS and container in self._before:
                chars_before, titles_before = self._before.pop(container)
                self._prose_beside_title[container] = (self._prose - chars_before) * (
                    self._titles > titles_before
                )


def parse_blocks(html: str) -> list[Block]:
    """Return the text blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser().read(html)
    has_article = any(
        block.zone > Zone.UNMARKED or block.tag == "h1" and block.text
        for block in parser.blocks
    )
    if not has_article and (wrapper_ids := parser.wrappers()):
        parser = _BlockParser(wrapper_ids).read(html)
    return parser.blocks
