"""Parse HTML into a tree of block-level elements and a list of visible text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "address article aside caption center dd details dialog div dl dt fieldset figcaption figure footer form header "
    "hgroup hr legend li main menu nav ol section summary table tbody td tfoot th thead tr ul".split()
)
# Void elements and document structure tags (html, head, body).
EMPTY_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Maps each start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "a": {"a"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id tokens that identify an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe label menu nav noembed noframes noscript object script select "
    "style svg template textarea title video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert alert aside banner breadcrumb comment consent cookie copyright disclaimer discussion footer gdpr "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination paywall popup promo "
    "recommended related replies reply respond responses share sharing sidebar signup social sponsor subscribe teaser "
    "toolbar topbar widget".split()
)
# Boilerplate words that also match as substrings, e.g. in "commentlist".
_BOILERPLATE_STEM = re.compile(
    "advert|breadcrumb|comment(?!ary)|cookie|footer|menu|sidebar|sponsor"
)
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Class modifiers such as "has-sidebar", which describe the page rather than the element itself.
_QUALIFIER = re.compile(r"(?<![a-z])(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Text above this link density is treated as navigation rather than content.
MAX_LINK_DENSITY = 0.5


@dataclass(eq=False)
class Element:
    """An HTML element. Lengths are character counts over all text in its subtree."""

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    names: frozenset[str] = frozenset()
    hidden: bool = False
    linked: bool = False
    # The nearest enclosing block-level element and article; either may be the element itself.
    block: "Element | None" = None
    article: "Element | None" = None
    children: list["Element"] = field(default_factory=list)
    # Whether the element (`marked`) or an ancestor (`in_content`) is marked as content by its tag or attributes.
    marked: bool = False
    in_content: bool = False
    is_main: bool = False
    holds_title: bool = False
    # The index range of its blocks in the page's block list.
    span: range = range(0)
    length: int = 0
    link_length: int = 0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        return self.link_length / max(self.length, 1)

    def take_in(self, span: range, length: int, link_length: int) -> None:
        """Extend this element's span to cover `span` and add the lengths to its totals."""
        current_span = self.span or span
        self.span = range(
            min(current_span.start, span.start), max(current_span.stop, span.stop)
        )
        self.length += length
        self.link_length += link_length


@dataclass
class Block:
    """A contiguous run of text between block-level boundaries."""

    element: Element
    text: str
    link_length: int
    links: int


class Page(HTMLParser):
    """Parser that collects elements and visible blocks in document order, tolerating missing or unmatched end tags."""

    def __init__(self, html: str) -> None:
        super().__init__()
        root = Element("body")
        root.block = root
        self.elements, self.blocks = [root], []
        self._open, self._open_tags = [root], Counter()
        self._pieces = []
        self._line_start = 0
        self._link_length = 0
        self._links = 0
        self.feed(html)
        self.close()
        self._end_block()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, matching browser behaviour."""
        return self.parse_bogus_comment(start)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(
                    self._open[-1].block,
                    text,
                    min(self._link_length, len(text)),
                    self._links,
                )
            )
        self._pieces, self._line_start, self._link_length, self._links = [], 0, 0, 0

    def _break_line(self) -> None:
        """Treat a single `<br>` as whitespace and end the block on a second consecutive one."""
        if not self._open[-1].hidden:
            if not "".join(self._pieces[self._line_start :]).strip():
                self._end_block()
            self._line_start = len(self._pieces)
            self._pieces.append(" ")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._open[-1].hidden:
            self._end_block()
        if (
            tag in BLOCK_TAGS
            and self._open[-1].block.tag == "p"
            and self._open[-1].hidden == self._open[-1].block.hidden
        ):
            self.handle_endtag("p")
        while (
            current := self._open[-1].block if tag in BLOCK_TAGS else self._open[-1]
        ).tag in IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(current.tag)
        if tag == "br":
            self._break_line()
        if tag not in EMPTY_TAGS:
            self._open_element(tag, {name: value or "" for name, value in attrs})

    def _open_element(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        element = Element(
            tag, parent.block, hidden=parent.hidden or tag in BOILERPLATE_TAGS
        )
        if attributes:
            # A heading's id is a slug of its text, so it does not indicate the heading's role.
            name_attrs = (
                ("class",) if tag in HEADING_TAGS else ("class", "id", "itemprop")
            )
            attr_text = _QUALIFIER.sub(
                "", " ".join(attributes.get(name, "") for name in name_attrs)
            )
            tokens = [
                *_NAME_WORD.findall(attr_text),
                *_BOILERPLATE_STEM.findall(attr_text.lower()),
            ]
            element.classes, element.names = attributes.get("class", ""), frozenset(
                map(str.lower, tokens)
            )
            element.hidden |= bool(
                "hidden" in attributes
                or attributes.get("aria-hidden") == "true"
                or attributes.get("role") in BOILERPLATE_ROLES
                or _HIDING_STYLE.search(attributes.get("style", ""))
                or (
                    tag not in BLOCK_TAGS
                    and element.names & BOILERPLATE_WORDS
                    and not self._open_tags["code"]
                )
            )
        element.linked = parent.linked or (tag == "a" and "href" in attributes)
        element.block = element if tag in BLOCK_TAGS else parent.block
        element.article = element if tag == "article" else parent.article
        element.is_main = "main" in (tag, attributes.get("role"))
        element.marked = (
            tag == "article"
            or element.is_main
            or not element.names.isdisjoint(CONTENT_WORDS)
        )
        element.in_content = parent.in_content or parent.marked
        self._links += tag == "a" and element.linked and not element.hidden
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self.elements.append(element)
            parent.block.children.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag not in BLOCK_TAGS and self._open_tags[tag] and self._is_stale(tag):
            return
        while self._open_tags[tag]:
            if self._open[-1].tag in BLOCK_TAGS and not self._open[-1].hidden:
                self._end_block()
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                return

    def _is_stale(self, tag: str) -> bool:
        """Return whether an inline end tag would close a visible block element opened after its start tag."""
        current = self._open[-1]
        return current.tag in BLOCK_TAGS and not current.hidden and tag != "a"

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._pieces.append(data)
            self._link_length += len(data.strip()) if self._open[-1].linked else 0


def compute_element_stats(elements: list[Element], blocks: list[Block]) -> None:
    """Recompute each element's span and lengths from the `blocks` in its subtree, and propagate `holds_title`."""
    for element in elements:
        element.span, element.length, element.link_length = range(0), 0, 0
    for idx, block in enumerate(blocks):
        block.element.take_in(range(idx, idx + 1), len(block.text), block.link_length)
    for element in reversed(elements[1:]):
        if element.span:
            element.parent.take_in(element.span, element.length, element.link_length)
        element.parent.holds_title |= (
            element.holds_title or element.tag == "h1" or element.is_main
        )


def with_descendants(elements: list[Element], selected: set[Element]) -> set[Element]:
    for element in elements:
        if element.parent in selected:
            selected.add(element)
    return selected
