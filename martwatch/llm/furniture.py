"""Boilerplate removal for web pages, based on markup, section labels and comment thread structure."""

import re

from martwatch.llm.html_tree import (
    BOILERPLATE_WORDS,
    HEADING_TAGS,
    MAX_LINK_DENSITY,
    Block,
    Element,
    compute_element_stats,
    with_descendants,
)

# Labels for comments, ads and related links in English, German, French and Spanish. They must match an entire block.
_COMMENTS_LABEL = re.compile(
    r"(?:\d+ )?(?:(?:reader |user )?comments|leave a (?:comment|reply)|join the discussion|(?:leser)?kommentare"
    r"|commentaires|comentarios)(?: \(\d+\))?:?|\d+ (?:comment|reply|replies|responses?)",
    re.IGNORECASE,
)
_PROMOTION_LABEL = re.compile(
    r"(?:advertisement|sponsored(?: content| links)?|related(?: articles| posts| stories)?|read (?:more|next)"
    r"|most (?:popular|read)|share this(?: article| story)?|you (?:may|might) also like|anzeige|werbung"
    r"|mehr zum thema|publicité|à lire aussi|publicidad|artículos relacionados):?",
    re.IGNORECASE,
)
_LABEL_TAGS = HEADING_TAGS - {"h1"} | {"div", "p", "section"}
_BYLINE = re.compile(r"\b20\d\d\b|\d:\d\d|\bago\b|\b(?:says|wrote):$")

MAX_BYLINE_CHARS = 60
# A block is a menu if it has at least this many links and no more than a separator's worth of other text per link.
MIN_MENU_LINKS = 3
MAX_SEPARATOR_CHARS = 3


def _find_comment_threads(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Find elements outside any article that consist of posts, each starting with a linked or dated byline."""

    def is_byline(block: Block) -> bool:
        is_candidate = (
            len(block.text) <= MAX_BYLINE_CHARS
            and block.element.tag not in HEADING_TAGS
            and not block.text.endswith(".")
        )
        return is_candidate and bool(block.link_length or _BYLINE.search(block.text))

    def is_post(element: Element) -> bool:
        return (
            element.tag in ("article", "div", "li")
            and len(element.span) > 1
            and is_byline(blocks[element.span[0]])
        )

    def is_thread(element: Element) -> bool:
        posts = list(filter(is_post, element.children))
        return (
            len(posts) > 1
            and element.length - sum(post.length for post in posts) <= MAX_BYLINE_CHARS
        )

    return {
        element
        for element in elements[1:]
        if not (element.article or element.holds_title) and is_thread(element)
    }


def _drop_boilerplate_by_markup(
    elements: list[Element], blocks: list[Block], wrappers: set[Element]
) -> list[Block]:
    """Drop blocks in forms, headers, comment threads and elements with a boilerplate class or id.

    The `wrappers` themselves are exempt from the form and class/id checks.
    """
    candidates = set(elements) - wrappers
    flagged = {
        candidate
        for candidate in candidates
        if candidate.tag == "form" or candidate.names & BOILERPLATE_WORDS
    }
    boilerplate = with_descendants(
        elements, flagged | _find_comment_threads(elements, blocks)
    )
    headers = {
        candidate
        for candidate in candidates
        if "header" in candidate.names and candidate.tag not in HEADING_TAGS
    }
    headers = with_descendants(
        elements, headers | {element for element in elements if element.tag == "header"}
    )
    # Keep headings in headers inside the content, since they contain the headline.
    boilerplate |= {
        element
        for element in headers
        if not (element.in_content and element.tag in HEADING_TAGS)
    }
    return [block for block in blocks if block.element not in boilerplate]


def _is_label(block: Block, *patterns: re.Pattern) -> bool:
    return block.element.tag in _LABEL_TAGS and any(
        pattern.fullmatch(block.text) for pattern in patterns
    )


def _get_label_scope(blocks: list[Block], label_idx: int) -> tuple[range, bool]:
    """Return the span of the label's nearest multi-block container, and whether it is a widget starting with the label."""
    element = blocks[label_idx].element
    while element.parent and len(element.span) == 1:
        element = element.parent
    is_widget = element.parent is not None and not (
        element.marked or element.holds_title
    )
    return element.span, is_widget and element.span.start == label_idx


def _find_comments_end(blocks: list[Block], label_idx: int) -> int:
    """Return the exclusive end index of a comment section: the end of its container or the next heading.

    If that heading continues the main text, the section is treated as content and `label_idx` is returned.
    """
    label, (scope, is_widget) = blocks[label_idx].element, _get_label_scope(
        blocks, label_idx
    )
    if label.tag not in HEADING_TAGS or blocks[label_idx].link_length:
        return (
            scope.stop
            if is_widget and not blocks[label_idx].link_length
            else label_idx + 1
        )
    for idx in range(
        scope.stop if is_widget else label_idx + 1,
        label.article.span.stop if label.article else scope.stop,
    ):
        tag = blocks[idx].element.tag
        if tag in HEADING_TAGS and tag <= label.tag:
            return (
                min(idx, scope.stop)
                if _is_label(blocks[idx], _COMMENTS_LABEL, _PROMOTION_LABEL)
                else label_idx
            )
    return scope.stop


def _find_promotion_end(blocks: list[Block], label_idx: int) -> int:
    """Return the exclusive end index of a promotion: a single-paragraph widget or the links following the label."""
    scope, is_widget = _get_label_scope(blocks, label_idx)
    if is_widget and len(scope) == 2:
        return scope.stop
    remaining = range(label_idx + 1, scope.stop)
    return next(
        (
            idx
            for idx in remaining
            if blocks[idx].link_length <= MAX_LINK_DENSITY * len(blocks[idx].text)
        ),
        scope.stop,
    )


def _drop_boilerplate_by_label(blocks: list[Block]) -> list[Block]:
    """Drop comment and promotion labels, the sections they introduce, and link menus."""
    content_blocks, skip_to = [], 0
    for idx, block in enumerate(blocks):
        if idx >= skip_to and _is_label(block, _COMMENTS_LABEL):
            skip_to = _find_comments_end(blocks, idx)
        elif idx >= skip_to and _is_label(block, _PROMOTION_LABEL):
            skip_to = _find_promotion_end(blocks, idx)
        is_menu = (
            block.links >= MIN_MENU_LINKS
            and len(block.text) - block.link_length < MAX_SEPARATOR_CHARS * block.links
        )
        if idx >= skip_to and not is_menu:
            content_blocks.append(block)
    return content_blocks


def remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Remove boilerplate and return the candidate content blocks.

    An element is kept regardless of its class or id if it contains the title and is the article or covers most of the
    page. If a page has no title and no blocks remain, filtering is retried with forms and content elements around its
    first heading also allowed as wrappers.
    """
    compute_element_stats(elements, blocks)
    root = elements[0]
    large_elements = {
        element for element in elements if 2 * element.length > root.length
    }
    title_containers = (element for element in elements if element.holds_title)
    wrappers = {
        element
        for element in title_containers
        if element in large_elements or element.tag == "article" or element.is_main
    }
    content_blocks = _drop_boilerplate_by_markup(elements, blocks, wrappers)
    if not (content_blocks or root.holds_title):
        heading_idx = next(
            (
                idx
                for idx, block in enumerate(blocks)
                if block.element.tag in HEADING_TAGS
            ),
            -1,
        )
        ancestors = (
            node
            for node in large_elements
            if heading_idx in node.span
            and node is not blocks[heading_idx].element.parent
        )
        content_blocks = _drop_boilerplate_by_markup(
            elements,
            blocks,
            {node for node in ancestors if node.marked or node.tag == "form"},
        )
    compute_element_stats(elements, content_blocks)
    return _drop_boilerplate_by_label(content_blocks)
