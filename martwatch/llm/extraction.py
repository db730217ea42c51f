"""Extract the main content of web pages by scoring their DOM elements.

Each paragraph is scored by its length and comma count, and the score is propagated to its ancestors. An element's score
is discounted by its link density. The highest-scoring element is selected, along with siblings holding related content.
"""

import pyarrow as pa
from pyspark.sql import DataFrame

from martwatch.llm.batches import with_computed_columns
from martwatch.llm.furniture import remove_boilerplate
from martwatch.llm.html_tree import (
    HEADING_TAGS,
    MAX_LINK_DENSITY,
    PARAGRAPH_TAGS,
    Block,
    Element,
    Page,
    compute_element_stats,
    with_descendants,
)

FULL_PARAGRAPH_CHARS = 25
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score multiplier for paragraphs directly inside the headline's container. Short site taglines are not boosted.
HEADLINE_FACTOR = 3
MAX_TAGLINE_CHARS = 80
CONTENT_BONUS = 25
SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_SCORE = 10


def _propagate_block_scores(blocks: list[Block]) -> None:
    headline_parents = {
        block.element.parent
        for block in blocks
        if block.element.tag == "h1" and not block.link_length
    }
    for block in blocks:
        length = len(block.text)
        score = (
            min(length / FULL_PARAGRAPH_CHARS, 1)
            + sum(map(block.text.count, ",،、，"))
            + min(length // 100, 3)
        )
        element = block.element
        ancestor = element if element.children or not element.parent else element.parent
        if ancestor in headline_parents and length > MAX_TAGLINE_CHARS:
            ancestor.points += (HEADLINE_FACTOR - 1) * score
        for weight in ANCESTOR_WEIGHTS:
            if ancestor:
                ancestor.points += weight * score
                ancestor = ancestor.parent


def _score_element(element: Element) -> float:
    return (
        (element.points + CONTENT_BONUS * element.marked) * (1 - element.link_density)
        if element.points
        else 0.0
    )


def _find_candidates(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Return the candidate elements for the main content.

    Prefer the subtrees of articles with a headline, then of main sections, provided they contain a paragraph.
    Fall back to all elements.
    """

    def has_paragraph(element: Element) -> bool:
        tags = (blocks[idx].element.tag for idx in element.span)
        return element.link_density <= MAX_LINK_DENSITY and not all(
            tag in HEADING_TAGS for tag in tags
        )

    articles = (
        element
        for element in elements
        if element.tag == "article" and element.holds_title
    )
    main_sections = (element for element in elements if element.is_main)
    content_roots = set(filter(has_paragraph, articles)) or set(
        filter(has_paragraph, main_sections)
    )
    return with_descendants(elements, content_roots or {elements[0]})


def _select_best_container(candidates: list[Element]) -> Element:
    """Return the highest-scoring element (the first on a tie), expanded to its enclosing article and wrappers."""
    best = max(candidates, key=_score_element)
    best = best.article or best
    while best.parent and (
        best.parent.length == best.length
        or best.tag in ("blockquote", "dl", "ol", "ul")
    ):
        best = best.parent
    return best


def _should_include_sibling(
    sibling: Element, best: Element, candidates: set[Element]
) -> bool:
    """Check whether a sibling of `best` is its headline, a standalone paragraph, similar in markup, or high-scoring."""
    if sibling.tag in HEADING_TAGS or (sibling.holds_title and sibling.in_content):
        return sibling.span.start < best.span.start and not best.holds_title
    if sibling not in candidates or (best.article and sibling.tag != "article"):
        return False
    if sibling.tag in PARAGRAPH_TAGS:
        return sibling.link_density < MAX_LINK_DENSITY / 2
    if (sibling.tag, sibling.classes) == (best.tag, best.classes):
        both_wrap_paragraph = all(
            [child.tag for child in element.children] == ["p"]
            for element in (sibling, best)
        )
        if best.classes or best.tag == "section" or both_wrap_paragraph:
            return True
    return sibling.points * (1 - sibling.link_density) >= max(
        MIN_SIBLING_SCORE, SIBLING_SCORE_RATIO * _score_element(best)
    )


def main_text(html: str | None) -> str:
    """Return the text blocks of a page's main content, separated by blank lines."""
    page = Page((html or "").removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    elements = page.elements
    blocks = remove_boilerplate(page.elements, page.blocks)
    compute_element_stats(elements, blocks)
    _propagate_block_scores(blocks)
    candidates = _find_candidates(elements, blocks)
    best = _select_best_container(
        [element for element in elements if element in candidates]
    )
    siblings = best.parent.children if best.parent else [best]
    selected = {best} | {
        sibling
        for sibling in siblings
        if _should_include_sibling(sibling, best, candidates)
    }
    nav_elements = {
        element
        for element in with_descendants(elements, selected)
        if element.link_density > MAX_LINK_DENSITY
        and element.tag in ("body", "div", "ol", "section", "table", "ul")
        and (
            element is not best
            or element.length - element.link_length < FULL_PARAGRAPH_CHARS
        )
    }
    content_elements = selected - with_descendants(elements, nav_elements)
    return "\n\n".join(
        block.text for block in blocks if block.element in content_elements
    )


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Add a `text` column with the article text extracted from the full page in `html`.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are removed.
    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined in
    document order with two newlines. Null, empty or boilerplate-only pages yield an empty string. Malformed HTML is
    parsed on a best-effort basis, with no length or depth limit. Rows are processed independently, including duplicates.
    """

    def extract_batch(html_batch: pa.Array) -> list[pa.Array]:
        return [pa.array(map(main_text, html_batch.to_pylist()), pa.string())]

    return with_computed_columns(pages_df, "html", extract_batch, "text string")
