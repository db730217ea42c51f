"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwatch.llm import queries
from martwatch.llm.extraction import extract_main_text, main_text
from tests.building import make_df
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import with_conflicting_columns

FIRST_PARAGRAPH = "The harbour, which had been closed since autumn, opened again on Monday, and the first boats left at dawn."
SECOND_PARAGRAPH = "Fishermen, traders and visitors stood on the quay, where a small band played until noon."
NOISE = (
    "Lorem ipsum, dolor sit amet, consectetur, adipiscing elit, sed do eiusmod, tempor incididunt, ut labore. "
    * 6
)
STORY = f"<h1>Open again</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
STORY_TEXT = f"Open again\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
LINKS = "".join(
    f'<li><a href="/{number}">Another story, number {number}</a>'
    for number in range(30)
)

BOILERPLATE = [
    f"<nav><ul>{LINKS}</ul></nav>",
    f"<div><ul>{LINKS}</ul></div>",
    f"<aside><article><p>{NOISE}</p></article></aside>",
    f"<footer><p>{NOISE}</p></footer>",
    f'<div class="ad">{NOISE}</div>',
    f'<div id="cookieNotice"><p>{NOISE}</p></div>',
    f'<section id="comments"><h2>Replies</h2><article><p>{NOISE}</p><p>{NOISE}</p></article></section>',
    f'<ol class="commentlist"><li>{NOISE}</ol>',
    f'<div class="left-sidebar"><p>{NOISE}</p></div>',
    f'<div role="complementary"><p>{NOISE}</p></div>',
    f'<p style="display: none">{NOISE}</p>',
    f"<form><p>{NOISE}</p><input name=q><button>Go</button></form>",
    f'<script>var t = "</p><p>{NOISE}";</script><style>p {{ margin: 0 }}</style><!-- {NOISE} -->',
]


@pytest.mark.parametrize("container", ["article", "main", "div"])
@pytest.mark.parametrize("furniture", BOILERPLATE, ids=range(len(BOILERPLATE)))
def test_removes_boilerplate_around_and_inside_article(container, furniture):
    body = f"{furniture}<{container}>{STORY}{furniture}</{container}>{furniture}"
    assert (
        main_text(f"<html><head><title>Site</title></head><body>{body}") == STORY_TEXT
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>The site</h1><p>{NOISE}</p></header><div>{STORY}</div>",
        f"<article><header><h1>Open again</h1></header><section><p>{FIRST_PARAGRAPH}</section><section><p>{SECOND_PARAGRAPH}</article>",
        f'<body class="sidebar"><div class="has-sidebar"><form>{STORY}</form></div>',
        f'<div><h1>Open again</h1><div class="part"><p>{FIRST_PARAGRAPH}</p></div><div class="part"><p>{SECOND_PARAGRAPH}</p></div></div>',
        f"<div><p>Weather: fair</p></div><div><div>{STORY}</div></div><div><p>Page 1 of 1</p></div>",
        f"<table><tr><td><ul>{LINKS}</ul><td>{STORY}<tr><td>All rights reserved</table>",
        f"<article><h1>Open again</h1><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH[:20]}</b>{SECOND_PARAGRAPH[20:]}</div></span>",
        f"<div>Weather: fair</div><div><div>Open again</div><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div></div>",
        f"<div><div><p>Open again</p></div><div><p>{FIRST_PARAGRAPH}</p></div><div><p>{SECOND_PARAGRAPH}</p></div></div>",
        f"<main><header><h1>Open again</h1></header><p>{FIRST_PARAGRAPH}<br> <br>{SECOND_PARAGRAPH}</p></main>",
        f'<div class="c1"><p>We count visits.</p></div><div class="c2">{STORY}</div><div class="c3">Imprint</div>',
        f'<main><div><h1 id="social-life">Open again</h1></div><div class="text"><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div></main>',
        STORY,
    ],
    ids=range(13),
)
def test_extracts_article_from_varied_layouts(page):
    assert main_text(page) == STORY_TEXT


LONG_NOISE = f"<div><p>{NOISE}</p></div>" * 6
UNMARKED_BOILERPLATE = {
    "comments beside an article": f"<article>{STORY}</article><div><h3>Comments</h3>{LONG_NOISE}</div>",
    "counted comments": f"<div>{STORY}</div><div><h3>12 Kommentare</h3>{LONG_NOISE}</div>",
    "comments without a box": f"<div>{STORY}<h3>Comments (6)</h3>{LONG_NOISE}<h3>Leave a reply</h3>{NOISE}</div>",
    "comments in an article": f"<article>{STORY}<section><h2>Leave a reply</h2><p>{NOISE}</section></article>",
    "comments as articles": f"<main><article>{STORY}</article>{f'<article>{NOISE}</article>' * 3}</main>",
    "loose bylines": f"<div>{STORY}</div><div>{f'<div><b>jo</b> wrote:<p>{NOISE}</div>' * 6}</div>",
    "empty advert": f"<article><h1>Open again</h1><p>{FIRST_PARAGRAPH}<div>Advertisement</div><p>{SECOND_PARAGRAPH}</article>",
    "advert box": f"<article><h1>Open again</h1><p>{FIRST_PARAGRAPH}<div><i>Sponsored</i><p>{NOISE}</div><p>{SECOND_PARAGRAPH}</article>",
    "related links": f"<div><h1>Open again</h1><p>{FIRST_PARAGRAPH}<h3>Related</h3><ul>{LINKS}</ul><p>{SECOND_PARAGRAPH}</div>",
    "row of links": f"<article>{STORY}<p><a href=a>Share</a> | <a href=b>Mail</a> | <a href=c>Print</a></article>",
    "beside a wrapped article": f"<div><article>{STORY}</article></div><div>{LONG_NOISE}</div>",
    "beside the main part": f"<div role=main>{STORY}</div><div>{LONG_NOISE}</div>",
    "misleading class": f"<article class='post comments-open'>{STORY}</article><div class=comments>{NOISE}</div>",
}


@pytest.mark.parametrize("layout", UNMARKED_BOILERPLATE)
def test_removes_unmarked_boilerplate_even_if_longer_than_article(layout):
    assert main_text(UNMARKED_BOILERPLATE[layout]) == STORY_TEXT


@pytest.mark.parametrize("wrapper", ["<form>", "<div class=content-sidebar-wrap>"])
def test_untitled_page_keeps_content_wrapper_but_drops_boilerplate_container(wrapper):
    story = STORY.replace("h1", "h2")
    assert (
        main_text(f"{wrapper}<div>{story}</div><div class=sidebar>{NOISE}</div>")
        == STORY_TEXT
    )
    assert main_text(f"{wrapper}<h2>Our letter</h2><p>{NOISE}</p>") == ""


@pytest.mark.parametrize(
    "chapter",
    ["<h2>{}</h2><p>{}</p>", "<section><h2>{}</h2><p>{}</section>", "<li>{}<li>{}"],
)
def test_keeps_content_section_titled_comments(chapter):
    page = f"<article><h1>Comments</h1>{chapter.format('Comments', FIRST_PARAGRAPH)}{chapter.format('Strings', SECOND_PARAGRAPH)}"
    assert main_text(page).split("\n\n") == [
        "Comments",
        "Comments",
        FIRST_PARAGRAPH,
        "Strings",
        SECOND_PARAGRAPH,
    ]


def test_unmarked_posts_are_dropped_outside_article_and_kept_inside():
    posts = f'<div><div><a href="/jo">jo</a></div><p>{NOISE}</p></div>' * 3
    assert (
        main_text(f"<div>{STORY}</div><div><h3>3 replies</h3>{posts}</div>")
        == STORY_TEXT
    )
    assert (
        main_text(f"<article>{STORY}<div>{posts}</div></article>").count(NOISE.strip())
        == 3
    )


def test_preserves_block_order_link_text_and_short_lines():
    page = """<article>Lead<h2> A &amp;\n\tB </h2><p>S<i>ee</i> <a href="/x">this&#33;</a><br>now</p><p> </p>
        <ul><li>one<li>two</ul><table><tr><td>3<td>4</table><blockquote><p>&lt;p&gt;</blockquote>Tail &am</article>"""
    assert (
        main_text(page).replace("\n\n", "|")
        == "Lead|A & B|See this! now|one|two|3|4|<p>|Tail &am"
    )


def test_parses_long_and_deeply_nested_pages_without_truncation():
    assert main_text("<div>" * 20_000 + STORY) == STORY_TEXT
    assert (
        main_text(f"<p><b>{FIRST_PARAGRAPH}" * 20_000).count(FIRST_PARAGRAPH) == 20_000
    )
    assert main_text(STORY + "<div><h3>Related</h3>" * 20_000) == STORY_TEXT


HTML_FRAGMENTS = "< > </ <! <![ ]]> <!-- --> <? &# &#x110000; &#xD800; <p> </p> <li> <td> <a <a> </a> <nav> <title>".split()
HTML_FRAGMENTS += [
    "<h1>",
    "<h2>",
    "<div>",
    "</div>",
    "<form>",
    "<main>",
    "Comments",
    "Related",
]


@settings(deadline=None, max_examples=1000, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *HTML_FRAGMENTS,
                *' x"=',
                "</body>",
                "<div class=ad>",
                "<article>",
                "<svg/>",
                "<tr>",
            ]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert all(
        block == " ".join(block.split())
        for block in text.encode().decode().split("\n\n")
    )


def test_handles_edge_case_rows_and_preserves_other_columns(spark):
    pages = make_df(
        spark,
        "html string, text int",
        [(None,), ("",), (BOILERPLATE[0] + BOILERPLATE[4],), (STORY,), (STORY,)],
    )
    extracted = extract_main_text(with_conflicting_columns(pages))
    assert (
        collect_rows(extracted, "text", "block")
        == [("", "block")] * 3 + [(STORY_TEXT, "block")] * 2
    )
    assert extract_main_text(pages.limit(0)).count() == 0


def test_job_extracts_article_from_each_sample_page(spark, data_root):
    def build_expected_row(page):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        return page["page_id"], page["url"], text, len(text)

    pages = pq.read_table(f"{data_root}/sf0.1/pages.parquet").to_pylist()
    assert_rows_equal(
        collect_rows(queries.page_texts(spark, f"{data_root}/sf0.1")),
        map(build_expected_row, pages),
    )
