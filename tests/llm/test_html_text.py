"""Tests for HTML main text extraction. The inline pages are synthetic, and some are deliberately malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from packetloom.llm import queries
from packetloom.llm.html_text import extract_main_text, main_text
from tests.comparison import assert_same_rows
from tests.llm.corpus import generate_text
from tests.tables import frame

FIRST, SECOND, CHATTER = (
    " of the ".join(generate_text(seed, 20).split()) + "." for seed in range(3)
)
NAV_LINKS_HTML = (
    "<ul><li><a href='/'>Home</a><li><a href='/b'>All of the other pages</a></ul>"
)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            f"""<title>Site</title><script>var p = "</p>";</script><header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav>
            <div>{CHATTER}</div><main><article><header><h1><a href="/">A &amp; B</a></h1></header><p>{FIRST}
            <div class="adSlot">{CHATTER}</div>
            <p>So  <b>sho</b>rt&nbsp;\n&#233;<span hidden>no</span><br>too<br> <br>New
            <form><label>Mail</label></form><section id="comments"><article><p>{CHATTER}</article></section>
            <article>{CHATTER}</article><h2>More</h2>{NAV_LINKS_HTML}</article>
            <aside>{CHATTER}</aside></main><footer>{CHATTER}""",
            ["A & B", FIRST, "So short é too", "New"],
        ),
        (
            f"""<body class="has-sidebar"><div>Welcome</div>{NAV_LINKS_HTML}<div><h1>Title</h1><p>Lead.<p>{FIRST}<p>Between
            <p>{SECOND}<p>The end.</div><div><p>Follow us</div>{NAV_LINKS_HTML}<div>Imprint</div><div>&copy; {CHATTER}</div>""",
            ["Title", "Lead.", FIRST, "Between", SECOND, "The end."],
        ),
        (
            f"""<div class="x1">{CHATTER}</div><div class="x2"><h1>Title</h1><div>{FIRST}</div><div>The end.</div></div>
            <div class="x3"><div><p>{CHATTER}</div><div><p>{SECOND} {CHATTER}</div></div>""",
            ["Title", FIRST, "The end."],
        ),
        (
            f"<section><p>{FIRST}</section>{NAV_LINKS_HTML}<section><p>{SECOND}</section>",
            [FIRST, SECOND],
        ),
        (f"<p>{FIRST}<p class='cookie-notice'>{CHATTER}<p>{SECOND}", [FIRST, SECOND]),
        (
            f"<form><nav>{NAV_LINKS_HTML}</nav><main><p>See <a href='/'>this</a> page.</main></form>",
            ["See this page."],
        ),
        (
            "<p>1 &lt; 2<!-- <p>no --></b></div><![odd[ x ]]><p>&amp;amp;",
            ["1 < 2", "&amp;"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
        (f"<nav>{CHATTER}</nav>{NAV_LINKS_HTML}", []),
    ],
    ids=[
        "marked",
        "unmarked",
        "comments",
        "sections",
        "unclosed",
        "inside a form",
        "broken",
        "deep",
        "no content",
    ],
)
def test_main_text(page, blocks):
    assert main_text(page) == "\n".join(blocks)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ &# ; <p> <br> <a href> </a> <nav> <article> <h1> x é \n".split(
                " "
            )
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(parts):
    text = main_text("".join(parts))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_preserves_all_rows(spark):
    pages = [None, "", "<p>a", "<p>a", f"<p>{FIRST}" * 5_000]
    result = extract_main_text(
        frame(spark, "html STRING, TEXT INT", [(page, 1) for page in pages])
    )
    assert_same_rows(result, zip(pages, ["", "", "a", "a", "\n".join([FIRST] * 5_000)]))
    assert extract_main_text(frame(spark, "html STRING", [])).collect() == []


def test_extracts_article_text_from_sample_pages(spark, sample_data):
    def extract_article(page):
        article_html = re.search("<article>(.*?)</article>", page, re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("<p>", article_html)
        )
        return "\n".join(" ".join(words) for words in blocks if words)

    data_dir = str(sample_data / "sf0.1")
    pages = queries.read_corpus_table(spark, data_dir, "pages").collect()
    expected = [
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in pages
    ]
    assert_same_rows(queries.page_texts(spark, data_dir), expected)


@pytest.mark.parametrize(
    "wrapper",
    [
        '<form id="page">{}</form>',
        '<div class="content-sidebar-wrap">{}</div>',
        '<form><div id="side">{}',
    ],
)
@pytest.mark.parametrize("container", ["article", "div"])
def test_full_page_wrapper_is_not_treated_as_boilerplate(wrapper, container):
    article_text = " ".join(
        ["The ferry was late, and the people on the pier had to wait in the rain."] * 4
    )
    boilerplate = f'<div class="sidebar"><p>{article_text[:150]}</p></div><form><p>Sign up for our letter.</p></form>'
    page = wrapper.format(
        f"<{container}><h1>Ferry</h1><p>{article_text}</p></{container}>{boilerplate}"
    )
    assert main_text(page) == f"Ferry\n{article_text}"
    assert main_text(wrapper.format(boilerplate * 3)) == ""


def test_long_comment_section_with_heading_next_to_article_is_boilerplate():
    comments = (
        '<div id="comments"><h1>Comments</h1>'
        + "<p>I was on the pier too, and it was cold.</p>" * 20
    )
    assert (
        main_text(f"<div><h1>Ferry</h1><p>It was late.</p></div>{comments}</div>")
        == "Ferry\nIt was late."
    )
