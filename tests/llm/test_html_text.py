"""Tests for main-text extraction on synthetic pages with known article content."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbline.llm import jobs
from kerbline.llm.html_text import (
    window_text_lengths,
    extract_main_text,
    extract_page_text,
)
from kerbline.llm.markup import Line
from tests.compare import values
from tests.llm.samples import (
    pages,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

BLOCKS = ["A title", generate_text(60, 1), "Short.", generate_text(45, 2), "The end."]
TITLE, *PARAGRAPHS = [
    f"<h1>{BLOCKS[0]}</h1>",
    *(f"<p>{block}</p>" for block in BLOCKS[1:]),
]
BODY = TITLE + "".join(PARAGRAPHS)
MENU = "<ul>" + "<li><a href='/x?a>b'>Some section</a></li>" * 30 + "</ul>"
OTHER = generate_text(25, 3)
LONG_OTHER = generate_text(300, 4)
LAYOUTS = {
    "semantic": f"<header>{OTHER}</header><nav>{MENU}</nav><article>{BODY}</article><aside>{LONG_OTHER}</aside>",
    "text beside the article": f"<p>{LONG_OTHER}</p><article>{BODY}</article><p>{OTHER}</p>",
    "header in the article": f"<article><header>{TITLE}</header>{''.join(PARAGRAPHS)}<footer>Tags</footer></article>",
    "named boxes": f"<div id=cookieBar>{OTHER}</div><div class=post>{BODY}</div><div id=comments>{LONG_OTHER}",
    "meaningless names": f"<div class=a1>{OTHER}</div><div>{MENU}</div><div class=b2>{BODY}</div><div>{OTHER}</div>",
    "no names": f"<div>{MENU}</div><div>Sign in</div><div>{BODY}</div><div>All rights reserved</div>",
    "long reply": f"<div class=a1>{BODY}</div><div class=b2><div>{generate_text(200, 5)}</div><div>{OTHER}</div></div>",
    "headline apart": f"<div>{OTHER}</div><div class=a1>{TITLE}</div><div class=b2>{''.join(PARAGRAPHS)}</div>",
    "teaser": f"<div class=a1>{BODY}</div><div class=b2><article>{OTHER}</article></div>",
    "misnamed wrapper": f"<div class='page sidebar-left'><div class=b2>{OTHER}</div><div>{BODY}</div></div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>Weather: fine</tr></table>",
    "advert inside": f"<div>{TITLE}{PARAGRAPHS[0]}<div class=ad-slot>{OTHER}</div>{''.join(PARAGRAPHS[1:])}</div>",
    "a box per paragraph": "<article>"
    + "".join(f"<div><div>{block}</div></div>" for block in BLOCKS)
    + "</article>",
    "breaks": f"<div>{MENU}</div><div>{'<br> <br>'.join(BLOCKS)}</div>",
    "unclosed": f"<BODY class=sidebar><p class=notice>{OTHER}<DIV>"
    + "".join(f"<P><b>{block}" for block in BLOCKS),
    "form around all": f"<form><label>Search</label><input><div class=has-sidebar><main>{BODY}</main></div></form>",
    "scripts": f"<title>T</title><script>a='</p><!--'</script><!-- <p>{OTHER} --><style>p{{}}</style>{BODY}<script>x",
    "hidden": f"<div style='display: none'>{LONG_OTHER}</div><div>{BODY}<button>Like</button></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]) == "\n\n".join(BLOCKS)


def test_window_text_lengths_sums_over_sliding_window():
    assert window_text_lengths(
        [Line("ab"), Line(), Line(), Line(), Line("c"), Line("defg")], 3
    ) == [2, 0, 1, 5, 5, 4]


def test_decodes_html_entities_once_and_normalizes_whitespace():
    page = "<p> 1 &lt;b&gt; &amp;amp; 2 < 3\n\t&#233;&nbsp;in<i>line</i><br>next <a href=/x/>link</a> </p>"
    assert extract_page_text(page) == "1 <b> &amp; 2 < 3 é inline next link"


@pytest.mark.parametrize(
    "page", ["", "<html><body> </body>", f"<div>{MENU}</div><footer>{OTHER}</footer>"]
)
def test_page_without_article_returns_empty_text(page):
    assert extract_page_text(page) == ""


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "<b>x",
        "<a href='",
        "<!--",
        "<",
        "<script ",
        "</p>",
        '<p a=" c=',
        "<p><i>",
    ],
)
def test_repeated_malformed_markup_parses_in_linear_time(unit):
    assert isinstance(extract_page_text(unit * 50_000), str)


@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^>]*>|.", "".join(LAYOUTS.values()) + "&#<>='\"")
        )
    ).map("".join)
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(page):
    assert all(
        block == " ".join(block.split())
        for block in extract_page_text(page).split("\n\n")
    )


def test_extract_main_text_preserves_edge_case_rows(spark):
    oversized_entity = "&#" + "9" * 5000 + ";"
    input_pages = [
        (None, None, None),
        (1, "u", "plain"),
        (1, "u", "plain"),
        (2, None, f"<p>{OTHER}" * 5000),
    ]
    input_pages = with_conflicting_columns(
        pages(spark, [*input_pages, (3, "u", oversized_entity)]), "text"
    )
    expected = [
        (None, ""),
        (1, "plain"),
        (1, "plain"),
        (2, "\n\n".join([OTHER] * 5000)),
        (3, "\ufffd"),
    ]
    assert values(extract_main_text(input_pages), "page_id", "text") == expected
    assert extract_main_text(input_pages.limit(0)).collect() == []


def test_job_extracts_articles_from_sample_pages(spark, large_dir):
    expected = []
    for page in read_sample_rows(large_dir, "pages"):
        parts = re.split(
            r"<[^>]*>",
            re.search(r"<article>(.*?)(?:</article>|\Z)", page["html"], re.DOTALL)[1],
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert values(jobs.main_texts(spark, large_dir)) == sorted(expected)
