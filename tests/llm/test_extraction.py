"""Test main text extraction on synthetic pages, including deliberately malformed HTML."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from panelrisk.llm import jobs
from panelrisk.llm.extraction import Page, extract_main_text
from panelrisk.sources.tables import create_small_dataframe

ARTICLE_TEXT = " ".join(["Rain fell on the harbour all night."] * 9)
BOILERPLATE_TEXT = "I disagree with every word of this. " * 60
MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>News</a><li><a href=/c>Help</a></ul>"
BODY = f"<h1>Storm</h1><p>{ARTICLE_TEXT}<p>It passed."
EXPECTED_TEXT = f"Storm {ARTICLE_TEXT} It passed."
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{BODY}</article><footer>{BOILERPLATE_TEXT}</footer>",
    "named": f"<div id=cookieNotice>Accept</div><div class=post>{BODY}</div><div class=side-bar>{BOILERPLATE_TEXT}</div>",
    "comments": f"<main><article>{BODY}<div id=comments><article><p>{BOILERPLATE_TEXT}</article></div></article></main>",
    "unnamed": f"<div>{MENU}</div><div>{BODY}</div><div>Imprint</div>",
    "unnamed talk": f"<div><h1>Site</h1></div><main><div>{BODY}</div><div><div>{ARTICLE_TEXT[:200]}</div></div></main>",
    "talk beside": f"<div><h1>Storm</h1><div class=a><p>{ARTICLE_TEXT}<p>It passed.</div><div class=b>{ARTICLE_TEXT * 2}</div></div>",
    "sections": f"<div><h1>Storm</h1><section><p>{ARTICLE_TEXT}</section><section><p>It passed.</section></div><p>Imprint",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td>Imprint</table>",
    "wrapped": f"<form><div class='layout-sidebar'><div class='post has-comments'>{BODY}</div></div></form>",
    "own header": f"<article><header><h1>Storm</h1></header><div><p>{ARTICLE_TEXT}</div><div><p>It passed.</div></article>",
    "headline outside": f"<div><h1>Storm</h1><div class=content><p>{ARTICLE_TEXT}<p>It passed.</div></div>",
    "interrupted": (
        f"<article><h1>Storm</h1><div class='ad ad-3'>Buy</div><p>{ARTICLE_TEXT}<script>x='</p>'</script></p>{MENU}"
        "<!-- <p>no --><p hidden>no<form>Email <input></form><p>It<br>pass<b>ed</b>.</article>"
    ),
    "cut short": f"<html><head><title>Storm</title><style>p{{}}</style><body><article>{BODY}<a href='/ne",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert Page(LAYOUTS[layout]).main_text([]) == EXPECTED_TEXT


def test_generic_template_path_does_not_override_article_element():
    assert (
        Page(f"<div>Welcome</div>{LAYOUTS['semantic']}").main_text(["body>div", "body"])
        == EXPECTED_TEXT
    )


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = "<p> a &amp;lt; b\n\t&#233;&#x41; &lt;p&gt; 1 < 2</p><p></p><p><a href=x>only a link</a></p>AT&T"
    assert Page(page).main_text([]) == "a &lt; b éA <p> 1 < 2 only a link AT&T"


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>&/'\" x",
                "<![",
                "<!--",
                "<p>",
                "</p>",
                "<div ",
                "</div>",
                "<a>",
                "<li>",
                "&#",
            ]
        )
    )
)
def test_parser_handles_malformed_markup(fragments):
    text = Page("".join(fragments)).main_text(["body>div"])
    assert text == " ".join(text.split())


def test_extraction_prefers_host_template_and_handles_edge_cases(spark, strained):
    def build_page(page_id: int, article: str, comments: str) -> str:
        return f"<div class='k{page_id} x'><p>{article}</div><div class=y><p>{comments}</div>"

    misleading_page = build_page(9, "Brief.", BOILERPLATE_TEXT)
    cases = [
        *(
            (
                f"https://News.example/{page_id}",
                build_page(page_id, ARTICLE_TEXT, "Nice."),
                ARTICLE_TEXT,
            )
            for page_id in (1, 2, 3, 3)
        ),
        ("http://news.example:80/9", misleading_page, "Brief."),
        ("http://news.example/other", LAYOUTS["semantic"], EXPECTED_TEXT),
        ("http://news.example/nothing", build_page(4, "", BOILERPLATE_TEXT), ""),
        (None, misleading_page, BOILERPLATE_TEXT.strip()),
        ("http://news.example/null", None, ""),
        ("not a url", f"<nav>{MENU}</nav>", ""),
        (
            "http://deep.example/",
            "<div>" * 20_000 + "<p>word " * 30_000,
            " ".join(["word"] * 30_000),
        ),
    ]
    pages_df = create_small_dataframe(
        strained, cases, "url STRING, html STRING, paths STRING"
    ).withColumn("text", lit(0))
    actual = extract_main_text(pages_df).collect()
    assert len(actual) == len(cases) and all(row.text == row.paths for row in actual)
    assert (
        extract_main_text(
            create_small_dataframe(spark, [], "url STRING, html STRING")
        ).collect()
        == []
    )


@pytest.mark.job(jobs.page_texts, "medium")
def test_page_texts_job_extracts_article_elements(run):
    rows = run.rows.merge(run.source("pages"), validate="1:1")
    assert len(rows) == len(run.source("pages"))
    for row in rows.itertuples():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
        assert row.n_chars == len(row.text)
