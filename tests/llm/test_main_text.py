"""All HTML pages in this file are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import plan_text, collect_dicts, collect_tuples
from tests.llm.helpers import SCHEMAS, generate_prose, stored_rows
from tickloom.llm import queries
from tickloom.llm.main_text import extract_main_text, main_text
from tickloom.sources.tables import create_local_dataframe

LINES = generate_prose(1, 216).split("\n")
BODY = "".join(f"<p>{line}</p>" for line in LINES)
ARTICLE = "\n".join(["Title", *LINES])
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(12))
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><p>{line}</p></div>" for line in generate_prose(2, 600).split("\n")
)
COMMENTS_WITH_AUTHORS = "".join(
    f"<div class=k><div>reader{n} wrote</div><p>{generate_prose(n, 70)}</p></div>"
    for n in range(9)
)
BODY_PARTS = "".join(f"<p>{line}</p>" for line in LINES[:-1]), f"<p>{LINES[-1]}</p>"
COOKIE_NOTICE = "We store your choices, as explained in our policy."
TAG_SOUP_TOKENS = "<p> </p> <div> </div> <h1> <article> <td> <li> <svg> <a> </a> <![x <!-- < > & &#x; text. </".split()

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU}</header><main><article><header><h1>Title</h1></header><div>{BODY}</div>"
    f"<aside>{COOKIE_NOTICE}</aside><footer>{COOKIE_NOTICE}</footer></article></main><footer>{COOKIE_NOTICE}</footer>",
    "opaque": f"<div class=c1>{MENU}</div><div class=c2><h1>Title</h1>{BODY}</div><div class=c3><p>{COOKIE_NOTICE}</p></div>",
    "bare": f"<div>{MENU}</div><div><div><h1>Title</h1>{BODY}{MENU}</div></div><div>{COOKIE_NOTICE}</div>",
    "bare_siblings": f"<div><p>{COOKIE_NOTICE}</p></div><div><h1>Title</h1>{BODY}</div><div><p>{COOKIE_NOTICE}</p></div>{COMMENTS}",
    "bare_siblings_without_h1": f"<div><p>{COOKIE_NOTICE}</p></div><div><h2>Title</h2>{BODY}</div><div><p>{COOKIE_NOTICE}</p></div>",
    "table": f"<table><tr><td>{MENU}<td><h1>Title</h1>{BODY}<td>{COOKIE_NOTICE}</table>",
    "line_breaks": f"<table><tr><td>{MENU}<td><b>Title</b><br>{'<br><br>'.join(LINES)}<td>{COOKIE_NOTICE}</table>",
    "divs_as_paragraphs": f"<div><h1>Title</h1>{BODY.replace('p>', 'div>')}</div><div>{COOKIE_NOTICE}</div>",
    "long_comments": f'<div class="post"><h1>Title</h1>{BODY}<div class="adSlot">{COOKIE_NOTICE}</div></div>'
    f'<div id="comments">{COMMENTS}</div>',
    "wrapped": f'<form><div class="has-sidebar"><h1>Title</h1>{BODY}<div class="sidebar">{COOKIE_NOTICE}</div></div></form>',
    "unmarked_comments": f"<article><h1>Title</h1>{BODY}<form><p>{COOKIE_NOTICE}</p></form><p hidden>{COOKIE_NOTICE}</p></article>"
    f"<div>{COMMENTS}</div>",
    "signed_comments": f"<div class=a><div class=b><h2>Title</h2>{BODY}</div><div class=c>{COMMENTS_WITH_AUTHORS}</div></div>",
    "signed_comments_in_article": f"<article><h1>Title</h1>{BODY}{COMMENTS_WITH_AUTHORS}</article>",
    "title_above_body": f"<div class=a><h1>Title</h1><div class=b>{BODY}</div></div><div class=c>{COOKIE_NOTICE}</div>",
    "own_header": f"<div class=a><header class=entry-header><h1>Title</h1></header><div class=b>{BODY}</div></div>",
    "split_by_advert": f"<div><h1>Title</h1><div>{BODY_PARTS[0]}</div><div class=x>Buy now</div><div>{BODY_PARTS[1]}</div>"
    f"</div><div>{COOKIE_NOTICE}</div>",
    "sections": f"<main><h1>Title</h1><section>{BODY_PARTS[0]}</section><section>{BODY_PARTS[1]}</section></main>",
    "teasers": f"<article><h1>Title</h1>{BODY}</article>"
    + f"<article><h3>More</h3><p>{COOKIE_NOTICE}</p></article>" * 3,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        main_text(
            f"<html><head><title>Tab</title></head><body>{LAYOUTS[layout]}</body></html>"
        )
        == ARTICLE
    )


def test_preserves_short_blocks_in_article():
    blocks = "<h2>Part</h2><ul><li>one<li>two</ul><blockquote>Said</blockquote>"
    blocks += "<table><tr><td>1<td>2</table><pre>x\n y</pre>"
    assert main_text(f"<div>{BODY}{blocks}</div>").split("\n") == [
        *LINES,
        "Part",
        "one",
        "two",
        "Said",
        "1",
        "2",
        "x y",
    ]


def test_handles_html_entities_whitespace_and_malformed_markup():
    page = '<script>var t="</p>"</script><p><b>A &amp;amp; b&#33;\n\t c<br>'
    page += "<p>in<i>line</i> <a href=x>link</a> 1 < 2<!-- no -->"
    assert main_text(page) == "A &amp; b! c\ninline link 1 < 2"


@given(st.lists(st.sampled_from(TAG_SOUP_TOKENS)))
def test_tag_soup_does_not_raise(tokens):
    assert "\n\n" not in main_text("".join(tokens))


def test_handles_long_and_deeply_nested_pages():
    assert main_text("<article>" + BODY * 3_000).count("\n") == 3_000 * len(LINES) - 1
    assert main_text("<div>" * 20_000 + "Deep." + "</span>" * 20_000) == "Deep."
    assert main_text("<p>a &#" + "9" * 5_000 + "; b") == "a \ufffd b"


def test_handles_nulls_empty_pages_duplicates_and_column_collisions(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{COOKIE_NOTICE}</nav>"),
        *[(None, "u", "Plain text.")] * 2,
    ]
    pages = create_local_dataframe(spark, rows, SCHEMAS["pages"]).withColumn(
        "text", F.lit(7)
    )
    result = extract_main_text(pages)
    assert (
        collect_tuples(result.select("text"), "page_id")
        == [("Plain text.",)] * 2 + [("",)] * 3
    )
    assert extract_main_text(pages.limit(0)).count() == 0
    assert "Exchange" not in plan_text(result)


def test_extracted_text_matches_article_element_for_stored_pages(spark, data_dir):
    results = {
        row["page_id"]: row
        for row in collect_dicts(queries.page_texts(spark, data_dir))
    }
    for page in stored_rows(data_dir, "pages"):
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]+>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert (
            results[page["page_id"]]["text"],
            results[page["page_id"]]["n_chars"],
        ) == (text, len(text))
