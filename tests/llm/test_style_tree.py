"""Tests for main-text extraction on synthetic sites with known article text."""

import html
import math
import random
import re

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    PAGE_SCHEMA,
    create_df_with_extra_columns,
    make_random_text,
)
from txnrisk.llm import queries
from txnrisk.llm.page_outline import parse_page
from txnrisk.llm.style_tree import build_style_tree, extract_main_text, outline_pages

# This markup has no semantic hints, so the article can only be identified by comparing pages.
UNMARKED = """<div><p>Welcome to the site of sites</div>
<div><h2>{title}</h2><p>{first}<p>Words that every article has<p>{second}
<div class=q7>Please tell your friends about us</div></div>
<div><div><p>{comment}</div></div>
<div><p>{legal}</p><address>Page {number}</address></div>"""

BOILERPLATE_HTML = """<body class="has-sidebar"><header><h1>Site</h1></header><div id=cookieNotice>{0}</div>
<div class="page-with-sidebar"><main><article>
<header><h1>The <a href=/>title</a></h1>By {1}</header>
<p>One&nbsp;&amp;
  <b>t</b>wo<br>three<div class="ad-slot">{2}</div><ul><li>four<li>five</ul><p hidden>{3}</p>
<ol><li><a href=a>{4}</a></ol></article><section><p>{5}</section>
<section id=comments><article><p>{6}</article></section></main><aside>{7}</aside></div>
<form><label>{8}</label></form><footer>{9}</footer>"""
FORM_WRAPPED_HTML = (
    "<form><div class=post-header><h1>Title</h1></div><p>Text<button>Go</button></form>"
)
SHORT_ARTICLE_HTML = "<article><h1>Hi</h1></article>"


def test_entropy_alone_detects_boilerplate_despite_duplicate_pages(spark):
    rng = random.Random(1)
    legal_text = make_random_text(rng, 300)
    rows = []
    expected = []
    for page_id in range(12):
        article_fields = {
            "title": make_random_text(rng, 4),
            "first": make_random_text(rng, 40),
            "second": make_random_text(rng, 40),
        }
        page = UNMARKED.format(
            legal=legal_text,
            comment=make_random_text(rng, 20),
            number=page_id,
            **article_fields,
        )
        num_copies = 200 if page_id == 0 else 1
        rows += [(page_id, f"http://One.example/{page_id}", page)] * num_copies
        text = "{title} {first} Words that every article has {second}".format(
            **article_fields
        )
        expected += [(page_id, text)] * num_copies
    rows.append((99, "https://two.example/", page))
    all_text = " ".join(re.sub("<[^>]*>", " ", page).split())

    extracted_df = extract_main_text(
        create_df_with_extra_columns(spark, rows, PAGE_SCHEMA)
    )
    assert_same_rows(
        extracted_df.select("page_id", "text"), [*expected, (99, all_text)]
    )


def test_style_tree_computes_content_and_presentation_entropy(spark):
    pages = [
        "<h1>a</h1><p>1",
        "<h1>a</h1><p>2",
        "<h1>b</h1><p>3<p>4",
        "<h1>b</h1><p>5<p>6",
    ]
    rows = [(n, "http://site.example", page) for n, page in enumerate(pages)]
    outlines_df = outline_pages(create_df_with_extra_columns(spark, rows, PAGE_SCHEMA))
    tree_pdf = build_style_tree(outlines_df).toPandas().set_index("label")
    assert set(tree_pdf.pages) == {4}
    assert tree_pdf.content_entropy[["h1", "p"]].tolist() == pytest.approx(
        [math.log(2), math.log(4)]
    )
    assert tree_pdf.presentation_entropy["body"] == pytest.approx(math.log(2))


def test_extraction_falls_back_to_markup_and_handles_edge_cases(spark):
    rng = random.Random(2)
    expected_text = "The title One & two three four five"
    semantic_pages = [
        BOILERPLATE_HTML.format(*(make_random_text(rng, 6) for _ in range(10)))
        for _ in range(4)
    ]
    long_text = make_random_text(rng, 100_000)
    cases = [
        ((n, "http://marked.example/", page), expected_text)
        for n, page in enumerate(semantic_pages)
    ]
    cases += [
        cases[0],
        ((None, None, semantic_pages[0]), expected_text),
        ((5, "no host", "😀 < b"), "😀 < b"),
    ]
    cases += [
        ((9, None, FORM_WRAPPED_HTML), "Title Text"),
        ((10, None, f"{SHORT_ARTICLE_HTML}<p>{long_text[:99]}"), "Hi"),
    ]
    cases += [((6, None, None), ""), ((7, "http://a.example", ""), "")]
    cases += [((8, "http://deep.example", "<div>" * 3_000 + long_text), long_text)]
    extracted_df = extract_main_text(
        create_df_with_extra_columns(spark, [row for row, _ in cases], PAGE_SCHEMA)
    )
    assert_same_rows(extracted_df, [(*row[:2], text, len(text)) for row, text in cases])
    assert extract_main_text(
        create_df_with_extra_columns(spark, [], PAGE_SCHEMA)
    ).isEmpty()


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            '<script>if (a < b) x = "</p>";</SCRIPT >a<!-- <p>b --><style>p{}</style>c',
            ["ac"],
        ),
        ('<p title="a > b">x &lt;p&gt; &#x263A;</b></div>y<p>z', ["x <p> ☺y", "z"]),
        ("<table><tr><td>a<td><i>b<tr><td>c</table>d", ["a", "b", "c", "d"]),
        ("<b><p>a</b>b</p>c<p cut", ["ab", "c"]),
        ("a<script>never closed", ["a"]),
    ],
)
def test_parses_malformed_html_like_a_browser(page, blocks):
    assert [text for _, text in parse_page(page).blocks] == blocks


def test_extracts_articles_from_sample_pages(spark, tables):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = queries.read_corpus_table(spark, tables, "pages").collect()
    extracted_df = queries.extract_page_texts(spark, tables).select("page_id", "text")
    assert_same_rows(
        extracted_df,
        [(page.page_id, extract_article_text(page.html)) for page in pages],
    )
