"""HTML reading and template removal. All pages are made up for the tests."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm import queries
from claimloom.llm.markup import parse_page
from claimloom.llm.style_tree import extract_main_text, build_site_style_tree
from claimloom.sources.tables import load_table
from tests.llm.corpus import sort_rows, with_conflicting_columns, generate_words

PAGES_SCHEMA = "page_id long, url string, html string"
FRAGMENTS = "<p>|</p>|<div a='|</div>|<a href>|<!--|<script>|&|<|>|x".split("|")


def generate_sentence(seed, word_count=30):
    return " ".join(generate_words(word_count, seed))


def extract(spark, rows):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "text", "site", "shape", "nodes"
    )
    return extract_main_text(pages_df).collect()


def make_page_without_markup_hints(seed):
    """Build a page whose boilerplate cannot be identified by tag or class name."""
    return f"""<div><p>Welcome to the one and only site about everything</p></div>
        <div><div><h2>Title {generate_sentence(seed, 3)}</h2><p>{generate_sentence(seed + 100)}</p></div>
             <div><p>{generate_sentence(7000, 80)}</p><p>Visitor number {seed}</p></div></div>
        <div>Copyright 20{seed:02d}, all rights reserved</div>"""


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a<b>b</b> <i>c<br>d<p>e", ["ab c d", "e"]),
        (
            "a &amp;lt; b&nbsp;&#233;&#x1F642; &bogus; 1 < 2",
            ["a &lt; b é🙂 &bogus; 1 < 2"],
        ),
        ('<SCRIPT>x="</p><p>"</Script>a<!-- <p>b -->c<style>p{}</style>', ["ac"]),
        ("<div title='a > b' data-x=\"<p>\">it's</div>", ["it's"]),
        ("<title>t</title><ul><li>a<li>b</ul></div>c<p class=", ["a", "b", "c"]),
        ("<div>" * 5000 + "deep" + "</div>" * 5000 + "out", ["deep", "out"]),
        ("&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", ["\ufffd A"]),
    ],
    ids=["inline", "references", "unshown", "quotes", "unclosed", "deep", "digits"],
)
def test_parses_blocks_from_edge_case_markup(markup, blocks):
    assert [block.text for block in parse_page(markup).blocks] == blocks


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_parser_accepts_arbitrary_markup(markup):
    page = parse_page(markup)
    assert all(
        block.text and block.element < len(page.elements) for block in page.blocks
    )


@pytest.mark.usefixtures("large_corpus")
def test_detects_site_template_from_entropy_alone(spark):
    rows = [
        (seed, f"http://Big.test/{seed}", make_page_without_markup_hints(seed))
        for seed in range(12)
    ]
    rows.append((99, "http://lonely.test/", make_page_without_markup_hints(99)))
    text_by_page = {row.page_id: row.text for row in extract(spark, rows)}
    assert "Welcome" in text_by_page.pop(99)
    assert text_by_page == {
        n: f"Title {generate_sentence(n, 3)} {generate_sentence(n + 100)}"
        for n in range(12)
    }


def test_style_tree_scores_presentation_and_content(spark):
    rows = [
        (
            n,
            "http://a.test/",
            f"<ol><li>Home</ol><main>{f'<p>{generate_sentence(n)}' * (n + 1)}</main>",
        )
        for n in range(9)
    ]
    tree = {
        row.label: row
        for row in build_site_style_tree(
            spark.createDataFrame(rows, PAGES_SCHEMA)
        ).collect()
    }
    assert (tree["main"].pages, tree["main"].presentation, tree["main"].content) == (
        9,
        1,
        1,
    )
    assert tree["ol"].presentation == pytest.approx(tree["ol"].content)
    assert tree["ol"].importance == pytest.approx(0.0458, abs=1e-4)


def test_removes_marked_boilerplate_even_if_it_varies_or_site_has_one_page(spark):
    def make_page(seed, wrapper):
        return f"""<form class="has-sidebar"><header><h1>{generate_sentence(seed + 1, 2)}</h1></header>
            <div class="cookieNotice">{generate_sentence(seed + 2)}</div>
            <{wrapper}><h1>Head</h1><p>{generate_sentence(seed, 300)} <a href=x>link</a>.</p>
              <div class="inline-ad">{generate_sentence(seed + 3)}</div><p hidden>secret</p>
              <ul><li>{generate_sentence(seed + 9, 2)}</li></ul></{wrapper}>
            <div><a href=1>{generate_sentence(seed + 4)}</a> | <a href=2>{generate_sentence(seed + 5)}</a></div>
            <section id="comments"><article><p>{generate_sentence(seed + 6, 200)}</p></article></section>
            <aside>{generate_sentence(seed + 7)}</aside></form><form><p>{generate_sentence(seed + 8)}</p></form>"""

    rows = [(n, "http://a.test/", make_page(n, "article")) for n in (0, 10, 20)]
    rows += [
        (30, "http://b.test/", make_page(30, "article")),
        (40, "http://c.test/", make_page(40, "div")),
    ]
    expected = {
        n: f"Head {generate_sentence(n, 300)} link. {generate_sentence(n + 9, 2)}"
        for n, _, _ in rows
    }
    assert {row.page_id: row.text for row in extract(spark, rows)} == expected


@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_removes_unmarked_sibling_comments_and_nested_notices(spark, wrapper):
    def make_page(seed):
        return f"""Skip to content<{wrapper} class="k"><h1>{generate_sentence(seed + 1, 3)}</h1>
            <p>{generate_sentence(seed, 100)}</p><div class="z"><p>Support us, it is worth it!</p></div>
            </{wrapper}><div class="q">{generate_sentence(seed + 2, 5)}</div>
            <{wrapper} class="k"><p>{generate_sentence(seed + 3)}</p></{wrapper}>
            <div class="r"><p>{generate_sentence(seed + 4)}</p></div>"""

    actual = extract(spark, [(n, "http://a.test/", make_page(n)) for n in (0, 10, 20)])
    for n, _, text in actual:
        assert (
            text
            == f"{generate_sentence(n + 1, 3)} {generate_sentence(n, 100)} {generate_sentence(n + 3)}"
        )


def test_handles_edge_case_and_duplicate_pages(spark):
    long_text = generate_sentence(1, 100_000)
    rows = [
        (1, "http://a.test/", None, ""),
        (2, "http://a.test/", "<nav>Only a menu</nav>", ""),
        (None, None, "no markup", "no markup"),
        (3, "nonsense", f"<p>{long_text}", long_text),
        *[(4, "http://copies.test/", "<p>The same page.</p>", "The same page.")] * 5,
    ]
    actual = extract(spark, [row[:3] for row in rows])
    assert sort_rows(actual) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in rows
    )
    assert extract(spark, []) == []


def test_handles_page_with_many_blocks_and_branches(spark):
    paragraphs = generate_words(40_000, seed=1)
    article = "".join(f"<p>{text}</p>" for text in paragraphs)
    comments = "".join(
        f"<div class=comment><p>{text}</div>" for text in generate_words(20_000, seed=2)
    )
    (actual,) = extract(
        spark, [(1, "http://a.test/", f"<article>{article}</article>{comments}")]
    )
    assert actual.text == " ".join(paragraphs)


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = {}
    for page in load_table(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page.page_id] = (text, len(text))
    actual = queries.page_main_text(spark, sample_dir).collect()
    assert {row.page_id: (row.text, row.n_chars) for row in actual} == expected
