"""Tests for parsing HTML into text blocks. Pages are synthetic and often deliberately malformed."""

import html
import sys

import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimloom.llm.markup import parse_attributes, link_target, parse_page, unescape


def text_strategy(*fragments):
    return st.lists(st.sampled_from(fragments), max_size=12).map("".join)


def texts(page):
    return [block.text for block in parse_page(page).blocks]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("a<script>x = '</p></scripts>'</SCRIPT >b", ["ab"]),
        ("a<style title='>'>p {}</style>b", ["ab"]),
        ("a<svg/>b<p>c", ["ab", "c"]),
        ("a<titles>b</titles>", ["ab"]),
        ("a<script>never closed<p>b", ["a"]),
        ("a<!-- <script> -->b", ["ab"]),
        ("<ul><li>a<li>b</ul>c</div></body>d", ["a", "b", "c", "d"]),
    ],
)
def test_extracts_only_visible_text(page, expected):
    assert texts(page) == expected


def test_uses_first_non_empty_title():
    page = parse_page("<title></title><TITLE> a\n&amp; <b> </title><title>c</title>")
    assert (page.title, page.blocks) == ("a & <b>", [])


def test_end_tag_closes_nested_elements():
    page = parse_page("<div><section><p>a</div>b")
    assert [page.elements[block.element].tag for block in page.blocks] == ["p", "body"]


def test_collapses_unicode_whitespace_to_single_space():
    for space in filter(str.isspace, map(chr, range(sys.maxunicode + 1))):
        assert texts(f"{space}a{space}b<p>c{space * 2}d{space}") == ["a b", "c d"]


@given(text_strategy("&amp;", "&", "amp;", "lt;", "&lt", "&#65;", "&#x41", "é", " "))
def test_decodes_html_entities_once(text):
    assert unescape(text) == html.unescape(text)


@given(text_strategy("href", " HREF", " data-href", "=", "'", '"', " ", "/x", "&amp;"))
def test_link_target_returns_href_attribute(raw_attributes):
    assert link_target(raw_attributes) == parse_attributes(raw_attributes).get(
        "href", ""
    )
