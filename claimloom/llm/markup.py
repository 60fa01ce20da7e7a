"""A lenient HTML parser that keeps only block elements and their text."""

import html as references
import re
from dataclasses import dataclass, field
from itertools import zip_longest

# More deeply nested elements are merged into their ancestor at this depth.
MAX_DEPTH = 48

# HTML tags, grouped by their effect on text flow.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section select
    summary table td th tr ul""".split()
)
_BREAK_TAGS = frozenset(("br", "hr"))
_NON_RENDERED_TAGS = "iframe noscript script style svg template textarea title".split()
# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

_ATTRIBUTE_LIST_PATTERN = r"""(?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+"""
# Matches a non-rendered element with its content, a tag, a comment or a declaration. Unclosed
# markup consumes the rest of the page.
_MARKUP_PATTERN = re.compile(
    rf"""<(?: (?ai: ({"|".join(_NON_RENDERED_TAGS)})) (?![^\s/>]) {_ATTRIBUTE_LIST_PATTERN} (?<!/) >?
                  ((?: [^<]++ | <(?! /(?ai:\1)\b ) )*+) (?: <[^>]*+>? )?
            | (/?) ([a-zA-Z][^\s/>]*+) ({_ATTRIBUTE_LIST_PATTERN}) >?
            | !--.*?(?:-->|\Z) | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Eight significant digits already exceed the maximum Unicode code point.
_NUMERIC_CHAR_REF_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """A block element. `parent` is an index into `Page.elements`, or -1 for the body itself."""

    tag: str
    attributes: str
    parent: int


@dataclass(slots=True)
class Block:
    """Text between two block boundaries. `linked` is the number of characters inside links."""

    element: int
    text: str
    linked: int


@dataclass(slots=True)
class Page:
    """A parsed page: elements and blocks in document order, the title, and raw link attributes."""

    elements: list[Element] = field(default_factory=lambda: [Element("body", "", -1)])
    blocks: list[Block] = field(default_factory=list)
    title: str = ""
    anchors: list[str] = field(default_factory=list)


def unescape(text: str) -> str:
    """Decode character references, including those over Python's integer conversion digit limit."""
    if "&" not in text:
        return text
    if text.count("&") == text.count("&amp;"):
        return text.replace("&amp;", "&")
    if "&#" in text:
        text = _NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", text)
    return references.unescape(text)


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Return a tag's attributes keyed by lowercase name, keeping the first of any duplicates."""
    matches = reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
    return {name.lower(): unescape("".join(value)) for name, *value in matches}


def link_target(raw_attributes: str) -> str:
    """Return the value of a tag's first `href` attribute, or an empty string if it has none."""
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE_PATTERN.findall(
        raw_attributes
    ):
        if name.lower() == "href":
            return unescape(double_quoted or single_quoted or unquoted)
    return ""


def parse_page(html: str) -> Page:
    """Parse any string as HTML, decoding character references and collapsing whitespace."""
    page = Page()
    open_elements, open_tags = [0], ["body"]
    text_buffer: list[str] = []
    link_chars = overflow_depth = 0
    in_link = False

    def flush_block() -> None:
        nonlocal link_chars
        if text := _normalize_whitespace("".join(text_buffer)):
            page.blocks.append(
                Block(open_elements[-1], text, min(link_chars, len(text)))
            )
        text_buffer.clear()
        link_chars = 0

    # Each run of text is followed by the capture groups of the markup that ends it.
    tokens = zip_longest(
        *[iter(_MARKUP_PATTERN.split(html))] * (1 + _MARKUP_PATTERN.groups)
    )
    for text, non_rendered_tag, content, closing_slash, tag, attributes in tokens:
        if text:
            text_buffer.append(unescape(text))
            if in_link:
                link_chars += len(text.strip())
        if not tag:
            if content and not page.title and non_rendered_tag.lower() == "title":
                page.title = _normalize_whitespace(unescape(content))
        elif (tag := tag.lower()) in BLOCK_TAGS:
            if text_buffer:
                flush_block()
            if closing_slash:
                in_link = False
                if overflow_depth:
                    overflow_depth -= 1
                else:
                    _close_element(open_elements, open_tags, tag)
            elif not _open_element(page, open_elements, open_tags, tag, attributes):
                overflow_depth += 1
        elif tag == "a":
            in_link = not closing_slash and "href" in attributes.lower()
            if in_link:
                page.anchors.append(attributes)
        elif tag in _BREAK_TAGS:
            text_buffer.append(" ")
    flush_block()
    return page


def _normalize_whitespace(text: str) -> str:
    # Fast path: space is the only printable whitespace character, so most texts need no splitting.
    if text.isprintable() and "  " not in text:
        return text.strip()
    return " ".join(text.split())


def _open_element(
    page: Page,
    open_elements: list[int],
    open_tags: list[str],
    tag: str,
    attributes: str,
) -> bool:
    tags_to_close = _IMPLICITLY_CLOSED_BY.get(tag, ())
    while open_tags[-1] == "p" or open_tags[-1] in tags_to_close:
        del open_elements[-1], open_tags[-1]
    if len(open_elements) >= MAX_DEPTH:
        return False
    page.elements.append(Element(tag, attributes, open_elements[-1]))
    open_elements.append(len(page.elements) - 1)
    open_tags.append(tag)
    return True


def _close_element(open_elements: list[int], open_tags: list[str], tag: str) -> None:
    if tag in open_tags:
        while open_tags.pop() != tag:
            open_elements.pop()
        open_elements.pop()
