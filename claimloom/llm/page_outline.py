"""Extraction of the nodes, styles and text that a page contributes to a site style tree."""

import re
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from xxhash import xxh64_intdigest

from claimloom.llm.batches import make_text_udf
from claimloom.llm.markup import Element, Page, parse_attributes, parse_page

# Tags, ARIA roles and class or ID keywords that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement aside banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply share sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Tags that mark the article itself, most specific first.
ARTICLE_TAGS = ("article", "main")

# Markup cues for a node, respectively: boilerplate, outside the article, no signal, and plain
# prose inside an explicitly marked article.
FRAME, BESIDE, UNMARKED, PROSE = range(4)

# Layout containers are distinguished by position among siblings with the same label. Other
# siblings with the same label, such as paragraphs, are merged into one node.
_CONTAINER_TAGS = frozenset(("div", "section", "table", "td", "ul"))
_IDENTIFIER_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DIGITS_PATTERN = re.compile(r"\d+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_NODE_FIELDS = {
    "path": pa.list_(pa.int64()),
    "label": pa.string(),
    "cue": pa.int32(),
    "style": pa.int64(),
}
_BLOCK_FIELDS = {
    "node": pa.int64(),
    "text": pa.string(),
    "linked": pa.int32(),
    "place": pa.int32(),
    "repeats": pa.bool_(),
}
_OUTLINE_TYPE = pa.struct(
    {
        "nodes": pa.list_(pa.struct(_NODE_FIELDS)),
        "blocks": pa.list_(pa.struct(_BLOCK_FIELDS)),
    }
)


def extract_outline(html: Column | str) -> Column:
    """Return a struct column of a page's `nodes` and, in document order, its text `blocks`.

    A node's ID is a hash of the labels on its path, so it is stable across pages. Its `path`
    lists the node IDs from the body down to itself, and its `style` is a hash of its children's
    labels. A block's `place` is the index of its node in `nodes`, and `repeats` indicates
    whether it duplicates an earlier block of that node.
    """
    return make_text_udf(
        lambda pages: pa.array(
            map(_build_outline, map(parse_page, pages.to_pylist())), _OUTLINE_TYPE
        ),
        """nodes array<struct<path: array<long>, label: string, cue: int, style: long>>,
        blocks array<struct<node: long, text: string, linked: int, place: int, repeats: boolean>>
        """,
    )(html)


def _build_outline(page: Page) -> tuple[list[tuple], list[tuple]]:
    _wrap_loose_text(page)
    labels, paths = ["body"], [[0]]
    children: list[list[str]] = [[] for _ in page.elements]
    sibling_counts: Counter[tuple[int, str]] = Counter()
    for element in page.elements[1:]:
        label, _ = _classify_element(element.tag, element.attributes)
        children[element.parent].append(label)
        if element.tag in _CONTAINER_TAGS:
            sibling_counts[element.parent, label] += 1
            label = f"{label}[{sibling_counts[element.parent, label]}]"
        parent_path = paths[element.parent]
        labels.append(label)
        paths.append([*parent_path, _hash(label, parent_path[-1])])

    nodes = {}
    for path, label, cue, child_labels in zip(
        paths, labels, _compute_cues(page), children
    ):
        if path[-1] not in nodes:
            nodes[path[-1]] = (
                path,
                label,
                cue,
                _hash(" ".join(child_labels)) if child_labels else None,
            )
    node_indices = {node_id: index for index, node_id in enumerate(sorted(nodes))}
    blocks, seen = [], set()
    for block in page.blocks:
        node_id = paths[block.element][-1]
        content = node_id, block.text, block.linked
        blocks.append((*content, node_indices[node_id], content in seen))
        seen.add(content)
    return [nodes[node_id] for node_id in node_indices], blocks


def _wrap_loose_text(page: Page) -> None:
    """Wrap text between block elements in its own element, so that all text is in leaf nodes."""
    parents = {element.parent for element in page.elements}
    for block in page.blocks:
        if block.element in parents:
            page.elements.append(Element("#text", "", block.element))
            block.element = len(page.elements) - 1


def _hash(text: str, seed: int = 0) -> int:
    return xxh64_intdigest(text.encode(), seed) >> 1


@lru_cache(maxsize=4096)
def _classify_element(tag: str, raw_attributes: str) -> tuple[str, str]:
    """Return an element's label and semantic role. Labels omit digits, which vary across pages."""
    attributes = parse_attributes(raw_attributes)
    identifiers = f"{attributes.get('id', '')} {attributes.get('class', '')}"
    role = attributes.get("role", "").lower()
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    label = ".".join(
        [
            tag,
            *_DIGITS_PATTERN.sub(
                "", f"{identifiers} {role} {'hidden' * is_hidden}"
            ).split(),
        ]
    )
    has_keyword = not BOILERPLATE_KEYWORDS.isdisjoint(
        word.lower() for word in _IDENTIFIER_WORD_PATTERN.findall(identifiers)
    )
    is_boilerplate = (
        is_hidden or has_keyword or tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES
    )
    return label, "frame" if is_boilerplate else role or tag


def _compute_cues(page: Page) -> list[int]:
    """Return the markup cue for each element."""
    labels, roles = zip(
        *(
            _classify_element(element.tag, element.attributes)
            for element in page.elements
        )
    )
    content_tag_counts = _subtree_sums(
        page, [element.tag in ("h1", "main") for element in page.elements]
    )
    prose_chars = [0] * len(page.elements)
    for block in page.blocks:
        prose_chars[block.element] += len(block.text) - block.linked
    is_boilerplate = _flag_boilerplate(
        page, roles, content_tag_counts, _subtree_sums(page, prose_chars)
    )
    article_index = _find_article(page, roles, is_boilerplate, prose_chars)

    ancestors = [article_index]
    while ancestors[-1]:
        ancestors.append(page.elements[ancestors[-1]].parent)
    # An article interrupted by an advert continues in a sibling with the same label.
    article_key = page.elements[article_index].parent, labels[article_index]
    in_article, cues = [not article_index], [UNMARKED]
    for index, element in enumerate(page.elements[1:], start=1):
        in_article.append(
            in_article[element.parent] or (element.parent, labels[index]) == article_key
        )
        is_plain = labels[index] == element.tag and element.tag not in (
            "div",
            "section",
        )
        if is_boilerplate[index]:
            cues.append(FRAME)
        elif not in_article[index]:
            cues.append(UNMARKED if index in ancestors else BESIDE)
        else:
            cues.append(
                PROSE if is_plain and roles[article_index] == "article" else UNMARKED
            )
    return cues


def _flag_boilerplate(
    page: Page,
    roles: Sequence[str],
    content_tag_counts: list[int],
    subtree_chars: list[int],
) -> list[bool]:
    """Flag each element that is boilerplate or has a boilerplate ancestor."""
    is_boilerplate, in_article = [False], [False]
    for index, element in enumerate(page.elements[1:], start=1):
        in_article.append(in_article[element.parent] or roles[index] in ARTICLE_TAGS)
        # Exempt article headers and whole-page wrappers, such as a form or a `has-sidebar` element.
        is_wrapper = 2 * subtree_chars[index] > subtree_chars[
            0
        ] and element.tag not in BOILERPLATE_TAGS - {"form"}
        is_exempt = content_tag_counts[index] > 0 and (is_wrapper or in_article[index])
        is_boilerplate.append(
            is_boilerplate[element.parent]
            or (roles[index] == "frame" and not is_exempt)
        )
    return is_boilerplate


def _find_article(
    page: Page, roles: Sequence[str], is_boilerplate: list[bool], prose_chars: list[int]
) -> int:
    """Return the index of the main content element.

    Prefer an explicitly marked article, then the innermost element containing an `h1` and more
    than half of the prose, and fall back to the body.
    """
    indices = [
        index for index in range(len(is_boilerplate)) if not is_boilerplate[index]
    ]
    subtree_chars = _subtree_sums(
        page,
        [
            0 if excluded else chars
            for chars, excluded in zip(prose_chars, is_boilerplate)
        ],
    )
    is_h1 = [
        element.tag == "h1" and not excluded
        for element, excluded in zip(page.elements, is_boilerplate)
    ]
    h1_counts = _subtree_sums(page, is_h1)
    for role in ARTICLE_TAGS:
        # A short teaser marked as an article must not exclude the rest of the page.
        role_matches = (index for index in indices if roles[index] == role)
        if candidates := [
            index
            for index in role_matches
            if h1_counts[index] or 5 * subtree_chars[index] > subtree_chars[0]
        ]:
            return max(
                candidates,
                key=lambda index: (h1_counts[index] > 0, subtree_chars[index]),
            )
    containers = (
        i
        for i in indices
        if h1_counts[i] > is_h1[i] and 2 * subtree_chars[i] > subtree_chars[0]
    )
    return max(containers, default=0)


def _subtree_sums(page: Page, values: Sequence[int]) -> list[int]:
    sums = list(values)
    for index in range(len(sums) - 1, 0, -1):
        sums[page.elements[index].parent] += sums[index]
    return sums
