"""Main text extraction from web pages by detecting each site's shared boilerplate.

The pages of a host are merged into a site style tree (Yi, Liu and Li, "Eliminating noisy
information in web pages for data mining"). A subtree with the same layout and text on all pages is
boilerplate; one that varies is content. The tree is a table with one row per site and node, built
with partial aggregates, so a site can have any number of pages.

Entropy cannot distinguish comments and rotating ads from content, and gives no signal for a
single-page site. A subtree's importance is therefore also scaled by markup cues and link density.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.llm.batches import as_text
from claimloom.llm.page_outline import BESIDE, FRAME, PROSE, extract_outline
from claimloom.operators.joins import lookup_join
from claimloom.workspace import materialize

# A subtree is pruned if its importance is below this fraction of that of the page's main text. On a
# two-page site, text shared by both pages has 0.37 times the importance of text that differs.
MIN_IMPORTANCE = 0.4
# Weight of content entropy in a subtree's importance. Presentation entropy makes up the rest.
CONTENT_SHARE = 0.9
# Scale factor for subtrees that lie beside the article.
BESIDE_ARTICLE = 0.3

_NODE_KEY = ["site", "node"]
_MAX_NODE_SENTINEL = 2**63 - 1


def extract_main_text(
    pages: DataFrame, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """Return each row's `page_id`, `url` and the `text` of its `html` with boilerplate removed.

    The remaining blocks are joined by single spaces, in page order. Unless it is marked as a
    frame, a page's most informative node is kept, as is the plain prose of a declared article, so
    duplicate pages keep their text. A null or empty page yields an empty text, malformed markup is
    parsed on a best-effort basis, and a page without a host is treated as its own site.
    """
    outlines = _stage_outlines(pages)
    # Pages of a site with the same nodes are pruned identically, so compute this once per shape.
    shape_nodes = outlines.selectExpr(
        "site", "shape", "posexplode(nodes) AS (place, held)"
    ).selectExpr(
        "site",
        "shape",
        "place",
        "element_at(held.path, -1) AS node",
        "held.path",
        "held.cue",
    )
    tree = _merge_outlines(outlines).select(*_NODE_KEY, "importance", "information")
    scored_nodes = lookup_join(shape_nodes.distinct(), tree, _NODE_KEY)
    flagged_pages = lookup_join(
        outlines, _flag_pruned_nodes(scored_nodes, min_importance), ["shape"]
    )
    content_blocks = F.filter("blocks", lambda block: ~F.col("removed")[block.place])
    return flagged_pages.select(
        "page_id", "url", F.array_join(content_blocks.text, " ").alias("text")
    )


def build_site_style_tree(pages: DataFrame) -> DataFrame:
    """Build the site style trees, with one row per `site` and `node` whose subtree contains text.

    `presentation` is the entropy of the node's child layouts over the `pages` that contain it, and
    `content` the entropy of its subtree's text, excluding links. `importance` is their weighted
    average. All range from 0 to 1. `information` is the node's own text per page, in characters
    times entropy.
    """
    return _merge_outlines(_stage_outlines(pages))


def _stage_outlines(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(as_text("url"), "://([^/?#]*)", 1))
    site = F.coalesce(
        F.nullif(host, F.lit("")), F.concat(F.lit("#"), F.md5(as_text("html")))
    )
    parsed = pages.select(
        "page_id", "url", site.alias("site"), extract_outline("html").alias("outline")
    )
    shape_key = F.struct(
        "site", F.xxhash64("outline.nodes.path", "outline.nodes.cue").alias("nodes")
    )
    return materialize(
        parsed.select("page_id", "url", "site", shape_key.alias("shape"), "outline.*")
    )


def _merge_outlines(outlines: DataFrame) -> DataFrame:
    layout_stats = (
        outlines.selectExpr("site", "inline(nodes)")
        .groupBy("site", "path", "label", "style")
        .count()
        .groupBy("site", "path", "label")
        .agg(
            F.sum("count").alias("pages"),
            F.expr("sum(count * ln(count)) / sum(count)").alias("repetition"),
            F.count("style").alias("layouts"),
        )
        .withColumn("node", F.element_at("path", -1))
    )
    # Normalize digits so that dates and counters do not make boilerplate look unique.
    text_hash = F.xxhash64(F.regexp_replace("text", "[0-9]+", "0")).alias("wording")
    non_link_chars = (F.length("text") - F.col("linked")).alias("prose")
    text_stats = (
        outlines.selectExpr("site", "inline(blocks)")
        .filter("NOT repeats")
        .select(*_NODE_KEY, text_hash, non_link_chars, "linked")
        .groupBy(*_NODE_KEY, "wording")
        .agg(
            *map(
                F.expr,
                ("count(*) AS count", "sum(prose) AS prose", "sum(linked) AS linked"),
            )
        )
        .groupBy(*_NODE_KEY)
        .agg(
            F.sum("prose").alias("prose"),
            F.expr("sum(prose + linked)").alias("chars"),
            F.expr("try_divide(sum(prose * ln(count)), sum(prose))").alias(
                "text_repetition"
            ),
        )
    )
    informative_chars = F.coalesce(
        F.col("prose") * _normalized_entropy("text_repetition"), F.lit(0.0)
    )
    nodes = materialize(
        layout_stats.join(text_stats, _NODE_KEY, "left").withColumn(
            "informative", informative_chars
        )
    )

    subtree_scores = (
        nodes.filter("chars > 0")
        .select("site", F.explode("path").alias("node"), "informative", "chars")
        .groupBy(*_NODE_KEY)
        .agg((F.sum("informative") / F.sum("chars")).alias("content"))
    )
    presentation = F.when(F.col("layouts") > 0, _normalized_entropy("repetition"))
    weighted_score = (
        CONTENT_SHARE * F.col("content") + (1 - CONTENT_SHARE) * presentation
    )
    return nodes.join(subtree_scores, _NODE_KEY).select(
        *_NODE_KEY,
        "path",
        "label",
        "pages",
        presentation.alias("presentation"),
        "content",
        # Round so that floating-point summation order does not affect comparisons.
        F.round(F.coalesce(weighted_score, "content"), 9).alias("importance"),
        F.round(F.col("informative") / F.col("pages"), 6).alias("information"),
    )


def _normalized_entropy(mean_log_count_col: str) -> Column:
    """Compute entropy as a fraction of its maximum, from the mean log of the value counts.

    Add-one smoothing of the page count makes a few pages weak evidence of boilerplate, and a
    single page no evidence.
    """
    return F.greatest(1 - F.col(mean_log_count_col) / F.log1p("pages"), F.lit(0.0))


def _flag_pruned_nodes(scored_nodes: DataFrame, min_importance: float) -> DataFrame:
    """For each `shape`, flag the node positions that belong to a low-importance subtree."""
    cue, path = F.col("cue"), F.col("path")
    shape_window = Window.partitionBy("shape")
    scale = F.when(cue == FRAME, 0).when(cue == BESIDE, BESIDE_ARTICLE).otherwise(1)
    scaled_nodes = scored_nodes.withColumn("information", scale * F.col("information"))
    rank_key = F.when(
        F.col("information") > 0, F.struct("information", "importance", "path")
    )
    with_best_node = scaled_nodes.withColumn("best", F.max(rank_key).over(shape_window))

    threshold = min_importance * F.coalesce("best.importance", F.lit(1))
    contains_best_node = F.array_contains(
        F.coalesce("best.path", F.array()), F.col("node")
    )
    should_prune = (
        (cue != PROSE) & (scale * F.col("importance") < threshold) & ~contains_best_node
    )
    # A subtree's rows are contiguous when sorted by path, so a running maximum covers all of them.
    subtree_end = F.when(should_prune, F.array_append(path, _MAX_NODE_SENTINEL))
    is_removed = F.coalesce(
        path <= F.max(subtree_end).over(shape_window.orderBy(path)), F.lit(False)
    )
    return (
        with_best_node.select("shape", "place", is_removed.alias("removed"))
        .groupBy("shape")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "removed"))).removed.alias(
                "removed"
            )
        )
    )
