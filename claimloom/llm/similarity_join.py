"""Near-duplicate document clustering using an exact Jaccard self-join on word shingles.

The join itself runs on count-vector R-trees (see `count_tree`). One tree over a whole corpus would
neither fit in a task nor prune well, so Spark first partitions the sets into tiles of bounded size,
such that every similar pair either shares a tile or is already connected:

1. Sets with too many unique shingles are filtered out, using only a sample of each set.
2. Identical sets are deduplicated.
3. Each set is assigned to the blocks of its rarest shingles (the prefix filter).
4. A block that is too large for one tile is split into chunks. Each chunk is self-joined first,
   and then only the sets outside the block's largest cluster are compared with all the others.

No step drops matches by sampling, capping or approximating. Shingles are compared as 64-bit hashes
and whole sets as 128-bit digests.
"""

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.llm.batches import (
    SLICE_BYTES,
    as_text,
    groups,
    make_list_array,
    lengths_to_offsets,
    expand_ranges,
    sum_segments,
    slice_by_bytes,
    make_struct_array,
    make_text_udf,
    get_unused_column_name,
)
from claimloom.llm.bloom import broadcast_filter, bloom_anti_join
from claimloom.llm.count_tree import find_all_edges, find_spanning_edges
from claimloom.llm.words import WHITE_SPACE, Words, mix64, make_translation_table
from claimloom.operators.graph import connected_components
from claimloom.operators.joins import Lookup, lookup_join
from claimloom.shipping import Batches, map_batches
from claimloom.workspace import materialize, materialize_and_aggregate, staged

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# A tile holds at most two chunks. A set's weight is its size plus its share of the pairwise work.
PIECE_WEIGHT = 2**20
SET_WEIGHT = 2**11

_WORD_RULE = make_translation_table(WHITE_SPACE, fold_case=True)
_EXTRA_HASH_BITS = 12
_DIGEST_SCHEMA = "digest struct<high: long, low: long>"
_CHUNK_PAIR_EXPRS = (
    "struct(block, least(piece, other) AS low, greatest(piece, other) AS high) AS tile",
    "piece > other AS side",
)


class SimilarPairs(NamedTuple):
    """Similar pairs of distinct shingle sets, and the mapping from documents to sets."""

    pairs: DataFrame
    members: DataFrame


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row.

    A document's set holds its distinct n-grams of `shingle_words` words, with A-Z lowercased; a
    shorter text is one shingle. Two documents match if their Jaccard similarity is at least
    `percent` percent. `component_id` is the smallest `doc_id` in the connected component, and
    `n_links` the number of other rows in it. `find_similar_pairs` returns the direct matches.

    A text without words has an empty set and matches nothing. Rows with the same id are separate
    documents. A null id is clustered like any other, but is the `component_id` only if the cluster
    has no other id.
    """
    clusters = _assign_clusters(documents, shingle_words, percent)
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `cluster_near_duplicates` cluster, unchanged.

    Ties are broken by a hash of the text and then by the other columns, so exact duplicates are
    also reduced to one row. Rows without words are all kept.
    """
    key_col = get_unused_column_name(documents, "document")
    keyed = documents.withColumn(key_col, F.struct("doc_id", _row_hash()))
    clusters = _assign_clusters(documents, shingle_words, percent).filter("n_links > 0")
    key_stats = clusters.groupBy(F.struct("doc_id", "row_hash").alias(key_col)).agg(
        F.max("leads").alias("leads"), F.count("*").alias("rows")
    )
    drop_lookup = Lookup(
        key_stats.filter("NOT leads OR rows > 1").drop("rows"), [key_col]
    )
    deduplicated = bloom_anti_join(keyed, drop_lookup).drop(key_col)

    # The anti join drops every copy of a duplicated cluster representative, so restore one.
    keys_to_restore = drop_lookup.rows.filter("leads").select(key_col)
    if keys_to_restore.isEmpty():
        return deduplicated
    first_row = F.min_by(F.struct("*"), F.to_json(F.struct("*"))).alias("row")
    restored = (
        lookup_join(keyed, keys_to_restore, [key_col], "semi")
        .groupBy(key_col)
        .agg(first_row)
    )
    return deduplicated.union(restored.select("row.*").drop(key_col))


def find_similar_pairs(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> SimilarPairs:
    """Return the direct matches behind `cluster_near_duplicates`, for audits or threshold tuning.

    Documents with identical sets are represented by their smallest `doc_id`. `pairs` has one row
    per matching pair of distinct sets: `left_id`, `right_id`, `n_shared` and `n_union`. The
    smaller id is on the left, and a null id on the right. `members` has each row's `doc_id`,
    `representative_id` and `n_partners`, the number of other rows it matches, duplicates included.

    Sets, matching and edge cases follow `cluster_near_duplicates`; a row without words represents
    itself. Exact duplicates take linear work, but distinct, mutually similar texts produce one row
    per pair.
    """
    flagged = _flag_candidates(documents, shingle_words, percent)
    sets = _build_candidate_sets(documents, flagged.filter("contends"), shingle_words)
    tiles = _attach_sets_to_tiles(
        sets, _build_all_tiles(_add_chunk_counts(_assign_blocks(sets, percent)))
    )
    schema = "source long, target long, n_shared long"
    edges = materialize(
        map_batches(tiles, partial(_iter_tile_pairs, percent), schema).distinct()
    )

    summary = F.expr(
        "struct(min(doc_id) AS id, count(*) AS copies, max(n_shingles) AS size) AS own"
    )
    digest_stats = materialize(
        flagged.filter("n_shingles > 0").groupBy("digest").agg(summary)
    )
    node_stats = sets.select("node", "digest").join(digest_stats, "digest")
    for endpoint, side in (("source", "a"), ("target", "b")):
        endpoint_stats = node_stats.selectExpr(
            f"node AS {endpoint}", f"struct(digest, own.*) AS {side}"
        )
        edges = lookup_join(edges, endpoint_stats, [endpoint], "inner")
    pairs = edges.selectExpr(
        "least(a.id, b.id) AS left_id",
        "if(a.id IS NULL OR b.id IS NULL, NULL, greatest(a.id, b.id)) AS right_id",
        "n_shared",
        "a.size + b.size - n_shared AS n_union",
    )

    both_directions = (
        "inline(array(struct(a.digest, b.copies), struct(b.digest, a.copies)))"
    )
    match_counts = (
        edges.selectExpr(both_directions)
        .groupBy("digest")
        .agg(F.sum("copies").alias("near"))
    )
    members = lookup_join(
        flagged, digest_stats.join(match_counts, "digest", "left"), ["digest"]
    ).selectExpr(
        "doc_id",
        "coalesce(own.id, doc_id) AS representative_id",
        "coalesce(own.copies - 1, 0) + coalesce(near, 0) AS n_partners",
    )
    return SimilarPairs(pairs, members)


def _assign_clusters(
    documents: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    members = _get_cluster_members(documents, shingle_words, percent)
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_hash")
    clusters = (
        members.filter("n_shingles > 0")
        .groupBy("class")
        .agg(F.min(sort_key).alias("first"), (F.count("*") - 1).alias("n_links"))
    )
    return lookup_join(members, clusters.filter("n_links > 0"), ["class"]).select(
        "doc_id",
        "row_hash",
        "n_shingles",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (sort_key == F.col("first")).alias("leads"),
    )


def _row_hash() -> Column:
    return F.xxhash64("doc_id", as_text("text")).alias("row_hash")


@staged
def _get_cluster_members(
    documents: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return each row with its cluster key, `class`: its component, or its digest if unmatched."""
    flagged = _flag_candidates(documents, shingle_words, percent)
    sets = _build_candidate_sets(documents, flagged.filter("contends"), shingle_words)
    components = _cluster_blocks(sets, _assign_blocks(sets, percent), percent)
    digest_components = (
        sets.select("node", "digest")
        .join(components, "node")
        .select("digest", "group_id")
    )
    cluster_key = F.struct(
        "group_id", F.when(F.col("group_id").isNull(), F.col("digest")).alias("alone")
    )
    members = lookup_join(flagged, digest_components, ["digest"])
    return members.select(
        "doc_id", "row_hash", "n_shingles", cluster_key.alias("class")
    )


@staged
def _flag_candidates(
    documents: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return each row's `digest`, with `contends` set if it shares enough shingles to be a candidate."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be at least 1, and percent from 1 to 100")
    sketch_udf = make_text_udf(
        partial(_compute_sketches, shingle_words, percent),
        f"n_shingles long, {_DIGEST_SCHEMA}, spare long, sample array<long>",
    )
    sketches = documents.select(
        "doc_id", _row_hash(), sketch_udf("text").alias("sketch")
    )
    rows, (n_rows, n_sampled_shingles) = materialize_and_aggregate(
        sketches.select("doc_id", "row_hash", "sketch.*"),
        F.struct(F.count("*"), F.sum(F.size("sample"))),
    )
    rows = rows.withColumn("owner", _truncate_hashes("digest.high", n_rows))
    unshared_counts = (
        rows.select("owner", F.explode("sample").alias("shingle"))
        .groupBy(_truncate_hashes("shingle", n_sampled_shingles))
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last"))
        .filter("owner = last")
        .groupBy("owner")
        .agg(F.count("*").alias("unshared"))
    )
    # Distinct sets whose owner keys collide are indistinguishable above, so all remain candidates.
    owner_stats = rows.groupBy("owner").agg(
        F.max("spare").alias("spare"), F.count_distinct("digest")
    )
    collision_free = owner_stats.toDF("owner", "spare", "sets").filter("sets = 1")
    non_candidates = (
        collision_free.join(unshared_counts, "owner")
        .filter("unshared > spare")
        .select("owner", "unshared")
    )
    return lookup_join(rows.drop("sample"), non_candidates, ["owner"]).selectExpr(
        *("doc_id", "row_hash", "n_shingles", "digest"),
        "n_shingles > 0 AND unshared IS NULL AS contends",
    )


def _truncate_hashes(hash_col: str, n_hashes: int | None) -> Column:
    """Truncate hashes to reduce shuffle size, keeping collisions rare among `n_hashes` values.

    Only used for filtering, where a collision can add a false positive but never loses a candidate.
    """
    return F.col(hash_col).bitwiseAND(
        2 ** min((n_hashes or 0).bit_length() + _EXTRA_HASH_BITS, 63) - 1
    )


def _build_candidate_sets(
    documents: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Return a `node` id, `digest`, `size` and all `shingles` for each distinct candidate set."""
    representatives = materialize(
        candidates.groupBy("digest").agg(F.min("row_hash").alias("row_hash"))
    )
    shingle_batches = partial(
        _shingle_candidate_batches,
        broadcast_filter(representatives.select("row_hash")),
        shingle_words,
    )
    texts = documents.select(_row_hash(), as_text("text").alias("text"))
    return materialize(
        map_batches(
            texts, shingle_batches, f"{_DIGEST_SCHEMA}, size long, shingles array<long>"
        )
        .dropDuplicates(["digest"])
        .join(representatives, "digest", "semi")
        .withColumn("node", F.monotonically_increasing_id())
    )


@staged
def _assign_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Return `block`, `node` and `weight` rows such that any two similar sets share a block.

    With shingles ordered by ascending frequency, similar sets have overlapping prefixes. A
    shingle's blocking key is the smallest node that contains it, so the many shingles shared by
    near-duplicates map to a few blocks rather than one each.
    """
    postings = sets.select("node", F.explode("shingles").alias("shingle"))
    postings = postings.withColumn(
        "shingle", _truncate_hashes("shingle", sets.agg(F.sum("size")).first()[0])
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("node").alias("block")
    )
    shared_postings = lookup_join(
        postings, shingle_stats.filter("holders > 1"), ["shingle"], "inner"
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("holders"), F.desc("block")
    )
    return (
        shared_postings.groupBy("node", "holders", "block")
        .count()
        .join(sets.select("node", "size"), "node")
        .withColumn("from_here", F.sum("count").over(frequency_window))
        .filter(100 * F.col("from_here") >= percent * F.col("size"))
        .select("block", "node", (F.col("size") + SET_WEIGHT).alias("weight"))
        .distinct()
    )


def _add_chunk_counts(blocks: DataFrame) -> DataFrame:
    """Drop single-set blocks and add `pieces`, the number of chunks each remaining block needs."""
    n_chunks = F.when(F.count("*") > 1, _chunk_count(F.sum("weight"))).alias("pieces")
    return lookup_join(
        blocks, blocks.groupBy("block").agg(n_chunks).dropna(), ["block"], "inner"
    )


def _cluster_blocks(sets: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """Return the connected component (`group_id`) of each `node` that has an edge."""
    members = _add_chunk_counts(blocks)

    # Split oversized blocks with two independent salts, so that clusters connect across chunks.
    salted = members.withColumn(
        "cut", F.explode(F.expr("if(pieces > 1, array(0L, 1L), array(0L))"))
    )
    tile_expr = (
        "struct(block, cut, pmod(xxhash64(node, block, cut), pieces) AS piece) AS tile"
    )
    self_join_tiles = salted.selectExpr(
        tile_expr, "node", "node AS class", "false AS side"
    )
    edges = materialize(_find_tile_edges(sets, self_join_tiles, percent))
    components = _find_components(edges)

    oversized = members.filter("pieces > 1")
    if oversized.isEmpty():
        return components
    clustered = oversized.join(components, "node", "left").withColumn(
        "class", F.coalesce("group_id", "node")
    )
    oversized_block_sets = lookup_join(
        sets, oversized.select("node").distinct(), ["node"], "semi"
    )
    cross_edges = _find_tile_edges(
        oversized_block_sets, _build_remaining_tiles(materialize(clustered)), percent
    )
    new_edges, n_new_edges = materialize_and_aggregate(cross_edges, F.count("*"))
    return _find_components(edges.union(new_edges)) if n_new_edges else components


def _build_remaining_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering all pairs in a block except those within its heaviest cluster, the core.

    Non-core sets get the lowest chunk numbers and the core gets the rest. A tile is a chunk pair.
    """
    cluster_weights = members.groupBy("block", "class").agg(
        F.sum("weight").alias("weight")
    )
    layouts = cluster_weights.groupBy("block").agg(
        F.max(F.struct("weight", "class"))["class"].alias("core"),
        _chunk_count(F.max("weight")).alias("core_pieces"),
        _chunk_count(F.sum("weight") - F.max("weight")).alias("stray_pieces"),
    )
    chunk_expr = """if(class = core, stray_pieces + pmod(xxhash64(node), core_pieces),
                  pmod(xxhash64(node), stray_pieces))"""
    other_chunks_expr = (
        "sequence(0L, stray_pieces - 1 + if(class = core, 0, core_pieces))"
    )
    return (
        lookup_join(members, layouts.filter("stray_pieces > 0"), ["block"], "inner")
        .selectExpr(
            "block",
            "node",
            "class",
            f"{chunk_expr} AS piece",
            f"explode({other_chunks_expr}) AS other",
        )
        .selectExpr("node", "class", *_CHUNK_PAIR_EXPRS)
    )


def _build_all_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering all pairs of sets in a block: one per chunk and one per chunk pair."""
    chunk_pairs = members.selectExpr(
        *("block", "node", "pmod(xxhash64(node), pieces) AS piece"),
        "explode(sequence(0L, pieces - 1)) AS other",
    )
    return chunk_pairs.selectExpr("node", *_CHUNK_PAIR_EXPRS)


def _chunk_count(weight: Column) -> Column:
    return F.ceil(weight / PIECE_WEIGHT)


def _find_tile_edges(sets: DataFrame, tiles: DataFrame, percent: int) -> DataFrame:
    tiled_sets = _attach_sets_to_tiles(sets, tiles)
    return map_batches(
        tiled_sets, partial(_iter_tile_edges, percent), "source long, target long"
    ).distinct()


def _attach_sets_to_tiles(sets: DataFrame, tiles: DataFrame) -> DataFrame:
    tiled_sets = tiles.join(sets.select("node", "shingles"), "node")
    return tiled_sets.repartition("tile").sortWithinPartitions("tile", "node")


def _find_components(edges: DataFrame) -> DataFrame:
    nodes = edges.selectExpr("explode(array(source, target)) AS node").distinct()
    return connected_components(nodes, edges.withColumn("weight", F.lit(1))).drop(
        "group_size"
    )


def _compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each text's sorted distinct shingles in one flat array, plus set sizes and digests."""
    words = Words(texts, _WORD_RULE)
    is_shingle_start = words.room >= shingle_words
    is_shingle_start[words.offsets[:-1][words.counts > 0]] = True
    shingles = words.grams(shingle_words)[is_shingle_start].view(np.int64)
    offsets = lengths_to_offsets(sum_segments(is_shingle_start, words.offsets))
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.append(np.diff(shingles, prepend=0) != 0, True)
    is_first[offsets] = True
    shingles, sizes = shingles[is_first[:-1]], sum_segments(is_first[:-1], offsets)
    high, low = (
        sum_segments(summands, lengths_to_offsets(sizes))
        for summands in (shingles, mix64(shingles.view(np.uint64)).view(np.int64))
    )
    return shingles, sizes, make_struct_array(high=high, low=low)


def _compute_sketches(shingle_words: int, percent: int, texts: pa.Array) -> pa.Array:
    """Return each set's bottom-k shingle sample and how many of those may be unique to the sample.

    At most `size - min_overlap(size)` of a set's shingles are missing from a matching set. A sample
    with `margin(size)` more therefore contains that many of the smallest shared shingles. The
    matching set has at least `min_overlap(size)` shingles, so its sample contains the first
    `margin(min_overlap(size))` shared ones.
    """

    def min_overlap(size: np.ndarray) -> np.ndarray:
        return -(-percent * size // 100)

    def margin(size: np.ndarray) -> np.ndarray:
        return -(-min_overlap(size) // 12)

    shingles, sizes, digests = _compute_shingle_sets(texts, shingle_words)
    sample_sizes = sizes - min_overlap(sizes) + margin(sizes)
    return make_struct_array(
        n_shingles=sizes,
        digest=digests,
        spare=sample_sizes - margin(min_overlap(sizes)),
        sample=make_list_array(
            shingles[expand_ranges(lengths_to_offsets(sizes)[:-1], sample_sizes)],
            sample_sizes,
        ),
    )


def _shingle_candidate_batches(
    bloom_filter: Broadcast, shingle_words: int, batches: Batches
) -> Batches:
    for batch in batches:
        texts = batch["text"].filter(
            bloom_filter.value.may_hold(batch["row_hash"].to_numpy())
        )
        for text_slice in slice_by_bytes(texts, SLICE_BYTES):
            shingles, sizes, digests = _compute_shingle_sets(
                texts[text_slice], shingle_words
            )
            columns = {
                "digest": digests,
                "size": sizes,
                "shingles": make_list_array(shingles, sizes),
            }
            yield pa.record_batch(columns)


def _iter_tile_edges(percent: int, batches: Batches) -> Batches:
    for tile in groups(batches, "tile"):
        sets, sides = _unpack_tile(tile)
        if edges := list(
            find_spanning_edges(sets, tile["class"].to_numpy(), sides, percent)
        ):
            source, target = tile["node"].to_numpy()[np.array(edges).T]
            yield pa.record_batch({"source": source, "target": target})


def _iter_tile_pairs(percent: int, batches: Batches) -> Batches:
    for tile in groups(batches, "tile"):
        if edges := list(find_all_edges(*_unpack_tile(tile), percent)):
            edge_columns = np.array(edges, np.int64).T
            # Sort the endpoints, since sets that share several blocks can be paired in either order.
            source, target = np.sort(tile["node"].to_numpy()[edge_columns[:2]], axis=0)
            yield pa.record_batch(
                {"source": source, "target": target, "n_shared": edge_columns[2]}
            )


def _unpack_tile(tile: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray]:
    shingles = tile["shingles"]
    sets = np.split(
        shingles.flatten().to_numpy(), np.cumsum(shingles.value_lengths())[:-1]
    )
    return sets, tile["side"].to_numpy(zero_copy_only=False)
