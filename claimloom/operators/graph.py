"""Graph algorithms implemented with DataFrame joins and aggregations.

Nodes are a table with the column `node`. Edges have `source`, `target` and `weight`, with no
duplicate pairs or self-loops. Both are read more than once, so materialize them first. Joins on
high-degree nodes are salted, and results are materialized every few iterations to limit
recomputation after an executor failure.
"""

from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.operators.joins import Lookup, find_skewed_keys, lookup_join, salted_join
from claimloom.workspace import materialize, materialize_and_aggregate

# Label propagation hops before nodes with the same label are merged.
HOPS_PER_LEVEL = 4
# PageRank iterations that run as one Spark query.
STEPS_PER_BLOCK = 6


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` with its component's `group_id` (the smallest node) and `group_size`.

    Each node takes the minimum label, in hash order, within a few hops. Nodes with the same label
    are merged and the process repeats on the contracted graph. Even a long chain needs only a
    logarithmic number of levels (Bögeholz et al., "In-database connected component analysis").
    """
    links = _symmetrize_edges(edges).drop("weight")
    levels = []
    for level in count():
        salt_buckets = find_skewed_keys(links, ["source"])
        endpoint_labels = [
            F.struct(
                F.xxhash64(endpoint, F.lit(level)).alias("order"),
                F.col(endpoint).alias("leader"),
            )
            for endpoint in ("source", "target")
        ]
        min_label = F.min(F.least(*endpoint_labels)).alias("label")
        labels = links.groupBy(F.col("target").alias("node")).agg(min_label)
        for _ in range(HOPS_PER_LEVEL - 1):
            labels = _aggregate_messages(
                links, labels, salt_buckets, F.min("label").alias("label")
            )
        levels.append(Lookup(labels.select("node", "label.leader"), ["node"]))
        contracted = (
            _merge_ends(links, levels[-1]).filter("source != target").distinct()
        )
        links, edge_count = materialize_and_aggregate(contracted, F.count("*"))
        if not edge_count:
            return _assign_group_ids(nodes, levels)


def communities(
    nodes: DataFrame, edges: DataFrame, resolution: float = 1.0
) -> DataFrame:
    """Return each `node` with its community's `group_id` (the smallest node) and `group_size`.

    Uses greedy modularity merging on the undirected graph. Each community picks the neighbour with
    the highest modularity gain and merges into it if that neighbour has a larger volume and is not
    itself merging into another. Communities therefore stay connected, and a hub cannot absorb the
    whole graph. Stops when no merge would increase modularity. A higher `resolution` gives smaller
    communities.
    """
    links, total_weight = materialize_and_aggregate(
        _sum_edge_weights(_symmetrize_edges(edges)), F.sum("weight")
    )
    levels, stalled = [], False
    while total_weight:
        # In a chain of increasing volumes only the top pair can merge, so use hash order if stalled.
        priority_sql = f"xxhash64({{0}}, {len(levels)})" if stalled else "{0}_volume"
        proposed_merges = Lookup(
            _best_neighbours(links, resolution / total_weight)
            .filter(
                f"({priority_sql.format('target')}, target) > ({priority_sql.format('source')}, source)"
            )
            .selectExpr("source AS node", "target AS leader"),
            ["node"],
        )
        if not proposed_merges.row_count and not stalled:
            break
        accepted_merges = proposed_merges.join(
            proposed_merges.rows.toDF("follower", "node"), "anti"
        )
        levels.append(
            Lookup(
                accepted_merges.selectExpr("follower AS node", "node AS leader"),
                ["node"],
            )
        )
        links = materialize(_sum_edge_weights(_merge_ends(links, levels[-1])))
        stalled = levels[-1].row_count < proposed_merges.row_count / 4
    return _assign_group_ids(nodes, levels)


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Return each `node` with its weighted PageRank `score`, within the relative `tolerance`.

    Dangling nodes distribute their score uniformly, as teleportation does. The scores are therefore
    proportional to the solution of `y = 1 + damping * inflow(y)`, which needs no global sum between
    iterations. Let `base` be the result of one block of iterations starting from zero. If a block
    changes every `y` by at most some fraction of its `base`, that fraction also bounds the relative
    error of every `y`.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    # Zero-weight self-loops keep every node in the result and carry its previous values forward.
    transitions = materialize(
        lookup_join(edges, out_weights, ["source"])
        .selectExpr("source", "target", f"{damping!r}D * weight / outflow AS share")
        .unionByName(
            nodes.selectExpr("node AS source", "node AS target", "0D AS share")
        )
    )
    salt_buckets = find_skewed_keys(transitions, ["source"])

    def run_iterations(
        scores: DataFrame,
        update_cols: Sequence[str],
        passthrough_cols: Sequence[str] = (),
    ) -> DataFrame:
        aggregates = [
            F.expr(f"1 + sum(share * {name}) AS {name}") for name in update_cols
        ]
        aggregates += [
            F.expr(f"sum(if(source = target, {name}, 0)) AS {name}")
            for name in passthrough_cols
        ]
        for _ in range(STEPS_PER_BLOCK):
            scores = _aggregate_messages(transitions, scores, salt_buckets, *aggregates)
        return scores

    # These initial values have the correct total for every subgraph that loses no score.
    initial_scores = nodes.withColumns(
        {"y": F.lit(1 / (1 - damping)), "base": F.lit(0.0)}
    )
    scores = materialize(run_iterations(initial_scores, ["y", "base"]))
    delta_sql = "(y - before) / base"
    convergence_stats = F.expr(
        f"struct(least(min({delta_sql}), 0), greatest(max({delta_sql}), 0), sum(y))"
    )
    while True:
        next_scores = run_iterations(
            scores.withColumn("before", F.col("y")),
            ["y"],
            passthrough_cols=["before", "base"],
        )
        scores, (min_delta, max_delta, total_score) = materialize_and_aggregate(
            next_scores, convergence_stats
        )
        if 1 - min_delta <= (1 + tolerance) * (1 - max_delta):
            return scores.select(
                "node", (F.col("y") / F.lit(total_score)).alias("score")
            )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions_sql = "stack(2, source, target, target, source) AS (source, target)"
    return edges.selectExpr(both_directions_sql, "weight")


def _sum_edge_weights(links: DataFrame) -> DataFrame:
    return links.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _aggregate_messages(
    links: DataFrame,
    node_values: DataFrame,
    salt_buckets: Mapping[int, int],
    *aggregates: Column,
) -> DataFrame:
    """Send each node's values along its outgoing edges and aggregate them by target node."""
    # A hash join lets consecutive iterations reuse one shuffle of the edges and avoids sorting them.
    source_values = node_values.withColumnRenamed("node", "source").hint("shuffle_hash")
    messages = salted_join(links, source_values, ["source"], "inner", salt_buckets)
    return messages.groupBy(F.col("target").alias("node")).agg(*aggregates)


def _best_neighbours(links: DataFrame, null_model_scale: float) -> DataFrame:
    """Return the `target` with the highest positive modularity gain for each `source`.

    The gain is the edge weight minus `null_model_scale` times the product of the two volumes.
    """
    volumes = links.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("volume")
    )
    expected_weight = F.col("source_volume") * null_model_scale * F.col("target_volume")
    return (
        _join_node_attribute(
            links.filter("source != target"), Lookup(volumes, ["node"]), "volume"
        )
        .withColumn("gain", F.col("weight") - expected_weight)
        .filter("gain > 1e-9 * weight")
        .groupBy("source", "source_volume")
        .agg(F.max(F.struct("gain", "target_volume", "target")).alias("best"))
        .select("source", "source_volume", "best.*")
    )


def _join_node_attribute(links: DataFrame, lookup: Lookup, column: str) -> DataFrame:
    """Add the node attribute `column` to each edge as `source_<column>` and `target_<column>`."""
    joined = links
    for endpoint in ("source", "target"):
        keys = links.select(F.col(endpoint).alias("node"))
        joined = lookup.join(joined.withColumnRenamed(endpoint, "node"), keys_from=keys)
        joined = joined.withColumnsRenamed(
            {"node": endpoint, column: f"{endpoint}_{column}"}
        )
    return joined


def _merge_ends(links: DataFrame, leaders: Lookup) -> DataFrame:
    """Replace each edge endpoint with its group's representative (`leader`), if it has one."""
    endpoints = {
        endpoint: F.coalesce(f"{endpoint}_leader", endpoint)
        for endpoint in ("source", "target")
    }
    return (
        _join_node_attribute(links, leaders, "leader")
        .withColumns(endpoints)
        .select(links.columns)
    )


def _assign_group_ids(nodes: DataFrame, levels: Sequence[Lookup]) -> DataFrame:
    """Map each node through all contraction levels and add its `group_id` and `group_size`."""
    members = nodes.selectExpr("node AS member", "node")
    for leaders in levels:
        members = leaders.join(members).selectExpr(
            "member", "coalesce(leader, node) AS node"
        )
    members = materialize(members)
    groups = members.groupBy("node").agg(
        F.min("member").alias("group_id"), F.count("*").alias("group_size")
    )
    assignments = lookup_join(members, groups, ["node"])
    return assignments.selectExpr("member AS node", "group_id", "group_size")
