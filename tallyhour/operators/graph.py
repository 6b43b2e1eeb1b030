"""Graph algorithms implemented as iterative joins and aggregations.

Each algorithm runs to convergence, however many iterations that takes. Intermediate results are
checkpointed to shared storage to keep query plans short and limit recomputation after an executor loss.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    get,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tallyhour.operators import broadcasts
from tallyhour.operators.running import preceding_rows_window
from tallyhour.operators.skew import SkewJoiner, join_lookup
from tallyhour.sources.scratch import materialize_and_clean_up, materialize

# Maximum number of iterations in one query plan before the lineage is truncated.
_STEPS_PER_PLAN = 6

# Number of checkpointed score vectors that PageRank uses for extrapolation.
_PAGE_RANK_HISTORY_SIZE = 5


@materialize_and_clean_up
def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node in ``links``, a symmetric ``node, neighbour`` edge list.

    Each component is labelled with one of its nodes. Every iteration contracts each node into the node with
    the lowest hash among itself and its neighbours, which shrinks the graph by a constant factor regardless
    of topology (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    links, contractions = materialize(links), []
    for seed in count():
        min_priority = F.min(
            least(_random_priority("node", seed), _random_priority("neighbour", seed))
        )
        labels = materialize(
            links.groupBy("node").agg(min_priority["holder"].alias("component"))
        )
        n_nodes = labels.count()
        contractions.append((labels, n_nodes))
        # The edge list is symmetric, so both endpoint columns have the same skewed keys.
        joiner = SkewJoiner(links, ["node"])
        reversed_links = joiner.join(labels, n_nodes).selectExpr(
            "neighbour AS node", "component AS other"
        )
        links = materialize(
            joiner.join(labels, n_nodes, rows=reversed_links)
            .filter("component != other")
            .selectExpr("component AS node", "other AS neighbour")
            .distinct()
        )
        if links.isEmpty():
            break

    components, n_lookup_rows = contractions.pop()
    for labels, n_nodes in reversed(contractions):
        # Materialize a lookup that is too large to broadcast, because the join reads it twice.
        lookup = (
            components
            if n_lookup_rows <= broadcasts.MAX_BROADCAST_ROWS
            else materialize(components)
        )
        joined = SkewJoiner(labels, ["component"]).join(
            lookup.toDF("component", "final"), n_lookup_rows, "left"
        )
        components = joined.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
        n_lookup_rows = n_nodes
    return components


def _random_priority(node_column: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), node_column).alias("number"),
        col(node_column).alias("holder"),
    )


@materialize_and_clean_up
def find_forest_roots(parents: DataFrame) -> DataFrame:
    """Return ``node, root, depth`` for a forest stored as ``node, parent``, where roots have a null parent.

    Uses pointer jumping, so the number of iterations is logarithmic in the depth of the forest.
    Nodes that lead into a cycle have no root and are omitted.
    """
    resolved = parents.filter("parent IS NULL").selectExpr(
        "node", "node AS root", "0 AS depth", "true AS done"
    )
    pending = parents.filter("parent IS NOT NULL").selectExpr(
        "node", "parent AS root", "1 AS depth", "false AS done"
    )
    n_pending = pending.count()
    while True:
        # The lookup may be broadcast in every iteration, so restrict it to the ancestors this iteration needs.
        keys = pending.select("root").distinct().hint("merge")
        lookup = (
            resolved.union(pending)
            .toDF("root", "further", "more", "finished")
            .join(keys, "root", "left_semi")
        )
        joined = join_lookup(pending, lookup, ["root"], n_pending)
        # Only rewrite the nodes that were updated.
        updated = materialize(
            joined.selectExpr(
                "node", "further AS root", "depth + more AS depth", "finished AS done"
            )
        )
        resolved = resolved.union(updated.filter("done"))
        pending = updated.filter("NOT done")
        prev_n_pending = n_pending
        n_pending = pending.count()
        if n_pending in (0, prev_n_pending):
            return resolved.drop("done")


@materialize_and_clean_up
def find_earliest_arrivals(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``origin, node, reached_at, hops`` for the nodes each origin can reach by a time-respecting path.

    ``origins`` has ``origin, node, reached_at`` for nodes with no incoming edges, and ``edges`` has ``node,
    next, at``. Edge timestamps along a path must be non-decreasing. ``hops`` is the length of the shortest
    such path, which may not be the earliest one. Each iteration therefore expands all arrivals found by the
    previous iteration, except those dominated in both hop count and arrival time.
    """
    edges = materialize(edges)
    routes = edges.selectExpr(
        "node", "at AS departs", "next", "at AS arrives", "1 AS length"
    )
    with SkewJoiner(
        routes.union(materialize(_build_relay_shortcuts(edges))), ["node"]
    ) as route_joiner:
        grouped_arrivals = (
            _propagate_arrivals(origins, route_joiner)
            .filter("hops > 0")
            .groupBy("origin", "node")
        )
    return grouped_arrivals.agg(
        F.min("reached_at").alias("reached_at"), F.min("hops").alias("hops")
    )


def _propagate_arrivals(origins: DataFrame, route_joiner: SkewJoiner) -> DataFrame:
    """Return ``origin, node, hops, reached_at`` for every arrival that was Pareto-optimal when it was found."""
    arrivals = frontier = origins.selectExpr(
        "origin", "node", "0 AS hops", "reached_at"
    )
    earliest_with_fewer_hops = F.min("at").over(
        preceding_rows_window(["start", "next"], "steps")
    )
    is_dominated = expr(
        "origin = start AND node = next AND hops <= steps AND reached_at <= at"
    )
    for iteration in count(1):
        frontier_size, earliest_micros = frontier.selectExpr(
            "count(*)", "unix_micros(min(reached_at))"
        ).first()
        if not frontier_size:
            break
        frontier = materialize(
            route_joiner.join(frontier, frontier_size)
            # The first predicate is implied by the second, but only the first is pushed down to the scan.
            .filter(
                f"departs >= timestamp_micros({earliest_micros}) AND departs >= reached_at"
            )
            .groupBy(
                col("origin").alias("start"), "next", expr("hops + length AS steps")
            )
            .agg(F.min("arrives").alias("at"))
            .withColumn("to_beat", earliest_with_fewer_hops)
            .filter("to_beat IS NULL OR at < to_beat")
            .join(arrivals, is_dominated, "left_anti")
            .selectExpr(
                "start AS origin", "next AS node", "steps AS hops", "at AS reached_at"
            )
        )
        arrivals = arrivals.union(frontier)
        if iteration % _STEPS_PER_PLAN == 0:
            arrivals = materialize(arrivals)
    return arrivals


def _build_relay_shortcuts(edges: DataFrame) -> DataFrame:
    """Return ``node, departs, next, arrives, length`` shortcut edges that cross a relay chain in one iteration.

    A relay is a node with a single distinct incoming edge, such as a single-use pass-through wallet.
    Relay chains are the main cause of long paths.
    """
    relays = materialize(
        edges.groupBy(col("next").alias("relay"))
        .agg(
            expr("min(struct(node, at)) AS way_in"),
            expr("max(struct(node, at)) AS other_way"),
        )
        .filter("way_in = other_way")
        .selectExpr("relay", "way_in.node AS sender", "way_in.at")
    )
    n_relays = relays.count()
    senders = relays.selectExpr("relay AS sender", "at AS sender_reached_at")
    chained = join_lookup(relays, senders, ["sender"], n_relays).filter(
        "sender_reached_at <= at"
    )
    parents = relays.join(
        chained.selectExpr("relay", "sender AS parent"), "relay", "left"
    )
    chains = find_forest_roots(
        materialize(parents.selectExpr("relay AS node", "parent"))
    ).filter("depth > 0")
    return (
        join_lookup(
            chains,
            relays.selectExpr("relay AS root", "sender", "at AS departs"),
            ["root"],
            n_relays,
        )
        .join(relays.selectExpr("relay AS node", "at AS arrives"), "node")
        .selectExpr(
            "sender AS node",
            "departs",
            "node AS next",
            "arrives",
            "depth + 1 AS length",
        )
    )


@materialize_and_clean_up
def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    edges_per_shard: int = 100_000,
) -> DataFrame:
    """Compute PageRank as ``node, score`` for ``source, target, weight`` edges without self-loops. Scores sum to 1.

    A dangling node distributes its score uniformly, just as teleportation does. The scores are therefore
    proportional to the solution of ``x = 1 + damping * inflow(x)``, which can be iterated without a global
    sum. If an iteration's residuals all lie between ``low`` and ``high``, each value was between
    ``1 - high`` and ``1 - low`` times its limit. This bound guarantees convergence to within ``tolerance``.

    Every few iterations, Anderson acceleration replaces the scores with the combination of recent ones that
    minimizes the residual. This speeds up hub nodes, which converge more slowly the larger they are.
    """
    nodes, adjacency = _build_sharded_adjacency(materialize(edges), edges_per_shard)
    n_nodes, has_hubs = nodes.selectExpr("count(*)", "bool_or(shards > 1)").first()
    scores = nodes.select(
        col("id").alias("source"), "shards", lit(1 / (1 - damping)).alias("score")
    )
    agg_exprs = [
        (1 + damping * expr("sum(score * share)")).alias("score"),
        expr("max(score) FILTER (WHERE source = target) AS previous"),
        expr("max(shards) FILTER (WHERE source = target) AS shards"),
    ]
    # With a sort-merge join, all iterations in a plan reuse one edge shuffle, and the scores are co-partitioned.
    adjacency, history = adjacency.hint("merge"), None
    # Residuals shrink by ``damping`` per iteration, so this many suffice even if rounding on a hub masks convergence.
    max_iterations = math.ceil(
        math.log(tolerance * (1 - damping) / (4 * max(n_nodes, 1)), damping)
    )
    for _ in range(0, max_iterations, _STEPS_PER_PLAN):
        for _ in range(_STEPS_PER_PLAN):
            if has_hubs:
                replicated_scores = scores.withColumn(
                    "shard", expr("explode(sequence(0, shards - 1))")
                )
                contributions = adjacency.join(replicated_scores, ["source", "shard"])
            else:
                contributions = adjacency.join(scores, "source")
            contributions = contributions.selectExpr(
                "source", "shards", "score", "inline(edges)"
            )
            scores = (
                contributions.groupBy("target")
                .agg(*agg_exprs)
                .withColumnRenamed("target", "source")
            )
        history = _with_score_history(scores, history)
        scores, low, high, total = _extrapolate_scores(history)
        if total is None or high - low < tolerance * (1 - high):
            break
    node_scores = scores.join(nodes, col("source") == col("id"))
    return node_scores.select("node", (col("score") / total).alias("score"))


def _with_score_history(scores: DataFrame, history: DataFrame | None) -> DataFrame:
    """Return ``source, shards, scores, changes`` with the recent scores and their residuals, newest first."""
    latest = scores.selectExpr(
        "source",
        "shards",
        "array(score) AS scores",
        "array(score - previous) AS changes",
    )
    if history is None:
        return materialize(latest)
    older = history.selectExpr(
        "source", "scores AS older_scores", "changes AS older_changes"
    ).hint("merge")
    arrays = (
        F.slice(concat(name, f"older_{name}"), 1, _PAGE_RANK_HISTORY_SIZE).alias(name)
        for name in latest.columns[2:]
    )
    return materialize(latest.join(older, "source").select("source", "shards", *arrays))


def _extrapolate_scores(
    history: DataFrame,
) -> tuple[DataFrame, float | None, float | None, float | None]:
    """Return the next ``source, shards, score`` iterate, its minimum and maximum residual, and its total score.

    The update is affine, so for weights that sum to 1, the residual of a combination of scores is the same
    combination of their residuals. The latest scores are kept unless extrapolation lowers the L1 norm of the
    residual, which preserves the bound on the number of iterations.
    """
    lags = range(_PAGE_RANK_HISTORY_SIZE)
    # Term 0 is the latest residual. The others are the differences between each older residual and the latest.
    terms = [
        "changes[0]",
        *(f"coalesce(get(changes, {n}) - changes[0], 0)" for n in lags[1:]),
    ]
    dot_products = history.selectExpr(
        *(f"coalesce(sum({a} * {b}), 0)" for a in terms for b in terms)
    ).first()
    gram_matrix = np.reshape(dot_products, (len(lags), len(lags)))
    norms = np.sqrt(gram_matrix.diagonal()[1:])
    norms[norms == 0] = 1
    normalized_gram = gram_matrix[1:, 1:] / np.outer(norms, norms)
    weights = (
        np.linalg.lstsq(normalized_gram, -gram_matrix[1:, 0] / norms, rcond=1e-12)[0]
        / norms
    )

    def get_latest(name: str) -> Column:
        return col(name)[0]

    def extrapolate(name: str) -> Column:
        deltas = (
            coalesce(get(name, n) - get_latest(name), lit(0)) * float(w)
            for n, w in enumerate(weights, 1)
        )
        return sum(deltas, get_latest(name))

    def summarize(residual: Column, score: Column) -> Column:
        return array(
            F.sum(F.abs(residual)), F.min(residual), F.max(residual), F.sum(score)
        )

    latest_stats, extrapolated_stats = history.select(
        *(summarize(fn("changes"), fn("scores")) for fn in (get_latest, extrapolate))
    ).first()
    fn, (_, low, high, total) = (
        (extrapolate, extrapolated_stats)
        if latest_stats[0] and extrapolated_stats[0] < latest_stats[0]
        else (get_latest, latest_stats)
    )
    return (
        history.select("source", "shards", fn("scores").alias("score")),
        low,
        high,
        total,
    )


def _build_sharded_adjacency(
    edges: DataFrame, edges_per_shard: int
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes as ``node, id, shards`` and their adjacency lists, by id, as ``source, shard, edges``.

    The ``edges`` column is an array of ``target, share``, so each iteration sorts and joins one row per node
    rather than per edge. ``share`` is the edge's fraction of its source's outgoing weight. A hub's edges are
    hashed into several shards to avoid skew. Every node also gets a zero-weight self-loop, so that it is not
    dropped during an iteration if it has no incoming edges.
    """
    nodes = materialize(
        edges.selectExpr("stack(2, source, weight, target, NULL) AS (node, weight)")
        .groupBy("node")
        .agg(
            F.sum("weight").alias("sent"),
            (floor(F.count("weight") / edges_per_shard) + 1).alias("shards"),
        )
        .withColumn("id", monotonically_increasing_id())
    )
    outgoing = materialize(
        join_lookup(
            edges, nodes.toDF("source", "sent", "shards", "source_id"), ["source"]
        )
    )
    normalized_edges = (
        join_lookup(outgoing, nodes.selectExpr("node AS target", "id"), ["target"])
        .selectExpr("source_id", "pmod(xxhash64(id), shards)", "id", "weight / sent")
        .toDF("source", "shard", "target", "share")
    )
    by_source = normalized_edges.union(nodes.selectExpr("id", "0", "id", "0D")).groupBy(
        "source", "shard"
    )
    return nodes, materialize(
        by_source.agg(collect_list(struct("target", "share")).alias("edges"))
    )
