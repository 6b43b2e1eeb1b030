"""Cluster near-duplicate pairs into connected components, each identified by its smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count

from tallyhour.operators.graph import connected_components
from tallyhour.operators.skew import HOT_KEY_SHARE_DIVISOR
from tallyhour.sources.scratch import materialize_and_clean_up, materialize


def skew_join_groups(
    df: DataFrame, groups: DataFrame, join_key: str, size_col: str
) -> DataFrame:
    """Join ``df`` to ``groups``, which has one row per ``join_key`` with the group's size in ``size_col``.

    Both inputs should be materialized. Only a few hot keys can each hold a large share of the rows. Their groups
    are broadcast to avoid shuffling those rows, and the remaining keys use a shuffle join.
    """
    n_rows = groups.agg(F.sum(size_col)).first()[0] or 0
    hot_groups = broadcast(
        groups.filter(col(size_col) * HOT_KEY_SHARE_DIVISOR > n_rows)
    )
    return df.join(hot_groups, join_key).union(
        df.join(hot_groups, join_key, "left_anti").join(groups, join_key)
    )


@materialize_and_clean_up
def with_component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add each node's connected ``component`` (a representative node) and ``component_id`` (its minimum ``first_id``).

    A ``node`` represents a set of exact duplicates. ``links`` holds undirected ``node, neighbour`` edges.
    """
    symmetric_edges = links.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    labelled_nodes = nodes.join(connected_components(symmetric_edges), "node", "left")
    labelled_nodes = materialize(
        labelled_nodes.withColumn("component", coalesce("component", "node"))
    )
    components = labelled_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id"), count("*").alias("n_nodes")
    )
    return skew_join_groups(
        labelled_nodes, materialize(components), "component", "n_nodes"
    ).drop("n_nodes")
