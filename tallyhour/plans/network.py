"""Transfer graph analysis of untracked (residual) addresses: clustering, fund tracing and PageRank."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, expr, greatest, least, struct

from tallyhour.functions.utc import utc_date
from tallyhour.operators import flows, graph
from tallyhour.operators.skew import join_lookup
from tallyhour.sources.inputs import Inputs, Source
from tallyhour.sources.scans import scan_transfers
from tallyhour.sources.scratch import materialize
from tallyhour.terms import DEFAULT_TERMS, Terms

__all__ = [
    "wallet_clusters",
    "dropped_partner_fund_trace",
    "funding_roots",
    "flow_rank",
]


def _scan_positive_transfers(inputs: Inputs, terms: Terms) -> DataFrame:
    return scan_transfers(inputs.transfers, terms.token).filter("amount > 0")


def wallet_clusters(
    spark: SparkSession,
    source: Source,
    terms: Terms = DEFAULT_TERMS,
    max_links: int = 10,
) -> DataFrame:
    """Cluster untracked addresses with reciprocal transfers, which may belong to a single holder.

    Two addresses are linked when each has sent funds to the other. An address with more than ``max_links``
    links is treated as a service, such as an exchange, and excluded. A cluster's ID is its smallest address.
    """
    inputs = Inputs.of(spark, source)
    transfers = _scan_positive_transfers(inputs, terms).filter("from_owner != to_owner")
    edges = materialize(
        flows.with_transfer_partners(transfers, inputs.registry)
        .filter("from_partner IS NULL AND to_partner IS NULL")
        .groupBy(
            least("from_owner", "to_owner").alias("a"),
            greatest("from_owner", "to_owner").alias("b"),
        )
        .agg(
            expr(
                "bool_or(from_owner < to_owner) AND bool_or(from_owner > to_owner) AS mutual"
            )
        )
        .filter("mutual")
        .selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    )
    hubs = edges.groupBy("node").count().filter(col("count") > max_links).select("node")
    non_hub_edges = edges.join(hubs, "node", "left_anti").join(
        hubs.toDF("neighbour"), "neighbour", "left_anti"
    )
    members = graph.connected_components(non_hub_edges)
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    assignments = join_lookup(members, materialize(clusters), ["component"])
    return assignments.selectExpr("node AS address", "cluster_id", "cluster_size")


def dropped_partner_fund_trace(
    spark: SparkSession, source: Source, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Find the untracked addresses that a partner's funds could have reached since its membership ended.

    A path is a chain of transfers of any amount, with non-decreasing timestamps, starting at or after the
    membership ended. ``reached_at`` is the earliest arrival time and ``hops`` is the shortest path length.
    """
    inputs = Inputs.of(spark, source)
    origins = materialize(
        inputs.memberships.groupBy("partner")
        .agg(
            F.max("valid_to").alias("exit"),
            bool_and(col("valid_to").isNotNull()).alias("dropped"),
        )
        .filter("dropped")
        .join(inputs.registry, "partner")
        .selectExpr("partner AS origin", "lookup_address AS node", "exit AS reached_at")
    )
    first_exit_date = origins.select(utc_date(F.min("reached_at"))).first()[0]
    transfers_since_exit = scan_transfers(
        _scan_positive_transfers(inputs, terms), None, first_exit_date or date.max
    )
    inflows = transfers_since_exit.filter("from_owner != to_owner").withColumnRenamed(
        "to_owner", "address"
    )
    edges = flows.filter_untracked(inflows, inputs.registry).select(
        "from_owner", "address", "block_time"
    )
    arrivals = graph.find_earliest_arrivals(origins, edges.toDF("node", "next", "at"))
    return arrivals.toDF("partner", "address", "reached_at", "hops")


def funding_roots(
    spark: SparkSession, source: Source, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Trace each untracked address's initial funding back to a partner, a mint or an older holder.

    ``funder`` is the sender of the address's first transfer, or null if that transfer was a mint or
    was outgoing. ``depth`` is the number of funder links between the address and its ``root_address``.
    """
    inputs = Inputs.of(spark, source)
    order_cols = ["block_time", "transfer_id", "ingested_at"]
    transfers = _scan_positive_transfers(inputs, terms).filter(
        "from_owner IS DISTINCT FROM to_owner"
    )
    untracked_flows = flows.filter_untracked(
        flows.signed_flows(transfers, [*order_cols, "from_owner"]), inputs.registry
    )
    holders = (
        untracked_flows.groupBy("address")
        .agg(F.min(struct(*order_cols, "from_owner"))["from_owner"].alias("sender"))
        .selectExpr(
            "address AS node",
            "nullif(sender, address) AS parent",
            "CASE WHEN sender IS NULL THEN 'mint' ELSE 'older_holder' END AS kind",
        )
    )
    nodes = materialize(
        holders.union(inputs.registry.selectExpr("lookup_address", "NULL", "'partner'"))
    )
    roots = nodes.filter("parent IS NULL").selectExpr(
        "node AS root", "kind AS root_kind"
    )
    return (
        join_lookup(graph.find_forest_roots(nodes), roots, ["root"])
        .join(nodes.filter("kind != 'partner'"), "node")
        .selectExpr(
            "node AS address",
            "parent AS funder",
            "root AS root_address",
            "root_kind",
            "depth",
        )
    )


def flow_rank(
    spark: SparkSession, source: Source, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Compute each address's amount-weighted PageRank to identify untracked venues as central as partners."""
    inputs = Inputs.of(spark, source)
    edges = (
        _scan_positive_transfers(inputs, terms)
        .filter("from_owner != to_owner")
        .groupBy(col("from_owner").alias("source"), col("to_owner").alias("target"))
        .agg(F.sum("amount").alias("weight"))
    )
    scores = graph.page_rank(edges).withColumnRenamed("node", "address")
    return flows.with_partner(scores, inputs.registry).select(
        "address", "partner", "score"
    )
