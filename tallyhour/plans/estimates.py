"""Approximate aggregations using fixed-size sketches. Each task shuffles a few sketches instead of raw addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from tallyhour.functions.utc import week_start_from_date
from tallyhour.operators import flows
from tallyhour.sources.inputs import Inputs, Source
from tallyhour.sources.scans import scan_transfers
from tallyhour.sources.schemas import InputError
from tallyhour.sources.scratch import materialize
from tallyhour.terms import DEFAULT_TERMS, Terms

__all__ = [
    "approx_active_addresses",
    "approx_transfer_quantiles",
    "approx_busiest_addresses",
    "approx_depositor_overlap",
]

# Capped because the names of all paired partners are sent to every task as a single array.
MAX_PAIRED_PARTNERS = 100_000

# Distinct-count sketches of 2^15 entries have a standard error of about 0.6%.
_LOG_SKETCH_SIZE = 15
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

TRAILING_DAYS = (1, 7, 30)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_active_addresses(
    spark: SparkSession, source: Source, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Estimate the distinct addresses that used the token on each day and in the trailing 7 and 30 days.

    One HyperLogLog sketch is built per day, and the longer windows are unions of the daily sketches.
    """
    transfers = scan_transfers(Inputs.of(spark, source).transfers, terms.token)
    daily_sketches = (
        flows.signed_flows(transfers, ["block_date"])
        .groupBy("block_date")
        .agg(hll_sketch_agg(xxhash64("address"), _LOG_SKETCH_SIZE).alias("sketch"))
    )
    age = col("age")
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(age < days, col("sketch")))).alias(
            f"active_{days}d"
        )
        for days in TRAILING_DAYS
    ]
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(TRAILING_DAYS) - 1)))
        )
        .groupBy(date_add("block_date", age).alias("block_date"))
        .agg(*estimates, F.min(age).alias("days_idle"))
        .filter("days_idle = 0")
        .drop("days_idle")
    )


def approx_transfer_quantiles(
    spark: SparkSession, source: Source, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile deposit and withdrawal amounts per partner and week."""
    inputs = Inputs.of(spark, source)
    depositor_flows = flows.get_depositor_flows(
        scan_transfers(inputs.transfers, terms.token), inputs.registry, ["block_date"]
    )
    direction = when(col("delta") > 0, "deposit").otherwise("withdrawal")
    percentiles = percentile_approx(
        F.abs("delta"), list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return depositor_flows.groupBy(
        week_start_from_date("block_date").alias("week_start"),
        "partner",
        direction.alias("direction"),
    ).agg(
        count("*").alias("n_transfers"),
        *(percentiles[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def approx_busiest_addresses(
    spark: SparkSession,
    source: Source,
    terms: Terms = DEFAULT_TERMS,
    min_share: float = 0.005,
) -> DataFrame:
    """Return the addresses that receive at least ``min_share`` of a month's transfers, with their partner if any.

    There are no false negatives, but addresses with a share as low as 80% of ``min_share`` may be included.
    """
    inputs = Inputs.of(spark, source)
    # This many counters keeps the error of each estimated share below a tenth of ``min_share``.
    n_counters = int(40 / min_share)
    share_threshold = 0.9 * min_share
    top_recipients = expr(
        f"approx_top_k(to_owner, {int(2 / share_threshold)}, {n_counters})"
    )
    heavy_hitters = (
        scan_transfers(inputs.transfers, terms.token)
        .filter("to_owner IS NOT NULL")
        .groupBy("block_month")
        .agg(count("*").alias("n_transfers"), top_recipients.alias("frequent"))
        .select(
            "block_month",
            "n_transfers",
            inline("frequent").alias("address", "est_transfers"),
        )
        .filter(col("est_transfers") >= share_threshold * col("n_transfers"))
    )
    return flows.with_partner(heavy_hitters, inputs.registry).select(
        "block_month", "address", "partner", "est_transfers"
    )


def approx_depositor_overlap(
    spark: SparkSession, source: Source, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Estimate the size of the union and intersection of depositors for each pair of partners.

    The self-join is on per-partner sketches rather than depositors, so its cost depends on the registry size and
    not the ledger size. Raises ``InputError`` if more than ``MAX_PAIRED_PARTNERS`` partners have deposits.
    """
    inputs = Inputs.of(spark, source)
    depositor_flows = flows.get_depositor_flows(
        scan_transfers(inputs.transfers, terms.token), inputs.registry, keep=[]
    )
    sketches = materialize(
        depositor_flows.filter("delta > 0")
        .groupBy("partner")
        .agg(theta_sketch_agg(xxhash64("address"), _LOG_SKETCH_SIZE).alias("sketch"))
    )
    if sketches.count() > MAX_PAIRED_PARTNERS:
        raise InputError(
            f"registry: more than {MAX_PAIRED_PARTNERS} partners have deposits, too many to pair"
        )
    partner_names = sketches.select(collect_list("partner")).scalar()
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", _LOG_SKETCH_SIZE)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    # Repartition before exploding: the sketches fit in one task, but their pairs do not.
    return (
        sketches.toDF("partner_a", "sketch_a")
        .repartition(spark.sparkContext.defaultParallelism, "partner_a")
        .withColumn("names", partner_names)
        .withColumn("partner_b", explode("names"))
        .filter("partner_a < partner_b")
        .join(sketches.toDF("partner_b", "sketch_b"), "partner_b")
        .select(
            "partner_a",
            "partner_b",
            union_size.alias("n_either"),
            least(intersection_size, union_size).alias("n_both"),
        )
    )
