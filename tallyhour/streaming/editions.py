"""Point-in-time versions (*editions*) of the current report, one for each hour in which data was ingested.

Each batch is aggregated into *facts*: hourly net flows per partner, daily snapshots and rate calls. A fact's
``known_at`` is the time of the first edition that includes it. The number of facts is bounded by partners and
hours regardless of input volume, and editions are computed from the facts alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    explode,
    last,
    lit,
    max_by,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from tallyhour.functions.money import (
    exact_decimal_sum,
    coalesce_zero,
    round_columns_to_cents,
)
from tallyhour.functions.utc import (
    explode_weeks,
    hour_ceiling,
    hour_floor,
    midnight,
    shift_timestamp,
    utc_date,
    week_start_from_date,
)
from tallyhour.operators import (
    broadcasts,
    calendars,
    flows,
    layout,
    payouts,
    rates,
    supply,
)
from tallyhour.periods import HOUR, WEEK, start_of_day
from tallyhour.sources.inputs import Inputs, Source
from tallyhour.sources.scans import scan_balances, scan_transfers
from tallyhour.sources.scratch import materialize
from tallyhour.sources.store import Store, get_distinct_partitions
from tallyhour.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, run_stream
from tallyhour.terms import DEFAULT_TERMS, Terms

__all__ = ["stream_live_payouts"]

FACTS, EDITIONS = "facts", "editions"


def stream_live_payouts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    terms: Terms = DEFAULT_TERMS,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Publish the current report as of the end of each hour in which a call, transfer or snapshot was ingested.

    An edition includes only rows ingested by its ``as_of``. Editions start once the ledger covers a full
    past week. When a lagging source delivers rows with older ingestion times, subsequent editions are recomputed.
    """
    inputs = Inputs.of(spark, source)
    store = Store.open(spark, output)
    store.pin(stream="live_payouts", terms=terms, registry=inputs.digest("registry"))

    def process_batch(batch: DataFrame) -> None:
        keys = [name for name in batch.columns if name != "amount"]
        new_facts = materialize(
            batch.groupBy(keys).agg(exact_decimal_sum("amount").alias("amount")),
            into=spark,
        )
        layout.append_to_log(store, FACTS, new_facts)
        facts = store.read(FACTS)
        is_affected = col("as_of") >= timestamp_micros(
            lit(new_facts.select(unix_micros(F.min("known_at"))).first()[0])
        )
        due_editions = broadcasts.counted(
            facts.selectExpr("known_at AS as_of")
            .filter(
                is_affected & (col("as_of") > start_of_day(terms.ledger_start + WEEK))
            )
            .distinct()
            .withColumn("week", week_start_from_date(utc_date("as_of")))
        )
        weeks = get_distinct_partitions(due_editions, "week")
        reports = (
            _EditionBuilder(facts, due_editions, weeks, inputs, terms)
            .report()
            .withColumn("week", week_start_from_date(utc_date("as_of")))
        )
        if EDITIONS in store:
            reports = reports.unionByName(
                store.read(EDITIONS, weeks).filter(~is_affected)
            )
        store.replace_partitions(
            EDITIONS, layout.repartition_for_write(reports, "week"), "week", weeks
        )

    run_stream(_build_fact_stream(inputs, terms, pace), store, process_batch, pace)
    return store.read(EDITIONS).drop("week")


def _build_fact_stream(inputs: Inputs, terms: Terms, pace: TriggerConfig) -> DataFrame:
    """Union the three source streams into ``kind, known_at`` and, as applicable, ``partner, day, t, amount, ray``."""
    streams = [
        inputs.stream(name, pace.max_files_per_batch)
        for name in ("traces", "transfers", "balances")
    ]
    traces, transfers, balances = streams
    time_columns = ["block_date", "block_time", "ingested_at"]
    partner_flows = flows.attribute_transfers(
        scan_transfers(transfers, terms.token), inputs.registry, time_columns
    )
    snapshots = flows.with_partner(
        scan_balances(balances, terms.token), inputs.registry
    )
    rate_calls = rates.decode_rate_calls(traces, terms)
    facts_by_kind = {
        "flow": partner_flows.withColumn("t", hour_ceiling("block_time")).selectExpr(
            "ingested_at", "partner", "block_date AS day", "t", "delta AS amount"
        ),
        "snapshot": snapshots.selectExpr(
            "ingested_at", "partner", "day", "balance AS amount"
        ),
        "rate": rate_calls.selectExpr(
            "ingested_at",
            "block_date AS day",
            "block_time AS t",
            "rate_per_second_ray AS ray",
        ),
        "arrival": reduce(
            DataFrame.union, (stream.select("ingested_at") for stream in streams)
        ),
    }
    all_facts = _union_by_name(
        *(facts.withColumn("kind", lit(kind)) for kind, facts in facts_by_kind.items())
    )
    return all_facts.withColumn(
        "known_at", shift_timestamp(hour_floor("ingested_at"), HOUR)
    ).drop("ingested_at")


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _edition_period_start() -> Column:
    """Return the start of the week preceding an edition's ``week``."""
    return midnight(date_sub("week", 7))


def _explode_hours(editions: DataFrame) -> DataFrame:
    """Explode each edition into one row per hour it covers, with the hour in both ``hr`` and ``t``."""
    epoch_seconds = sequence(
        unix_seconds(_edition_period_start()),
        unix_seconds("as_of") - 1,
        lit(HOUR.seconds),
    )
    hours = editions.withColumn("t", explode(epoch_seconds))
    return hours.withColumns(dict.fromkeys(["t", "hr"], timestamp_seconds("t")))


def _cumulative_range_window(*keys: str) -> WindowSpec:
    """Return a cumulative window ordered by ``t`` within each edition and ``keys``.

    The default range frame includes ties with the current row, so events exactly on the hour count for that hour.
    """
    return Window.partitionBy("as_of", *keys).orderBy("t")


@dataclass(frozen=True)
class _EditionBuilder:
    """Builds the current report for each ``as_of`` in ``due`` whose ``week`` is in ``weeks``."""

    facts: DataFrame
    due: DataFrame
    weeks: list[date]
    inputs: Inputs
    terms: Terms

    def report(self) -> DataFrame:
        accruals = (
            supply.all_balances(
                self._balances(),
                self._supply(),
                self.terms.residual_label,
                ["as_of", "hr"],
            )
            .join(self._rates(), ["as_of", "hr"])
            .withColumn(
                "boost_hour",
                col("balance") * col("ssr_apy") / self.terms.hours_per_year,
            )
        )
        partner_payouts = payouts.prorate_bonus(
            payouts.rollup(accruals, "as_of", "partner", "window_label"),
            self.inputs.bonuses,
        )
        return round_columns_to_cents(
            payouts.pivot_periods(partner_payouts, ["as_of"]), *payouts.PIVOTED_AMOUNTS
        )

    def _seen(self, kind: str, last_week: Column) -> DataFrame:
        """Join each ``kind`` fact to the editions it is visible in, from its own week through ``last_week``."""
        facts = self.facts.filter(col("kind") == kind).withColumn(
            "week", explode_weeks(week_start_from_date("day"), last_week)
        )
        return facts.join(self.due, "week").filter("known_at <= as_of")

    def _snapshots(self) -> DataFrame:
        return self._seen("snapshot", week_start_from_date(date_add("day", 8))).filter(
            col("day") <= utc_date("as_of")
        )

    def _balances(self) -> DataFrame:
        opening_balances = (
            self._snapshots()
            .filter("partner IS NOT NULL AND day = week - 8")
            .withColumn("t", _edition_period_start())
        )
        net_flows = self._seen("flow", week_start_from_date(date_add("day", 7))).filter(
            "t < as_of"
        )
        weeks = explode(lit(self.weeks).cast("array<date>"))
        partners = (
            calendars.distinct_partners(self.inputs.registry)
            .withColumn("week", weeks)
            .join(self.due, "week")
        )
        # Repartition explicitly: AQE cannot anticipate that each of these few rows explodes into hundreds.
        n_partitions = int(self.inputs.spark.conf.get("spark.sql.shuffle.partitions"))
        hourly_grid = _explode_hours(partners.repartition(n_partitions, "as_of"))
        return (
            _union_by_name(
                hourly_grid,
                opening_balances.union(net_flows).select(
                    "as_of", "partner", "t", "amount"
                ),
            )
            .repartition("as_of")
            .withColumn(
                "balance",
                coalesce_zero(
                    F.sum("amount").over(_cumulative_range_window("partner"))
                ),
            )
            .filter("hr IS NOT NULL")
            .select("partner", "as_of", "hr", "balance")
        )

    def _supply(self) -> DataFrame:
        daily_supply = materialize(
            self._snapshots().groupBy("as_of", "day").agg(F.sum("amount").alias("own"))
        )
        latest_supply = daily_supply.groupBy("as_of").agg(
            max_by("own", "day").alias("newest")
        )
        return (
            _explode_hours(self.due.join(latest_supply, "as_of"))
            .withColumn("day", utc_date("hr"))
            .join(daily_supply, ["as_of", "day"], "left")
            .selectExpr("as_of", "hr", "coalesce(own, newest) AS total_supply")
        )

    def _rates(self) -> DataFrame:
        rate_calls = self._seen(
            "rate", lit(max(self.weeks, default=self.terms.ledger_start))
        ).selectExpr(
            "as_of",
            "day AS block_date",
            "t AS block_time",
            "ray AS rate_per_second_ray",
        )
        rate_steps = rates.build_rate_steps(
            rates.last_change_per_day(rate_calls, keys=["as_of"]), self.terms, ["as_of"]
        )
        label = when(col("hr") < midnight("week"), calendars.PAST_WEEK).otherwise(
            calendars.CURRENT_WEEK
        )
        return (
            _union_by_name(
                _explode_hours(self.due),
                rate_steps.selectExpr(
                    "as_of", "effective_time AS t", "struct(ssr_apy) AS step"
                ),
            )
            .withColumn(
                "step", last("step", ignorenulls=True).over(_cumulative_range_window())
            )
            .filter("hr IS NOT NULL")
            .select("as_of", "hr", "step.ssr_apy", label.alias("window_label"))
        )
