"""A persisted table of hourly partner balances, refreshed incrementally without replaying the ledger."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_micros, when

from tallyhour.functions.money import (
    exact_decimal_sum,
    coalesce_zero,
    cast_decimals_to_double,
)
from tallyhour.functions.utc import hour_ceiling, utc_date
from tallyhour.operators import flows, merges
from tallyhour.operators.running import cumulative_window
from tallyhour.periods import MICROSECOND, Period
from tallyhour.plans.accrual import Accrual
from tallyhour.sources.inputs import Inputs
from tallyhour.sources.scans import filter_by_arrival_time
from tallyhour.sources.scratch import materialize, scratch_scope
from tallyhour.sources.store import Store
from tallyhour.terms import Terms

HOURLY_BALANCES = "hourly_balances"
HOURLY_FLOWS = "hourly_flows"
_KEY_COLUMNS = ["partner", "hr"]
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class HourlyBalanceTable:
    """Hourly balances, stored with the underlying hourly flows and the source row count for each day.

    Sources are append-only, so a changed row count identifies a day with new data, even if it arrived late or
    out of order. A refresh counts the rows, without reading addresses or amounts, and recomputes the flows for
    the changed days only. Those days are overwritten rather than appended to, so no row is missed or applied twice.
    """

    def __init__(self, store: Store, terms: Terms):
        self._store, self._terms = store, terms

    @property
    def period(self) -> Period | None:
        """The period the table covers, or ``None`` if the table does not exist yet."""
        return (
            Period(self._saved("start"), self._saved("end"))
            if HOURLY_BALANCES in self._store
            else None
        )

    @property
    def arrived_through(self) -> datetime | None:
        """The high-water mark: the latest ``ingested_at`` among the rows applied so far."""
        return self._saved("arrived_through")

    def read(self) -> DataFrame:
        """Return ``partner, hr, balance, correction``. The correction is null for the most recently added hours."""
        correction = when(
            col("hr") < self._saved("added_from"), expr("balance - first_balance")
        )
        return cast_decimals_to_double(
            self._store.read(HOURLY_BALANCES).select(
                *_KEY_COLUMNS, "balance", correction.alias("correction")
            )
        )

    @scratch_scope()
    def refresh(
        self, inputs: Inputs, period: Period, arrived_before: datetime | None = None
    ) -> None:
        """Update the table through the end of ``period``, using the rows ingested before ``arrived_before``.

        An existing table keeps its start time and never shrinks.
        """
        self._store.pin(token=self._terms.token, registry=inputs.digest("registry"))
        stored_period = self.period
        if stored_period is not None:
            period = Period(stored_period.start, max(stored_period.end, period.end))
            if (
                arrived_before
                and self.arrived_through
                and arrived_before <= self.arrived_through
            ):
                raise ValueError(
                    f"the table already holds rows that arrived at {self.arrived_through}"
                )

        filtered_inputs = inputs.replace(
            transfers=filter_by_arrival_time(inputs.transfers, end=arrived_before),
            balances=filter_by_arrival_time(inputs.balances, end=arrived_before),
        )
        accrual = Accrual(filtered_inputs, period, self._terms)
        # Opening snapshots are dated the day before the first transfer, so no day has rows from both sources.
        opening_snapshots = accrual.snapshots.filter(col("day") == period.anchor_day)
        transfers = accrual.transfers.withColumn("day", col("block_date"))
        source_counts = dict(
            opening_snapshots.select("day")
            .union(transfers.select("day"))
            .groupBy("day")
            .count()
            .collect()
        )
        applied_counts = self._store.progress.get("rows_by_day", {})
        stale_days = [
            day
            for day, n_rows in source_counts.items()
            if applied_counts.get(day.isoformat()) != n_rows
        ]
        if not stale_days and period == stored_period:
            return

        source_flows = flows.build_flows_from_snapshot(
            opening_snapshots, transfers, period.first_day, ["day", "ingested_at"]
        )
        recomputed_flows = (
            flows.filter_tracked(
                source_flows.filter(col("day").isin(stale_days)), inputs.registry
            )
            .groupBy("day", "partner", hour_ceiling("block_time").alias("hr"))
            .agg(
                exact_decimal_sum("delta").alias("delta"),
                F.max("ingested_at").alias("arrived"),
            )
        )
        merges.replace_days(self._store, HOURLY_FLOWS, recomputed_flows, stale_days)
        hourly_flows = self._store.read(HOURLY_FLOWS)
        changed_balances = materialize(self._changed_hours(accrual.grid, hourly_flows))
        merges.upsert(
            self._store, HOURLY_BALANCES, changed_balances, _KEY_COLUMNS, utc_date("hr")
        )

        timestamps = {"start": period.start, "end": period.end}
        if period != stored_period:
            timestamps["added_from"] = (
                period.start if stored_period is None else stored_period.end
            )
        if (
            watermark_micros := hourly_flows.select(
                unix_micros(F.max("arrived"))
            ).first()[0]
        ) is not None:
            timestamps["arrived_through"] = _EPOCH + watermark_micros * MICROSECOND
        self._store.publish(
            rows_by_day={
                day.isoformat(): n_rows for day, n_rows in source_counts.items()
            },
            **{name: timestamp.isoformat() for name, timestamp in timestamps.items()},
        )

    def _changed_hours(self, grid: DataFrame, hourly_flows: DataFrame) -> DataFrame:
        """Return ``partner, hr, balance, first_balance`` for the hours that are new or whose balance has changed."""
        hourly_df = grid.join(
            hourly_flows.groupBy(_KEY_COLUMNS).agg(F.sum("delta").alias("delta")),
            _KEY_COLUMNS,
            "left",
        )
        hourly_df = hourly_df.select(
            *_KEY_COLUMNS,
            coalesce_zero(
                F.sum("delta").over(cumulative_window(["partner"], "hr"))
            ).alias("balance"),
        )
        if HOURLY_BALANCES not in self._store:
            return hourly_df.withColumn("first_balance", col("balance"))
        return (
            hourly_df.join(
                self._store.read(HOURLY_BALANCES).withColumnRenamed(
                    "balance", "stored"
                ),
                _KEY_COLUMNS,
                "left",
            )
            .filter("balance IS DISTINCT FROM stored")
            .selectExpr(
                *_KEY_COLUMNS,
                "balance",
                "coalesce(first_balance, balance) AS first_balance",
            )
        )

    def _saved(self, name: str) -> datetime | None:
        iso_timestamp = self._store.progress.get(name)
        return None if iso_timestamp is None else datetime.fromisoformat(iso_timestamp)
