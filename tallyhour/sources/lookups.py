"""Build lookup tables from in-memory rows, for programmes that keep them in configuration rather than storage."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyhour.sources.schemas import SCHEMAS, validate_lookup


def create_partner_registry(
    spark: SparkSession, rows: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a registry from ``(partner, address)`` pairs. Partners may repeat, but addresses must be unique."""
    return _create_lookup_table(
        spark, "registry", [(address, partner) for partner, address in rows]
    )


def create_bonus_schedule(
    spark: SparkSession, rows: Iterable[tuple[str, float]]
) -> DataFrame:
    """Create a bonus table from ``(partner, weekly_bonus)`` pairs. Partners must be unique."""
    return _create_lookup_table(
        spark, "bonuses", [(partner, float(bonus)) for partner, bonus in rows]
    )


def _create_lookup_table(
    spark: SparkSession, table_name: str, rows: list[tuple]
) -> DataFrame:
    return validate_lookup(table_name, spark.createDataFrame(rows, SCHEMAS[table_name]))
