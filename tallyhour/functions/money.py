"""Exact arithmetic on token amounts.

Sources store amounts as doubles that represent decimals of at most six places. Summing them as doubles
would make totals depend on row order and leave rounding residue in balances that should be zero. Sums
therefore use decimals, and are cast back to double only to apply a rate or for job output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when
from pyspark.sql.types import DecimalType

from tallyhour.functions import ColumnOrName, as_column

MONEY = "decimal(38,6)"


def exact_decimal_sum(amount: ColumnOrName) -> Column:
    """Sum source doubles exactly as decimals; null if all values are null.

    Each double is converted via its string representation. Values and totals must stay below 1e32 tokens.
    """
    return F.sum(as_money(amount))


def as_money(amount: ColumnOrName) -> Column:
    return as_column(amount).cast(MONEY)


def coalesce_zero(amount: ColumnOrName) -> Column:
    return coalesce(amount, lit(0))


def clamp_non_negative(amount: Column) -> Column:
    """Clamp negative amounts to zero. Unlike ``greatest``, this preserves nulls."""
    return when(amount < 0, 0).otherwise(amount)


def round_cents(amount: ColumnOrName) -> Column:
    """Round a double or decimal to cents, half away from zero, and return a double."""
    return F.round(as_column(amount) * 100).cast("double") / 100


def _to_cents(amount: ColumnOrName) -> Column:
    return rint(as_column(amount) * 100)


def to_integer_cents(amount: ColumnOrName) -> Column:
    """Convert a double already rounded to cents to an integer number of cents."""
    return _to_cents(amount).cast("long")


def cents_sum(amount: ColumnOrName) -> Column:
    """Sum doubles already rounded to cents. The total is exact to the cent."""
    return F.sum(_to_cents(amount)) / 100


def cents_difference(amount: ColumnOrName, subtrahend: ColumnOrName) -> Column:
    """Subtract two doubles already rounded to cents. The result is exact to the cent."""
    return (_to_cents(amount) - _to_cents(subtrahend)) / 100


def cents_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, both already rounded to cents; null if ``total`` is zero.

    Dividing integer cents stops floating-point error from pushing a ratio that equals a threshold past it.
    """
    return try_divide(_to_cents(part) * 100, _to_cents(total))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, the output type for amounts."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})


def round_columns_to_cents(df: DataFrame, *columns: str) -> DataFrame:
    """Round the given columns to cents. Jobs do this once, after all other arithmetic."""
    return df.withColumns({name: round_cents(name) for name in columns})
