"""Schema definitions and validation for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class InputError(ValueError):
    """Raised when an input table is missing or invalid."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "transfers": _build_schema(
        transfer_id=LongType(),
        block_time=TimestampType(),
        block_date=DateType(),
        block_month=DateType(),
        token_symbol=StringType(),
        from_owner=StringType(),
        to_owner=StringType(),
        amount=DoubleType(),
        ingested_at=TimestampType(),
    ),
    "balances": _build_schema(
        day=DateType(),
        address=StringType(),
        token_symbol=StringType(),
        balance=DoubleType(),
        account_id=LongType(),
        ingested_at=TimestampType(),
    ),
    "traces": _build_schema(
        trace_id=LongType(),
        block_time=TimestampType(),
        block_date=DateType(),
        from_address=BinaryType(),
        to_address=BinaryType(),
        input=BinaryType(),
        success=BooleanType(),
        ingested_at=TimestampType(),
    ),
    "payments": _build_schema(
        payment_id=LongType(),
        week_start=DateType(),
        partner=StringType(),
        recipient=StringType(),
        paid=DoubleType(),
        paid_at=TimestampType(),
    ),
    "address_labels": _build_schema(
        address=StringType(), label=StringType(), labeled_on=DateType()
    ),
    "registry": _build_schema(lookup_address=StringType(), partner=StringType()),
    "bonuses": _build_schema(partner=StringType(), weekly_bonus=DoubleType()),
    "tolerances": _build_schema(
        partner=StringType(), max_abs=DoubleType(), max_pct=DoubleType()
    ),
    "memberships": _build_schema(
        partner=StringType(), valid_from=TimestampType(), valid_to=TimestampType()
    ),
}

# Join key of each lookup table. Keys must be unique, since duplicates would cause join fan-out.
LOOKUP_KEYS = {
    "registry": "lookup_address",
    "bonuses": "partner",
    "tolerances": "partner",
}


def validate_columns(
    table_name: str, actual_schema: StructType, *, allow_zoneless: bool = False
) -> None:
    """Raise ``InputError`` unless ``actual_schema`` contains every declared column with the expected type.

    ``allow_zoneless`` also accepts timestamps without a time zone, which the Parquet reader interprets as UTC.
    """
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table_name]:
        actual_type = actual_types.get(field.name)
        if allow_zoneless and actual_type == TimestampNTZType():
            actual_type = TimestampType()
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif actual_type != field.dataType:
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise InputError(f"{table_name}: {'; '.join(errors)}")


def validate_lookup(table_name: str, df: DataFrame) -> DataFrame:
    """Raise ``InputError`` if a lookup table has a duplicate key, a null key or a null partner."""
    key = LOOKUP_KEYS[table_name]
    not_null_condition = f"{key} IS NOT NULL AND partner IS NOT NULL"
    key_stats = df.groupBy(key).agg(
        count("*").alias("n"), expr(f"bool_and({not_null_condition}) AS complete")
    )
    violation = key_stats.filter("n > 1 OR NOT complete").first()
    if violation is not None:
        reason = (
            f"appears {violation.n} times"
            if violation.complete
            else "is in a row with a null"
        )
        raise InputError(f"{table_name}: {key} {violation[key]!r} {reason}")
    # This filter drops no rows. Without it, the optimizer infers the predicate for only some uses of
    # the DataFrame, which prevents them from reusing the same ledger scan.
    return df.filter(not_null_condition)
