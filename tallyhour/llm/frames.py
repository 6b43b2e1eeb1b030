"""DataFrame helpers that preserve the caller's columns and avoid column name collisions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, explode, struct, xxhash64


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator so that it is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it, which would
    parse a text once per reference. It does not inline through a generator.
    """
    return explode(array(expr))


def with_derived_columns(
    df: DataFrame,
    expensive_expr: Column,
    derive: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Evaluate ``expensive_expr`` once per row and add the columns that ``derive`` builds from the result."""
    temp_col = unique_column_name(df, "costly")
    return (
        df.withColumn(temp_col, evaluate_once(expensive_expr))
        .withColumns(dict(derive(col(temp_col))))
        .drop(temp_col)
    )


def pack_row(*columns: str) -> Column:
    """Pack ``columns`` (all by default) into a single struct column ``row`` to avoid name collisions."""
    return struct(*columns or "*").alias("row")


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the fields packed by ``pack_row``, then ``extra_cols``, which replace any fields of the same name."""
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in field_names), *extra_cols
    )


def document_key() -> Column:
    """Build a non-null 128-bit join key that distinguishes different texts with the same ``doc_id``."""
    return concat_ws(":", F.hex(xxhash64("doc_id")), F.hex(xxhash64("text")))
