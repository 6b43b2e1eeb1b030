"""Jobs that decode parameter changes from call traces and audit which calls set the rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, lower, struct, when

from tallyhour.functions.calldata import (
    has_selector,
    has_words,
    encode_name_word,
    with_word_digits,
    word_at,
    word_to_double,
    word_to_name,
)
from tallyhour.operators import broadcasts
from tallyhour.operators.running import with_previous_value, sliced_evenly
from tallyhour.sources.inputs import Inputs, Source
from tallyhour.sources.scratch import materialize
from tallyhour.terms import DEFAULT_TERMS, Terms

__all__ = ["decode_parameter_calls", "rate_call_audit"]


def decode_parameter_calls(
    spark: SparkSession, source: Source, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Decode the parameter history of every contract into typed columns, preserving 256-bit values exactly.

    Returns one row per successful call with complete calldata. ``parameter_name`` is null unless it is
    printable text, and ``changed`` is false when the call repeats the parameter's previous value.
    """
    traces = Inputs.of(spark, source).traces
    parameter_calls = (
        traces.filter("success AND to_address IS NOT NULL")
        .filter(has_selector("input", terms.selector) & has_words("input", 2))
        .select(
            "trace_id",
            "block_time",
            "to_address",
            word_at("input", 0).alias("key"),
            word_at("input", 1).alias("value"),
        )
        .distinct()
    )
    partition_keys = ["to_address", "key"]
    order = ["block_time", "trace_id"]
    history = with_previous_value(
        sliced_evenly(parameter_calls, partition_keys, order),
        partition_keys,
        order,
        "value",
        "old",
    )
    return with_word_digits(history, "value", "value_text").select(
        "trace_id",
        "block_time",
        lower(F.hex("to_address")).alias("contract"),
        word_to_name("key").alias("parameter_name"),
        "value_text",
        word_to_double("value").alias("value_double"),
        expr("value IS DISTINCT FROM old").alias("changed"),
    )


def rate_call_audit(
    spark: SparkSession, source: Source, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Report whether each parameter call to the vault set the payout rate and, if not, why.

    ``status`` is the first match among ``failed``, ``short_input``, ``other_key`` and ``before_start``.
    Of the remaining calls, the latest per day is ``effective`` and the others are ``superseded``.
    """
    traces = Inputs.of(spark, source).traces
    rejection_reason = (
        when(expr("success IS NOT TRUE"), "failed")
        .when(~has_words("input", 2), "short_input")
        .when(word_at("input", 0) != lit(encode_name_word(terms.rate_key)), "other_key")
        .when(col("block_date") < terms.start_date, "before_start")
    )
    calls = materialize(
        traces.filter(
            (col("to_address") == lit(terms.vault))
            & has_selector("input", terms.selector)
        )
        .select(
            "trace_id",
            "block_time",
            "block_date",
            word_at("input", 1).alias("value"),
            rejection_reason.alias("fault"),
        )
        .distinct()
    )
    # Bytewise comparison of equal-length words matches the order of their unsigned integer values.
    sort_key = when(col("fault").isNull(), struct("block_time", "value", "trace_id"))
    effective_calls = calls.groupBy("block_date").agg(
        F.max(sort_key)["trace_id"].alias("winner")
    )
    is_superseded = expr("fault IS NULL AND trace_id != winner")
    return calls.join(broadcasts.counted(effective_calls), "block_date").select(
        "trace_id",
        "block_time",
        coalesce(
            "fault", when(is_superseded, "superseded").otherwise("effective")
        ).alias("status"),
        when(is_superseded, col("winner")).alias("superseded_by"),
    )
