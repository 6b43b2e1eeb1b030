"""Audit how document filters overlap and how many documents each one removes under every filter ordering.

Each text is scanned once by a byte-level transducer. After that, only the set of filters a document fails matters,
so the corpus is aggregated to one row per failure set and every ordering is evaluated on that small aggregate.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    expr,
    from_json,
    inline,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from tallyhour.llm.batches import apply_text_udf
from tallyhour.llm.frames import pack_row, unpack_row
from tallyhour.llm.groups import skew_join_groups
from tallyhour.llm.transducer import COUNT_COLUMNS, Transducer
from tallyhour.sources.scratch import materialize

FILTERS = "ABCDE"
# The number of orderings grows factorially: seven filters already have 5,040.
MAX_FILTERS = 7


@dataclass(frozen=True)
class FilterThresholds:
    """Thresholds a text must satisfy to pass filters A to D."""

    min_words: int = 200
    min_distinct_pct: int = 50
    max_capitals_pct: int = 2
    banned_symbols: str = "#$%&*|"


DEFAULT_THRESHOLDS = FilterThresholds()


def evaluate_filters(
    docs: DataFrame,
    passthrough_cols: Sequence[str] = (),
    limits: FilterThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return ``doc_id``, ``passthrough_cols``, the transducer counts and ``failed`` for all rows, including duplicates.

    ``failed`` contains one letter per filter that the full ``text`` fails: A for too few words, B for too few
    distinct words, C for too high a share of uppercase A-Z among its code points, D for a banned symbol, and E for
    duplicating the text of a smaller ``doc_id``. Words are split on ASCII whitespace and are case-sensitive.

    Null text is treated as empty, so it fails A and may fail E. All rows that share a text's smallest id pass E,
    and a null id is neither smaller nor larger than any other. Empty input returns an empty result.
    """
    text_bytes = coalesce(col("text"), lit("")).cast("binary")
    counts = apply_text_udf(
        Transducer(limits.banned_symbols).counts,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
        text_bytes,
    )
    doc_stats = materialize(
        docs.select(
            pack_row("doc_id", *passthrough_cols),
            "doc_id",
            counts.alias("counts"),
            unhex(sha2(text_bytes, 256)).alias("digest"),
        ).select("row", "doc_id", "counts.*", "digest")
    )
    digest_groups = materialize(
        doc_stats.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        )
    )
    fail_conditions = [
        col("n_words") < limits.min_words,
        100 * col("n_distinct") < limits.min_distinct_pct * col("n_words"),
        100 * col("n_capitals") > limits.max_capitals_pct * col("n_code_points"),
        col("n_symbols") > 0,
        col("first_id") < col("doc_id"),
    ]
    failed = concat_ws(
        "",
        *(
            when(condition, letter)
            for letter, condition in zip(FILTERS, fail_conditions)
        ),
    )
    return unpack_row(
        skew_join_groups(doc_stats, digest_groups, "digest", "copies").withColumn(
            "failed", failed
        ),
        *COUNT_COLUMNS,
        "failed",
    )


def _explode_filter_steps(filters: str) -> Column:
    """Generate one row per step of each ordering, with the filter's ``bit`` and a bitmask of ``earlier`` filters."""
    filter_bits = {letter: 1 << i for i, letter in enumerate(filters)}
    steps = [
        {
            "filter_order": "".join(order),
            "step": i + 1,
            "bit": filter_bits[letter],
            "earlier": sum(map(filter_bits.get, order[:i])),
        }
        for order in permutations(filters)
        for i, letter in enumerate(order)
    ]
    schema = "array<struct<filter_order string, step int, bit int, earlier int>>"
    return inline(from_json(lit(json.dumps(steps)), schema))


def audit_filter_orders(
    docs: DataFrame,
    group_key: Column,
    loss_conditions: Mapping[str, Column],
    filters: str = FILTERS,
) -> DataFrame:
    """Evaluate every ordering of ``filters`` on documents whose ``failed`` column lists the filters they fail.

    Returns one row per ``part`` (the value of ``group_key``), ``filter_order`` and 1-based ``step``, including zero
    counts. Each row counts the group's documents that are ``kept`` after the step, are ``removed`` by it, or fail
    its filter but were removed earlier (``redundant``). ``unique_fails`` counts documents that fail only this
    filter. Each entry in ``loss_conditions`` adds a count of the removed documents that match its condition.
    ``shapley`` is the filter's ``removed`` count summed over all orderings.

    Duplicate rows are counted. Null group keys form their own group, a null ``failed`` passes every filter, and a
    null condition is treated as false. Empty input has no groups and returns an empty result.
    """
    if not 0 < len(set(filters)) == len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"name 1 to {MAX_FILTERS} filters, each by a letter of its own"
        )
    fail_mask = sum(
        when(col("failed").contains(letter), 1 << i).otherwise(0)
        for i, letter in enumerate(filters)
    )
    loss_counts = [
        count_if(condition).alias(f"lost_{i}")
        for i, condition in enumerate(loss_conditions.values())
    ]
    by_mask = docs.groupBy(group_key.alias("part"), fail_mask.alias("fails")).agg(
        count("*").alias("n"), *loss_counts
    )
    by_group = by_mask.groupBy("part").agg(
        collect_list(struct(by_mask.columns[1:])).alias("sets")
    )

    def sum_if(value_expr: str, condition: str) -> Column:
        return expr(
            f"aggregate(sets, 0L, (total, s) -> total + if({condition}, {value_expr}, 0))"
        )

    fails_step = "s.fails & bit != 0"
    reaches_step = "s.fails & earlier = 0"
    is_removed = f"{fails_step} AND {reaches_step}"
    return by_group.select("*", _explode_filter_steps(filters)).select(
        "part",
        "filter_order",
        "step",
        sum_if("s.n", f"NOT {fails_step} AND {reaches_step}").alias("kept"),
        sum_if("s.n", is_removed).alias("removed"),
        sum_if("s.n", f"{fails_step} AND NOT {reaches_step}").alias("redundant"),
        sum_if("s.n", "s.fails = bit").alias("unique_fails"),
        *(
            sum_if(f"s.lost_{i}", is_removed).alias(name)
            for i, name in enumerate(loss_conditions)
        ),
        # By symmetry, each filter a document fails is the first to remove it in the same number of orderings.
        sum_if(
            f"s.n * {math.factorial(len(filters))} div bit_count(s.fails)", fails_step
        ).alias("shapley"),
    )
