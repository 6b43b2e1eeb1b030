"""Expressions for parsing contract calldata: a four-byte selector followed by 32-byte words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    decode,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    when,
)

from tallyhour.functions import ColumnOrName

SELECTOR_BYTES = 4
WORD_BYTES = 32

# A word is formatted by converting its eight 32-bit limbs to ten groups of eight decimal digits. With
# these sizes, a group's sum of products stays below 2^63.
_NUM_LIMBS = 8
_NUM_DIGIT_GROUPS = 10
_GROUP_DIGITS = 8
_GROUP_BASE = 10**_GROUP_DIGITS


def encode_name_word(name: str) -> bytes:
    """Encode a parameter name as a calldata word: ASCII, right-padded with zero bytes."""
    return name.encode("ascii").ljust(WORD_BYTES, b"\0")


def has_selector(data: ColumnOrName, selector: bytes) -> Column:
    return substring(data, 1, SELECTOR_BYTES) == lit(selector)


def has_words(data: ColumnOrName, count: int) -> Column:
    return length(data) >= SELECTOR_BYTES + count * WORD_BYTES


def word_at(data: ColumnOrName, index: int) -> Column:
    """Return the bytes of the argument at the zero-based ``index``."""
    return substring(data, SELECTOR_BYTES + index * WORD_BYTES + 1, WORD_BYTES)


def word_to_double(word: ColumnOrName) -> Column:
    """Convert an unsigned big-endian word to the nearest double.

    Spark has no 256-bit integer type, but its cast parses hexadecimal floats and rounds them correctly.
    """
    return concat(lit("0x"), F.hex(word), lit("p0")).try_cast("double")


def word_to_name(word: ColumnOrName) -> Column:
    """Decode a word as text and strip its zero padding; null unless the text is all printable ASCII."""
    text = decode(word, "ISO-8859-1")
    return when(text.rlike(r"\A[\x20-\x7e]*\x00*\z"), regexp_replace(text, r"\x00", ""))


def with_word_digits(df: DataFrame, word_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``: the exact decimal string of an unsigned big-endian word, without leading zeros.

    Limbs and carries are projected as intermediate columns, so that each is computed only once.
    """
    limbs = [
        f"bigint(conv(hex(substring({word_col}, {4 * n + 1}, 4)), 16, 10)) AS limb_{n}"
        for n in range(_NUM_LIMBS)
    ]
    place_values = [2 ** (32 * n) for n in reversed(range(_NUM_LIMBS))]
    totals = []
    for group in range(_NUM_DIGIT_GROUPS):
        weights = [value // _GROUP_BASE**group % _GROUP_BASE for value in place_values]
        products = [
            f"limb_{n} * {weight}" for n, weight in enumerate(weights) if weight
        ]
        carry = f"total_{group - 1} div {_GROUP_BASE}" if group else "0"
        totals.append(" + ".join([carry, *products]) + f" AS total_{group}")
    groups = [
        f"lpad(total_{group} % {_GROUP_BASE}, {_GROUP_DIGITS}, '0')"
        for group in reversed(range(_NUM_DIGIT_GROUPS))
    ]
    digits = regexp_extract(expr(" || ".join(groups)), "^0*(.+)", 1)
    return (
        df.selectExpr("*", *limbs)
        .selectExpr("*", *totals)
        .select(*df.columns, digits.alias(output_col))
    )
