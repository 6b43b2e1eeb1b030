import random
from datetime import timedelta
from decimal import Decimal

from pyspark.sql.functions import col

from tallyhour.functions import calldata, money, utc
from tallyhour.functions.text import ascii_lower
from tests.support.compare import to_row_tuples
from tests.support.tables import HIGH_RATE, at, as_date


def test_calldata_words_decode_exactly(frame):
    rng = random.Random(1)
    rounding_cases = [2**200 + 2**147, 2**200 + 2**147 + 1, 2**200 + 3 * 2**147]
    values = [
        0,
        1,
        2**64,
        2**256 - 1,
        HIGH_RATE,
        *rounding_cases,
        *(10**n - k for n in range(1, 78) for k in (0, 1)),
    ]
    values += [rng.getrandbits(rng.randint(1, 256)) for _ in range(500)]
    words_df = frame("word binary", [(value.to_bytes(32, "big"),) for value in values])
    decoded_df = calldata.with_word_digits(words_df, "word", "text").select(
        "text", calldata.word_to_double("word")
    )
    assert to_row_tuples(decoded_df) == [(str(value), float(value)) for value in values]


def test_word_to_name_requires_printable_ascii(frame):
    names = {b"ssr": "ssr", b" A~ ": " A~ ", b"": "", b"k" * 32: "k" * 32}
    names |= dict.fromkeys(
        [b"a\0b", b"\0a", b"ssr\n", b"\x7f", b"\xff", "é".encode(), b"k" * 31 + b"\n"]
    )
    words_df = frame("word binary", [(name.ljust(32, b"\0"),) for name in names])
    assert to_row_tuples(words_df.select(calldata.word_to_name("word"))) == [
        (text,) for text in names.values()
    ]


def test_sums_are_exact(frame):
    rng = random.Random(2)
    groups = {
        "cancels": ["0.1", "0.2", "-0.3"],
        "mixed": [
            str(Decimal(rng.randint(-(10**15), 10**15)).scaleb(-6)) for _ in range(1000)
        ],
        "beyond 64-bit millionths": ["8000000000.000001"] * 2000,
        "large rows that cancel": ["20000000000.01", "-10000000000", "-10000000000.01"],
        "beyond 64-bit tokens": ["1e19", "0.000001"],
        "near the limit": ["1e31", "3e31"],
    }
    rows = [
        (name, float(amount)) for name, amounts in groups.items() for amount in amounts
    ] + [("nulls", None)]
    totals_df = (
        frame("name string, x double", rows)
        .repartition(5)
        .groupBy("name")
        .agg(money.exact_decimal_sum("x"))
    )
    assert dict(to_row_tuples(totals_df)) == {
        name: sum(map(Decimal, amounts)) for name, amounts in groups.items()
    } | {"nulls": None}


def test_half_cents_round_away_from_zero(frame):
    amounts_df = frame("x double", [(1.005,), (0.125,), (-0.125,), (None,)])
    rounded_df = amounts_df.select(
        money.round_cents("x"), money.round_cents(money.as_money("x"))
    )
    assert to_row_tuples(rounded_df) == [
        (1.0, 1.01),
        (0.13, 0.13),
        (-0.13, -0.13),
        (None, None),
    ]


def test_cents_arithmetic_has_no_floating_point_error(frame):
    pairs_df = frame("a double, b double", [(0.07, 3.5), (0.3, 0.1), (1.0, 0.0)])
    result_df = pairs_df.select(
        money.cents_difference("a", "b"), money.cents_percent("a", "b")
    )
    assert to_row_tuples(result_df) == [(-3.43, 2.0), (0.2, 300.0), (1.0, None)]


def test_clamp_non_negative_preserves_null(frame):
    amounts_df = frame("x double", [(-1.0,), (2.0,), (None,)])
    assert to_row_tuples(amounts_df.select(money.clamp_non_negative(col("x")))) == [
        (0.0,),
        (2.0,),
        (None,),
    ]


def test_calendar_arithmetic_ignores_session_time_zone(frame):
    times = [
        "2026-03-08 23:59:59.999999",
        "2026-03-09 00:00:00",
        "2026-03-08 00:00:00.000001",
    ]
    result_df = frame("t timestamp", [(at(time),) for time in times]).select(
        utc.hour_floor("t"),
        utc.hour_ceiling("t"),
        utc.midnight(utc.week_start_from_timestamp("t")),
        utc.shift_timestamp("t", timedelta(1)),
    )
    assert to_row_tuples(result_df) == [
        (
            at("2026-03-08 23:00"),
            at("2026-03-09"),
            at("2026-03-02"),
            at("2026-03-09 23:59:59.999999"),
        ),
        (at("2026-03-09"), at("2026-03-09"), at("2026-03-09"), at("2026-03-10")),
        (
            at("2026-03-08"),
            at("2026-03-08 01:00"),
            at("2026-03-02"),
            at("2026-03-09 00:00:00.000001"),
        ),
    ]


def test_explode_weeks_skips_reversed_ranges(frame):
    ranges_df = frame(
        "a date, b date",
        [
            (as_date("2026-03-02"), as_date("2026-03-09")),
            (as_date("2026-04-06"), as_date("2026-03-30")),
        ],
    )
    assert to_row_tuples(ranges_df.select(utc.explode_weeks("a", "b"))) == [
        (as_date("2026-03-02"),),
        (as_date("2026-03-09"),),
    ]


def test_only_ascii_letters_are_lowercased(frame):
    strings_df = frame("s string", [("AbZ1",), ("\N{KELVIN SIGN}É",)])
    assert to_row_tuples(strings_df.select(ascii_lower("s"))) == [
        ("abz1",),
        ("\N{KELVIN SIGN}É",),
    ]
