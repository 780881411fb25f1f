"""Validate decimal arithmetic against exact fractions and wall-clock times against ``datetime``."""

from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from forecourt.functions.amounts import price_per_unit, prorate
from forecourt.functions.clock import seconds_between, slot_start
from forecourt.functions.names import normalize_name
from tests.support import parse_decimals, create_df

AMOUNTS = st.decimals(-(10**7), 10**7, places=2)
QUANTITIES = st.decimals(-(10**4), 10**4, places=3)


def divide_and_round(dividend: Decimal, divisor: Decimal, scale: int) -> Decimal | None:
    if not divisor:
        return None
    quotient = Fraction(dividend) / Fraction(divisor)
    unscaled = int(abs(quotient) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if quotient > 0 else -unscaled).scaleb(-scale)


def values(df, column) -> list:
    return df.select(column).toArrow().column(0).to_pylist()


@given(st.lists(st.tuples(AMOUNTS, QUANTITIES), min_size=20))
@example(
    [
        parse_decimals("179.24 16"),
        parse_decimals("-179.24 16"),
        parse_decimals("50000000 100000000000.001"),
    ]
)
def test_unit_prices_are_rounded_once_half_away_from_zero(spark, sales):
    df = create_df(spark, "gross decimal(15,2), quantity decimal(15,3)", sales)
    assert values(df, price_per_unit("gross", 3)) == [
        divide_and_round(*sale, 3) for sale in sales
    ]


@given(st.lists(st.tuples(AMOUNTS, QUANTITIES, QUANTITIES), min_size=20))
@example(
    [
        parse_decimals("0.01 1 2"),
        parse_decimals("-0.01 1 2"),
        parse_decimals("0.01 1000000 2000000.001"),
    ]
)
def test_prorated_amounts_are_rounded_once_half_away_from_zero(spark, shares):
    df = create_df(
        spark, "amount decimal(15,2), part decimal(15,3), whole decimal(15,3)", shares
    )
    expected = [
        divide_and_round(amount * part, whole, 2) for amount, part, whole in shares
    ]
    assert values(df, prorate(*map(col, df.columns))) == expected


def test_slots_and_durations_ignore_session_time_zone(spark):
    # In the session time zone, the first timestamp falls in a DST gap and the second is ambiguous.
    epoch = datetime(1970, 1, 1)
    timestamps = [
        datetime(2024, 3, 10, 2, 44, 59),
        datetime(2024, 11, 3, 1, 30),
        epoch.replace(1969),
    ]
    timestamps += [ts - timedelta(microseconds=1) for ts in timestamps]
    df = create_df(
        spark, "at timestamp_ntz, epoch timestamp_ntz", [(t, epoch) for t in timestamps]
    )
    for minutes in (15, 60, 90):
        expected = [ts - (ts - epoch) % timedelta(minutes=minutes) for ts in timestamps]
        assert values(df, slot_start("at", minutes)) == expected
    expected_seconds = [int((ts - epoch).total_seconds()) for ts in timestamps]
    assert values(df, seconds_between(col("epoch"), col("at"))) == expected_seconds


def test_normalize_name_lowercases_and_strips_accents_and_extra_ascii_whitespace(spark):
    names = [" JOSÉ \t da\nSilva ", "José da Silva", "José Ø", "", None]
    df = create_df(spark, "name string", [(name,) for name in names])
    expected = ["jose da silva", "jose da silva", "jose ø", "", None]
    assert values(df, normalize_name("name")) == expected
