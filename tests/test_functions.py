"""Tests for the money, date and text functions against exact results computed in Python."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import records, utc
from tillhouse.functions import dates, money, text
from tillhouse.sources.reports import create_report_df


def evaluate(spark, expression, data_type: str, values) -> dict:
    """Evaluate an expression over column ``x`` and map each input value to its result."""
    df = create_report_df(spark, ({"x": value} for value in values), f"x {data_type}")
    return {row["x"]: row["y"] for row in records(df.withColumn("y", expression))}


def round_half_up(value: Decimal, decimals: int = 0) -> Decimal:
    return value.quantize(Decimal(1).scaleb(-decimals), ROUND_HALF_UP)


def test_cents_conversion_round_trips_exactly(spark):
    rng = random.Random(1)
    cent_values = [
        rng.randrange(-(10**digits), 10**digits)
        for digits in range(1, 16)
        for _ in range(50)
    ]
    expected = {float(Decimal(cents) / 100): cents for cents in cent_values}
    assert evaluate(spark, money.to_cents("x"), "double", expected) == expected
    amounts_by_cents = evaluate(spark, money.from_cents("x"), "bigint", cent_values)
    assert amounts_by_cents == {cents: amount for amount, cents in expected.items()}


@pytest.mark.parametrize("divisor", [1, 2, 3, 10, 1000])
def test_divide_half_up_rounds_ties_away_from_zero(spark, divisor):
    dividends = [*range(-1600, 1600, 5), 2**62 + 1, -(2**62) - 1]
    expected = {
        value: int(round_half_up(Decimal(value) / divisor)) for value in dividends
    }
    assert (
        evaluate(spark, money.divide_half_up("x", divisor), "bigint", dividends)
        == expected
    )


def test_ratio_is_exact_for_ties_and_large_dividends(spark):
    dividends = [201, 199, 1, 0, 2**63 - 1]
    expected = {
        value: float(round_half_up(Decimal(value) / 200, 2)) for value in dividends
    }
    assert (
        evaluate(spark, money.ratio_half_up("x", 200, 2), "bigint", dividends)
        == expected
    )


def test_ratio_is_null_for_zero_divisor(spark):
    assert evaluate(spark, money.ratio_half_up("x", col("x"), 2), "bigint", [0]) == {
        0: None
    }


def test_to_utc_date_handles_timestamps_before_and_after_epoch(spark):
    ts_strings = [
        "2024-03-10",
        "2024-03-09 23:59:59.999999",
        "1969-12-31 23:59:59",
        "1970-01-01",
    ]
    expected = {utc(value): utc(value).date() for value in ts_strings} | {None: None}
    assert evaluate(spark, dates.to_utc_date("x"), "timestamp", expected) == expected


def test_parses_only_valid_timestamps_in_supported_formats(spark):
    valid = [
        "2024-02-29",
        " 2024-03-10 02:30:00  ",
        "0001-01-01",
        "9999-12-31 23:59:59",
    ]
    invalid = [
        "2023-02-29",
        "2024-13-01",
        "2024-1-01",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00",
    ]
    invalid += ["2024-01-01 10:00:60", "2024-01-01\n", "\t2024-01-01", "２０２４-01-01"]
    invalid += ["now", "", None]
    expected = {value: utc(value.strip()) for value in valid} | dict.fromkeys(invalid)
    assert (
        evaluate(spark, dates.parse_utc_timestamp("x"), "string", expected) == expected
    )


def test_month_filter_matches_month_label(spark):
    ts_strings = [
        "2024-11-30 23:59:59.999999",
        "2024-12-01",
        "2024-12-31 23:59:59.999999",
        "2025-01-01",
    ]
    timestamps = [*map(utc, ts_strings), None]
    labels = evaluate(
        spark, dates.month_label(dates.to_utc_date("x")), "timestamp", timestamps
    )
    assert list(labels.values()) == [
        "2024-11",
        "2024-12",
        "2024-12",
        "2025-01",
        "unknown",
    ]
    for month in ("2024-12", "unknown"):
        matches = evaluate(spark, dates.in_month("x", month), "timestamp", timestamps)
        assert {ts for ts in timestamps if matches[ts]} == {
            ts for ts in labels if labels[ts] == month
        }


@pytest.mark.parametrize("month", ["2024-13", "2024", "../2024-12", ""])
def test_malformed_month_is_rejected(month):
    with pytest.raises(ValueError, match="YYYY-MM"):
        dates.in_month("sale_ts", month)


def test_converts_julian_day_to_date(spark):
    expected = {
        2460311: date(2024, 1, 1),
        2460310: date(2023, 12, 31),
        2**40: None,
        None: None,
    }
    assert (
        evaluate(spark, dates.from_julian_day(col("x")), "bigint", expected) == expected
    )


def test_normalisation_trims_only_ascii_spaces(spark):
    expected = {
        "  ЯНА@Shop ": "яна@shop",
        "\tA\u00a0": "\ta\u00a0",
        " ": "",
        None: None,
    }
    assert evaluate(spark, text.normalise_text("x"), "string", expected) == expected
    assert evaluate(
        spark, text.normalise_label("x"), "string", expected
    ) == expected | {" ": None}


def test_parent_folder(spark):
    expected = {
        "a/б/c.orc": "a/б/",
        "a/b/": "a/b/",
        "top": "",
        "/x": "/",
        "a//\n": "a//",
        "": "",
    }
    assert evaluate(spark, text.parent_folder("x"), "string", expected) == expected
