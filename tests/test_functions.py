"""Tests for row-level functions: parsing, exact monetary arithmetic and display formatting."""

import math
import random
from datetime import date
from fractions import Fraction
from itertools import product

import pytest

from marginlens.functions import display, parsing
from marginlens.functions.sql import literal
from marginlens.operators.features import with_order_features
from tests.rows import evaluate, collect_by_key, orders, table


def assert_evaluates_to(spark, expression, input_type, cases):
    assert (
        dict(zip(cases, evaluate(spark, expression, input_type, list(cases)))) == cases
    )


def test_parse_number_accepts_only_ascii_decimal_and_scientific_notation(spark):
    valid = {
        "2": 2.0,
        " -2.7\t": -2.7,
        "+1.": 1.0,
        ".5": 0.5,
        "4185e-2": 41.85,
        "1E3\n": 1000.0,
    }
    invalid = [
        "2d",
        "1f",
        "inf",
        "NaN",
        "0x10",
        "12,50",
        "$5",
        "１２",
        "1 2",
        ".",
        "e5",
        "1e",
        " ",
        "\u00a01",
        "",
        None,
    ]
    invalid += ["1e999", "-1e999"]
    assert_evaluates_to(
        spark, parsing.parse_number("x"), "string", valid | dict.fromkeys(invalid)
    )


def test_parse_date_accepts_only_year_month_day(spark):
    valid = {
        "2024-01-05": date(2024, 1, 5),
        "2024-1-5": date(2024, 1, 5),
        "2024-02-29": date(2024, 2, 29),
    }
    invalid = [
        "2023-02-29",
        "2024/31/12",
        "2024-01",
        "24-01-05",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05T08:00",
    ]
    assert_evaluates_to(
        spark,
        parsing.parse_date("x"),
        "string",
        valid | dict.fromkeys([*invalid, "0000-01-01", None]),
    )


def test_boolean_and_null_tokens_require_exact_match(spark):
    assert_evaluates_to(
        spark,
        parsing.parse_flag("x"),
        "string",
        {"TRUE": True, "1": True, "0": False, "tRUE": None, "yes": None},
    )
    assert_evaluates_to(
        spark,
        parsing.parse_text("x"),
        "string",
        {"N/A": None, "": None, "none": "none", " N/A": " N/A", " ": " "},
    )


def test_sql_literal_escapes_special_characters(spark):
    text = 'it\'s a \\ "back\\slash" \n%_'
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text


def round_half_away_from_zero(value: Fraction, places: int) -> float:
    scaled = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return float(scaled if value >= 0 else -scaled) / 10**places


def test_amounts_match_exact_rational_arithmetic(spark):
    rng = random.Random(3)

    def random_fraction(limit, decimals):
        return Fraction(rng.randrange(limit * 10**decimals // 5) * 5, 10**decimals)

    cases = [
        (
            rng.choice([0, 1, 3, -7, 1000, 800_000_001]),
            random_fraction(rng.choice([2, 100, 100_000]), rng.choice([2, 3, 6])),
            random_fraction(100, rng.choice([0, 1, 4])),
            random_fraction(rng.choice([2, 100]), rng.choice([2, 3, 6])),
        )
        for _ in range(4000)
    ]
    # Boundary values on both sides of each BIGINT arithmetic limit, including many rounding ties.
    quantities = [1, 16, -3, 899_999_999, 900_000_000, 900_000_001]
    prices = [
        "0.125",
        "1.000001",
        "1.0078125",
        "33.333333333333336",
        "999999.995",
        "1000000",
        "1000000.125",
    ]
    discounts = ["0", "12.5", "0.0001", "0.78125", "33.333333333333336", "100"]
    costs = ["0.005", "0.12499375", "999999.995", "1000000.125", "-1000000.125"]
    cases += [
        (units, *map(Fraction, rest))
        for units, *rest in product(quantities, prices, discounts, costs)
    ]
    rows = [
        (i, units, *map(float, numbers), False, date.max)
        for i, (units, *numbers) in enumerate(cases)
    ]
    schema = "n int, quantity long, unit_price double, discount_pct double, unit_cost double, returned boolean"
    features_df = with_order_features(table(spark, rows, f"{schema}, order_date date"))
    actual = collect_by_key(
        features_df,
        "n",
        "discounted_unit_price",
        "gross_revenue",
        "cogs",
        "net_profit",
        "margin_pct",
    )
    for i, (units, price, discount, cost) in enumerate(cases):
        net_price = price * (1 - discount / 100)
        amounts = [
            round_half_away_from_zero(amount, 2)
            for amount in (
                net_price,
                units * net_price,
                units * cost,
                units * (net_price - cost),
            )
        ]
        assert actual[i] == (
            *amounts,
            (
                round_half_away_from_zero(1 - cost / net_price, 4)
                if units and net_price
                else None
            ),
        )


def test_returned_order_has_zero_net_revenue_but_incurs_cogs(spark):
    orders_df = orders(
        spark,
        {"order_id": "kept", "quantity": 2, "discount_pct": 10},
        {"order_id": "back", "unit_price": 50, "unit_cost": 30, "returned": True},
        {
            "order_id": "even",
            "quantity": 3,
            "unit_price": 20,
            "unit_cost": 10,
            "discount_pct": 50,
        },
        {"order_id": "half", "unit_price": 200, "unit_cost": "175.31"},
    )
    columns = (
        "gross_revenue",
        "net_revenue",
        "revenue_lost_to_returns",
        "net_profit",
        "margin_pct",
    )
    assert collect_by_key(with_order_features(orders_df), "order_id", *columns) == {
        "kept": (180, 180, 0, 60, 0.3333),
        "back": (50, 0, 50, -30, None),
        "even": (30, 30, 0, 0, 0),
        "half": (200, 200, 0, 24.69, 0.1235),
    }


def test_extreme_amounts_do_not_overflow(spark):
    barcode_as_quantity = {
        "quantity": 4_006_381_333_931,
        "unit_price": 2,
        "unit_cost": 1,
    }
    orders_df = orders(spark, barcode_as_quantity, {"unit_cost": "9999999999.99"})
    assert collect_by_key(with_order_features(orders_df), "gross_revenue", "cogs") == {
        8_012_762_667_862.0: 4_006_381_333_931.0,
        100.0: 9_999_999_999.99,
    }


@pytest.mark.parametrize(
    ("style", "cases"),
    [
        (
            display.money_text,
            {1.5e6: "$1.50M", 45_000: "$45K", 1_450: "$1.5K", 999: "$999", None: "—"},
        ),
        (
            display.money_text,
            {
                999.6: "$1,000",
                9_999.99: "$10.0K",
                999_999: "$1000K",
                -5_000: "-$5.0K",
                0: "$0",
            },
        ),
        (display.full_money_text, {1_234.505: "$1,234.51", -2: "-$2.00", None: "—"}),
        (
            display.axis_money_text,
            {1_450_000: "$1.5M", 2_500: "$3K", -5_000: "-$5K", 0.5: "$1", None: "—"},
        ),
        (
            display.percent_text,
            {
                12.35: "12.4%",
                -0.04: "-0.0%",
                0.15 - 0.1: "0.1%",
                1234.5: "1234.5%",
                None: "—",
            },
        ),
        (
            display.money_change_text,
            {1_500: "+$1.5K", -1_500: "−$1.5K", 0: "+$0", None: None},
        ),
        (
            display.points_change_text,
            {1.45: "+1.5pp", -1.45: "-1.5pp", 0: "+0.0pp", None: None},
        ),
        (
            display.count_change_text,
            {1_200: "+1,200", -1_200: "-1,200", 0: "+0", None: None},
        ),
    ],
)
def test_display_formatting(spark, style, cases):
    assert_evaluates_to(spark, style("x"), "double", cases)
