"""Tests for queries on empty tables, column pruning and the long-format KPI table."""

import re

import pytest

from marginlens.queries.catalog import QUERIES
from marginlens.queries.sql import load_definition
from tests.comparing import run_sql
from tests.rows import export, collect_by_key, orders


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    export(spark).write.parquet(f"{data_dir}/raw_orders.parquet")
    orders(spark).write.parquet(f"{data_dir}/booked_orders.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("coercion_counts", 6),
        ("quality_gate", 18),
        ("raw_versus_clean_totals", 2),
        ("company_kpis", 1),
        ("churn_insight", 1),
        ("segment_outlook", 65),
        ("filter_options", 0),
        ("insight_candidates", 0),
    ],
)
def test_reports_return_expected_row_count_for_empty_input(spark, empty, name, rows):
    assert len(QUERIES[name](spark, empty).collect()) == rows


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("return_rate_drift", {"order_date", "category", "returned"}),
        (
            "seasonal_drops",
            {"order_date", "quantity", "unit_price", "discount_pct", "returned"},
        ),
        ("approx_most_returned", {"product_id", "returned"}),
    ],
)
def test_query_scans_once_and_prunes_unused_columns(spark, shop, capsys, name, columns):
    QUERIES[name](spark, shop).explain("formatted")
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", capsys.readouterr().out)
    assert set(re.findall(r"(\w+):", schema)) == columns


def test_long_format_kpis_match_company_kpis(spark, shop):
    (expected,) = run_sql(load_definition("company_kpis"), shop)
    actual = collect_by_key(
        QUERIES["kpis_long"](spark, shop), "metric", "value", "value_text"
    )
    assert {name: value for name, (value, _) in actual.items()} == pytest.approx(
        {name: expected[name] for name in actual}
    )
    assert actual["aov"][1] == f"${expected['aov']:,.2f}"
