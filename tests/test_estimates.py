"""Tests that sketch estimates and weighted samples stay within their error bounds."""

import math
from collections import Counter
from decimal import Decimal

import pytest

from marginlens.errors import DataQualityError
from marginlens.operators.allocation import (
    allocate_by_largest_remainder,
    sample_weighted,
)
from marginlens.operators.promotions import allocate_winback_budget
from marginlens.operators.sketches import estimate_most_returned, estimate_price_medians
from marginlens.queries import estimates, planning
from marginlens.queries.sql import load_definition, expand_subqueries
from marginlens.sources.tables import read_table
from tests.comparing import run_sql
from tests.rows import collect_by_key, orders, table


@pytest.fixture(params=["shop", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


def close(estimate, truth):
    return abs(estimate - truth) <= max(0.05 * truth, 2) if truth else estimate == 0


def test_approx_distinct_counts_per_view_are_within_tolerance(spark, tables):
    columns = ("orders", "approx_customers", "approx_products")
    actual = collect_by_key(
        estimates.approx_filter_counts(spark, tables), "filter_id", *columns
    )
    exact = run_sql(load_definition("saved_filter_kpis"), tables)
    assert len(actual) == len(exact)
    for view in exact:
        order_count, customers, products = actual[view["filter_id"]]
        assert (
            order_count == view["orders"]
            and close(customers, view["customers"])
            and close(products, view["products"])
        )


def test_approx_active_customers_per_day_are_within_tolerance(spark, tables):
    exact = run_sql(
        """SELECT day::DATE AS day, count(*) FILTER (order_date = day) AS orders,
            count(DISTINCT customer_id) FILTER (day::DATE - order_date <= 30) AS within_30,
            count(DISTINCT customer_id) FILTER (day::DATE - order_date <= 90) AS within_90,
            count(DISTINCT customer_id) AS ever
        FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS day
            FROM booked_orders)
        JOIN booked_orders ON order_date <= day GROUP BY ALL""",
        tables,
    )
    actual = {
        row[0]: row[1:]
        for row in estimates.approx_active_customers(spark, tables).collect()
    }
    assert len(actual) == len(exact)
    for day, order_count, *customer_counts in map(dict.values, exact):
        assert actual[day][0] == order_count and all(
            map(close, actual[day][1:], customer_counts)
        )


def test_approx_price_medians_are_within_rank_error(spark, tables):
    retained_rows = run_sql(
        expand_subqueries("SELECT category, unit_price FROM {surviving_orders}"), tables
    )
    actual = estimates.approx_price_medians(spark, tables).collect()
    assert len(actual) == 1 + len({row["category"] for row in retained_rows} - {None})
    for scope, category, valid_count, null_count, median in actual:
        all_prices = [
            row["unit_price"]
            for row in retained_rows
            if scope == "company" or row["category"] == category
        ]
        prices = [price for price in all_prices if price is not None]
        assert (valid_count, null_count, median is None) == (
            len(prices),
            len(all_prices) - len(prices),
            not prices,
        )
        assert sum(price < median for price in prices) <= 0.505 * valid_count
        assert sum(price > median for price in prices) <= 0.505 * valid_count


def test_price_medians_return_company_row_for_empty_input(spark):
    assert [tuple(row) for row in estimate_price_medians(orders(spark)).collect()] == [
        ("company", "all", 0, 0, None)
    ]


def test_most_returned_finds_heavy_hitters_when_sketch_capacity_is_exceeded(spark):
    product_expr = """CASE WHEN id >= 298500 THEN 'late' WHEN id % 3 = 0 THEN 'hot' WHEN id % 200 = 1 THEN 'warm'
        WHEN id % 400 = 2 THEN 'cool' ELSE string(id) END"""
    returns_df = spark.range(300_000).selectExpr(
        f"{product_expr} AS product_id", "true AS returned"
    )
    exact = collect_by_key(
        returns_df.groupBy("product_id").count().filter("count > 1"),
        "product_id",
        "count",
    )
    actual = collect_by_key(
        estimate_most_returned(returns_df),
        "product_id",
        "approx_returns",
        "total_returns",
    )
    assert actual.keys() == {"hot", "late"}
    assert all(
        abs(count - exact[product_id]) <= 300 and total == 300_000
        for product_id, (count, total) in actual.items()
    )
    assert estimate_most_returned(orders(spark, {})).collect() == []


def test_most_returned_matches_exact_counts_on_shop_data(spark, shop):
    exact = Counter(
        row["product_id"]
        for row in run_sql("SELECT product_id FROM booked_orders WHERE returned", shop)
    )
    actual = collect_by_key(
        estimates.approx_most_returned(spark, shop), "product_id", "approx_returns"
    )
    assert {
        product_id for product_id in exact if exact[product_id] >= 0.005 * exact.total()
    } <= actual.keys()
    assert all(
        count == exact[product_id] >= 0.004 * exact.total()
        for product_id, count in actual.items()
    )


def assert_draws_follow_the_weights(draws_df, customers_df):
    weights = collect_by_key(
        customers_df.filter("activity_weight > 0"), "customer_id", "activity_weight"
    )
    observed = Counter(
        collect_by_key(draws_df.groupBy("customer_id").count(), "customer_id", "count")
    )
    total_weight = sum(weights.values())
    expected = {
        customer_id: float(observed.total() * weight / total_weight)
        for customer_id, weight in weights.items()
    }
    assert observed.keys() <= weights.keys()
    assert all(
        abs(observed[customer_id] - mean) <= 7 * math.sqrt(mean) + 7
        for customer_id, mean in expected.items()
    )
    chi_square = sum(
        (observed[customer_id] - mean) ** 2 / mean
        for customer_id, mean in expected.items()
    )
    assert abs(chi_square - len(weights)) <= 6 * math.sqrt(
        sum(2 + 1 / mean for mean in expected.values())
    )


def test_draws_are_numbered_consecutively_and_proportional_to_weights(spark, shop):
    customers_df = read_table(spark, shop, "customer_master")
    draws_df = planning.weighted_customer_draw(spark, shop)
    eligible_count = customers_df.filter("activity_weight > 0").count()
    assert sorted(row.draw_no for row in draws_df.collect()) == list(
        range(1, 5 * eligible_count + 1)
    )
    assert_draws_follow_the_weights(draws_df, customers_df)


def test_tiny_weights_are_sampled_proportionally(spark, awkward):
    customers_df = read_table(spark, awkward, "customer_master")
    assert_draws_follow_the_weights(
        sample_weighted(customers_df, "customer_id", "activity_weight", 20_000, 42),
        customers_df,
    )


def test_draws_depend_on_seed_but_not_on_partitioning(spark, shop, request):
    def collect_draws(df, seed):
        return collect_by_key(
            sample_weighted(df, "customer_id", "activity_weight", 2, seed),
            "draw_no",
            "customer_id",
        )

    customers_df = read_table(spark, shop, "customer_master")
    baseline = collect_draws(customers_df, 42)
    assert collect_draws(customers_df, 43) != baseline
    request.getfixturevalue("as_if_large")
    assert collect_draws(customers_df.repartition(5, "home_region"), 42) == baseline


def test_allocation_uses_largest_remainder_and_breaks_ties_by_smallest_key(
    spark, caplog
):
    weights = [
        ("c", Decimal(1)),
        ("b", Decimal(1)),
        ("a", Decimal(2)),
        ("zero", Decimal(0)),
        ("none", None),
    ]
    df = table(spark, weights, "name string, size decimal(10, 2)")
    assert collect_by_key(
        allocate_by_largest_remainder(df, "name", "size", 10), "name", "share"
    ) == {"a": 5, "b": 3, "c": 2}
    assert "Leaving out 2 rows" in caplog.text
    with pytest.raises(DataQualityError):
        allocate_by_largest_remainder(df.filter("size = 0"), "name", "size", 10)


@pytest.mark.parametrize(
    ("values", "vouchers"),
    [
        ((100, 300), (10, 30)),
        ((100, 300, 1600), (25, 75, 100)),
        ((1, 9000), (100, 100)),
    ],
)
def test_winback_budget_redistributes_excess_over_cap(spark, values, vouchers):
    rows = [{"customer_id": str(value), "unit_price": value} for value in values]
    allocation_df = allocate_winback_budget(
        orders(spark, *rows, {"order_date": "2025-01-01"})
    )
    assert collect_by_key(
        allocation_df, "lifetime_value", "voucher_usd"
    ) == pytest.approx(dict(zip(values, vouchers)))
