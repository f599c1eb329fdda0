"""Tests that evaluate models on held-out orders or against a closed-form solution."""

import numpy as np
import pandas as pd
import pytest

from marginlens.models.clusters import cluster_customers
from marginlens.models.forecast import forecast_categories
from marginlens.models.lapse_risk import predict_lapses
from marginlens.models.return_effects import adjust_return_rates
from marginlens.models.return_risk import ReturnRiskModel, split_by_age
from marginlens.operators.frames import with_columns
from marginlens.operators.segments import build_customer_profiles
from marginlens.queries import customers
from marginlens.sources.tables import read_table
from tests.comparing import as_dicts
from tests.rows import make_order_batch, collect_by_key, orders


def to_pandas(df):
    return pd.DataFrame(as_dicts(df))


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def assert_rates_match_least_squares(orders_df):
    orders_pdf = to_pandas(orders_df.select("product_id", "customer_id", "returned"))
    product_dummies = pd.get_dummies(orders_pdf.product_id, dtype=float)
    design = np.hstack(
        [product_dummies, pd.get_dummies(orders_pdf.customer_id, dtype=float)]
    )
    mean = orders_pdf.returned.mean()
    effects = np.linalg.solve(
        design.T @ design + 20 * np.eye(design.shape[1]),
        design.T @ (orders_pdf.returned - mean),
    )
    actual = collect_by_key(
        adjust_return_rates(orders_df), "product_id", "adjusted_return_rate"
    )
    assert actual == pytest.approx(
        dict(zip(product_dummies.columns, mean + effects)), abs=1e-4
    )


def test_adjusted_rates_match_least_squares_solution(spark, awkward, as_if_large):
    assert_rates_match_least_squares(read_table(spark, awkward, "booked_orders"))


def test_adjusted_rates_when_one_customer_dominates_a_product(spark):
    other_orders = [
        {"customer_id": f"C{n % 7}", "product_id": f"P{n % 5}", "returned": n % 9 == 0}
        for n in range(600)
    ]
    dominant_customer_orders = make_order_batch(
        5000, 4000, customer_id="whale", product_id="P0"
    )
    assert_rates_match_least_squares(
        orders(spark, *dominant_customer_orders, *other_orders)
    )
    assert_rates_match_least_squares(orders(spark, {}))


@pytest.mark.parametrize("history", [[], [{}] * 5])
def test_return_risk_handles_empty_or_single_class_training_data(
    spark, tmp_path, history
):
    model = ReturnRiskModel.train(orders(spark, *history), str(tmp_path))
    assert 0 < model.score(orders(spark, {})).first().return_probability < 1


def test_lapse_risk_does_not_leak_data_after_cutoff(spark, shop):
    orders_df = read_table(spark, shop, "booked_orders")
    history_df, holdout_df = split_by_age(orders_df, 90)
    modified_df = history_df.unionByName(
        with_columns(holdout_df, customer_id="'someone else'")
    )
    predictions = [
        collect_by_key(predict_lapses(df, 90, 90), "customer_id", "lapse_probability")
        for df in (orders_df, modified_df)
    ]
    assert predictions[1] == pytest.approx(predictions[0], abs=1e-9)


def test_unobserved_lapse_outcome_is_null(spark):
    assert tuple(predict_lapses(orders(spark, {})).first()) == ("C1", 0, None, 0.5)


@pytest.mark.parametrize("prices", [(5, 5, 5), (5, 5, 9)])
def test_identical_customer_profiles_share_a_cluster(spark, prices):
    orders_df = orders(
        spark,
        *(
            {"customer_id": f"C{n}", "unit_price": price}
            for n, price in enumerate(prices)
        ),
    )
    assignments = (
        cluster_customers(build_customer_profiles(orders_df))
        .select("monetary", "cluster_id")
        .distinct()
        .collect()
    )
    assert (
        len(assignments)
        == len({row.cluster_id for row in assignments})
        == len(set(prices))
    )


def test_forecast_scales_prior_year_by_growth_and_ignores_holdout(spark):
    rows = [
        {"order_date": f"2023-{month:02}-01", "unit_price": 10 * month}
        for month in range(1, 13)
    ]
    rows += [
        {"order_date": f"2024-{month:02}-01", "unit_price": 20 * month}
        for month in range(1, 10)
    ]
    rows += [
        {"order_date": "2024-12-31", "unit_price": 7},
        {"order_date": "2024-11-01", "category": "Brand new"},
    ]
    forecast_df = forecast_categories(orders(spark, *rows), months=3, held_out_months=3)
    assert sorted(map(tuple, forecast_df.collect())) == [
        ("Kitchen", "2024-10", 0, 80, 200),
        ("Kitchen", "2024-11", 0, 80, 220),
        ("Kitchen", "2024-12", 7, 80, 240),
    ]


def test_forecast_falls_back_to_mean_for_short_history(spark):
    forecast_df = forecast_categories(
        orders(spark, {}, {"order_date": "2024-04-30"}), months=1
    )
    assert [tuple(row) for row in forecast_df.collect()] == [
        ("Kitchen", "2024-05", None, 50, 50)
    ]
    assert (
        forecast_categories(orders(spark, {}), months=3, held_out_months=3).collect()
        == []
    )
