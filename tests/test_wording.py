"""Tests for the text generated for each insight kind, using datasets small enough to verify by hand."""

import pytest

from marginlens.operators.insights import KINDS
from marginlens.operators.ledger import Ledger
from marginlens.operators.wording import explained_insights
from marginlens.settings import AnalysisSettings, Settings
from marginlens.sources.tables import read_table
from tests.rows import make_order_batch, orders, table

ALL_INSIGHTS_SETTINGS = Settings(analysis=AnalysisSettings(top_n_insights=50))

RETURNS = [
    *make_order_batch(40, 15, return_reason="Leaks"),
    *make_order_batch(10, 5, return_reason="Changed mind"),
    *make_order_batch(
        200, 5, category="Toys", product_id="P2", return_reason="Changed mind"
    ),
]


def get_insight(spark, kind, rows, actions_df=None):
    insights_df = explained_insights(
        Ledger.of(orders(spark, *rows)).summarised(), ALL_INSIGHTS_SETTINGS, actions_df
    )
    (row,) = insights_df.filter(insights_df.kind == kind).collect()
    return row


@pytest.mark.parametrize(
    ("remedies", "advice"),
    [
        (
            [("Changed mind", "Show more photos"), ("Leaks", "Test the seals")],
            "Test the seals",
        ),
        ([("Late", "Hurry")], 'Find out what lies behind "Leaks"'),
        (None, 'Find out what lies behind "Leaks"'),
    ],
)
def test_category_returns_insight_uses_action_for_top_return_reason(
    spark, remedies, advice
):
    actions_df = remedies and table(
        spark, remedies, "return_reason string, action_text string"
    )
    insight = get_insight(spark, "returns_category", RETURNS, actions_df)
    assert insight.evidence == [
        "40.0% of its orders come back, against 10.0% company-wide.",
        "It accounts for 80.0% of all returned orders.",
        "Returns cost $3.2K: $2.0K in refunds and $1.2K in written-off goods.",
    ]
    savings_text = "Each point off the return rate keeps $80; reaching the company's rate keeps $2.4K."
    assert insight.action == f"{advice}. {savings_text}"


def test_sku_returns_insight_text(spark):
    insight = get_insight(spark, "returns_sku", RETURNS)
    assert insight.evidence == [
        "40.0% of its orders come back, against 10.0% company-wide.",
        "It came back 20 times. The reason given most often: Leaks.",
        "Returns cost $3.2K: $2.0K in refunds and $1.2K in written-off goods.",
    ]
    assert (
        "earn $64.00 more on each order of P1" in insight.action
        and insight.action.endswith("keeps $2.4K.")
    )


def test_seasonal_drop_insight_text(spark):
    insight = get_insight(
        spark,
        "seasonal_drop",
        [
            *make_order_batch(8),
            *make_order_batch(5, order_date="2024-02-05", unit_price=90),
        ],
    )
    assert insight.evidence == [
        "Net revenue went from $800 to $450.",
        "Orders went from 8 to 5.",
        "The shortfall of $350 ranks number 1 among the period's sharp declines.",
    ]
    assert (
        "orders explains $300 of the shortfall, and what an order brought explains $50."
        in insight.action
    )


def test_region_decline_insight_text(spark):
    second_half = {"order_date": "2024-07-05"}
    south = {"customer_region": "South"}
    rows = [
        *make_order_batch(4),
        *make_order_batch(4, **south),
        *make_order_batch(4, 1, **second_half),
        *make_order_batch(16, 7, **south, **second_half),
    ]
    insight = get_insight(spark, "region_decline", rows)
    assert insight.evidence == [
        "Its share of net revenue was 50.0% in H1 and 25.0% in H2.",
        "Its orders went from 4 to 4, the company's from 8 to 20.",
        "In H2 it returned 25.0% of its orders, the other regions 43.8%.",
    ]
    assert (
        "North would have had 10 orders in H2; it had 4. Give it the $300"
        in insight.action
    )


def test_discount_compression_insight_text(spark):
    insight = get_insight(
        spark,
        "discount_compression",
        [{}, *make_order_batch(10, order_date="2023-12-05", discount_pct=20)],
    )
    assert insight.evidence == [
        "Discounts average 20.0% in November and December and 0.0% otherwise.",
        "The margin is 25.0% in those months and 40.0% otherwise.",
        "On $800 of holiday net revenue, that gap is $120 of profit.",
    ]
    assert insight.action.startswith("A point of holiday margin is worth $8.")


def test_churn_risk_insight_text(spark):
    categories = ["Toys"] * 7 + ["Kitchen"] * 5
    lapsed = [
        {"customer_id": f"Q{i}", "category": category, "unit_price": 25}
        for i, category in enumerate(categories)
    ]
    active = [
        {"customer_id": f"A{i}", "order_date": "2024-04-14", "unit_price": 300}
        for i in range(3)
    ]
    insight = get_insight(spark, "churn_at_risk", lapsed + active)
    assert insight.evidence == [
        "80.0% of all customers have been silent for more than 90 days.",
        "They brought 25.0% of the period's net revenue.",
        "On average they last ordered 100 days ago. They spent most on: Toys.",
    ]
    assert insight.action.startswith("A lapsed customer brought $25 on average.")


def test_shop_insights_have_no_unfilled_placeholders_or_missing_values(spark, shop):
    summary_ledger = Ledger.of(read_table(spark, shop, "booked_orders")).summarised()
    insights = explained_insights(
        summary_ledger, ALL_INSIGHTS_SETTINGS, read_table(spark, shop, "reason_actions")
    ).collect()
    assert {row.kind for row in insights} == set(KINDS)
    assert not any(
        set("{}—") & set(" ".join([row.summary, *row.evidence, row.action]))
        for row in insights
    )
