"""Check metrics, segments, findings and insight ranking against hand-computed results on small datasets."""

from datetime import date, timedelta

import pytest

from marginlens.errors import SchemaError
from marginlens.operators import dashboard, findings, metrics, pareto
from marginlens.operators.insights import rank_candidates
from marginlens.operators.ledger import Ledger
from marginlens.operators.retention import count_segment_transitions
from marginlens.operators.segments import build_customer_profiles
from marginlens.operators.views import View
from marginlens.plans.analyze import analyze
from marginlens.settings import AnalysisSettings, SegmentSettings
from tests.rows import make_order_batch, collect_by_key, orders, table


def ledger(spark, *rows):
    return Ledger.of(orders(spark, *rows))


def test_computes_kpis(spark):
    rows = [
        {},
        {"unit_price": 50, "unit_cost": 30, "returned": True},
        {"unit_price": 150, "unit_cost": 100},
        {},
    ]
    actual = metrics.kpis(ledger(spark, *rows)).first()
    assert (
        actual.gross_revenue,
        actual.net_revenue,
        actual.cogs,
        actual.net_profit,
    ) == (400, 350, 250, 100)
    assert (actual.refunded_revenue, actual.writeoff_cogs, actual.returns_cost) == (
        50,
        30,
        80,
    )
    assert (actual.aov, actual.return_rate_pct, actual.customers, actual.months) == (
        87.5,
        25,
        1,
        1,
    )


def test_monthly_drops_include_exactly_ten_percent_and_skip_empty_months(spark):
    revenue_by_month = {1: 100, 2: 80, 5: 72, 6: 90, 7: 0, 8: 50}
    rows = [
        {"order_date": date(2024, month, 1), "unit_price": revenue}
        for month, revenue in revenue_by_month.items()
    ]
    assert collect_by_key(
        findings.monthly_drops(ledger(spark, *rows)),
        "month_label",
        "mom_pct",
        "drop_rank",
        "fires",
    ) == {
        "Jul 24": (-100, 1, True),
        "Feb 24": (-20, 2, True),
        "May 24": (-10, 3, False),
    }


def test_category_scorecard_sorts_by_revenue_and_reports_top_return_reason(spark):
    rows = [
        *make_order_batch(10, category="Candles"),
        *make_order_batch(
            70, 20, category="Coats", unit_price=50, return_reason="Too small"
        ),
        *make_order_batch(
            30, 10, category="Coats", unit_price=50, return_reason="Late"
        ),
        *make_order_batch(30, 3, category="Radios", return_reason="Silent"),
        *make_order_batch(30, 3, category="Radios", return_reason="Dented"),
        *make_order_batch(99, category=None),
    ]
    scorecard = metrics.category_scorecard(ledger(spark, *rows)).collect()
    assert [
        (row.category, row.return_rate_pct, row.top_return_reason, row.low_volume)
        for row in scorecard
    ] == [
        ("Radios", 10, "Dented", False),
        ("Coats", 30, "Too small", False),
        ("Candles", 0, "", True),
    ]
    assert sum(row.net_revenue_share_pct for row in scorecard) == pytest.approx(100)


def test_detects_revenue_share_shift_between_regions(spark):
    revenue_by_region_month = {
        ("East", 6): 300,
        ("North", 6): 100,
        ("East", 7): 100,
        ("North", 7): 300,
    }
    rows = [
        {
            "customer_region": region,
            "order_date": date(2024, month, 1),
            "unit_price": revenue,
        }
        for (region, month), revenue in revenue_by_region_month.items()
    ]
    actual = collect_by_key(
        dashboard.share_shift(ledger(spark, *rows)),
        "customer_region",
        "share_change_pp",
        "alert",
    )
    assert actual == {"East": (-50, True), "North": (50, False)}
    assert findings.region_decline(ledger(spark, *rows)).first().impact_usd == 200


def test_watchlist_requires_minimum_volume_and_return_rate(spark):
    rows = [
        *make_order_batch(20, 3, product_id="on both limits", return_reason="Late"),
        *make_order_batch(30, 12, product_id="costly"),
        *make_order_batch(19, 19, product_id="too few"),
        *make_order_batch(100, 14, product_id="low rate"),
        *make_order_batch(30, 30, product_id="unnamed", product_name=None),
    ]
    watchlist_df = metrics.watchlist(ledger(spark, *rows))
    actual = collect_by_key(
        watchlist_df, "product_id", "driver_rank", "returns_cost", "top_return_reason"
    )
    assert actual == {"costly": (1, 1920, ""), "on both limits": (2, 480, "Late")}


def test_half_year_shares_require_data_in_both_halves(spark):
    h1_ledger = ledger(spark, {"customer_region": "East"}, {"customer_region": "West"})
    actual = collect_by_key(
        metrics.region_scorecard(h1_ledger),
        "customer_region",
        "share_h1_pct",
        "share_change_pp",
    )
    assert actual == {"East": (None, None), "West": (None, None)}
    assert findings.region_decline(h1_ledger).isEmpty()
    assert findings.discount_compression(h1_ledger).isEmpty()


@pytest.mark.parametrize(("late_net", "fires"), [("31.30", True), ("31.31", False)])
def test_region_decline_threshold_is_two_percentage_points(spark, late_net, fires):
    rows = [
        {"customer_region": "East", "unit_price": "33.30"},
        {"customer_region": "West", "unit_price": "66.70"},
        {"customer_region": "East", "order_date": "2024-07-01", "unit_price": late_net},
        {
            "customer_region": "West",
            "order_date": "2024-07-01",
            "unit_price": f"{100 - float(late_net):.2f}",
        },
    ]
    assert collect_by_key(
        findings.region_decline(ledger(spark, *rows)), "customer_region", "fires"
    ) == {"East": fires}


@pytest.mark.parametrize(("peak_cost", "fires"), [("61.60", True), ("61.59", False)])
def test_discount_compression_threshold_is_one_and_a_half_percentage_points(
    spark, peak_cost, fires
):
    rows = [
        {"unit_cost": "60.10"},
        {"order_date": "2023-11-01", "unit_cost": peak_cost},
    ]
    assert findings.discount_compression(ledger(spark, *rows)).first().fires is fires


@pytest.mark.parametrize(("quiet", "fires"), [(10, True), (9, False)])
def test_churn_threshold_is_ten_inactive_customers(spark, quiet, fires):
    rows = [{"customer_id": f"quiet {i}"} for i in range(quiet)]
    actual = findings.churn(ledger(spark, *rows, {"order_date": "2024-04-05"})).first()
    assert (actual.fires, actual.impact_usd, actual.avg_silence_days) == (
        fires,
        100 * quiet,
        91,
    )


def test_first_matching_segment_rule_takes_precedence(spark):
    days_ago = {
        ("Champion", "also new"): [30] * 5,
        ("New", "also loyal"): [0, 1, 30],
        ("Loyal", "just too late for champion"): [31] * 5,
        ("Loyal", "on the limit"): [90] * 3,
        ("At Risk", "past the limit"): [91] * 9,
        ("Occasional", "too few orders"): [5, 31],
    }
    rows = [
        {"customer_id": customer_id, "order_date": date(2024, 12, 31) - timedelta(days)}
        for (_, customer_id), history in days_ago.items()
        for days in history
    ]
    actual = collect_by_key(
        build_customer_profiles(orders(spark, *rows)), "customer_id", "customer_segment"
    )
    assert actual == {customer_id: segment for segment, customer_id in days_ago}


def test_segment_transitions_track_inactivity_with_large_recency_threshold(spark):
    orders_df = orders(
        spark,
        {"order_date": "2020-01-31"},
        {"customer_id": "C2", "order_date": "2024-01-01"},
    )
    transitions_df = count_segment_transitions(
        orders_df, SegmentSettings(at_risk_recency_days=400)
    ).filter("to_segment = 'At Risk'")
    actual = collect_by_key(transitions_df, "snapshot_month", "from_segment")
    assert (min(actual), actual["2021-03"], actual["2024-01"], len(actual)) == (
        "2021-03",
        "Occasional",
        "At Risk",
        35,
    )


def test_metrics_handle_zero_revenue_or_no_returns(spark):
    all_returned_ledger = ledger(spark, {"returned": True})
    cards = collect_by_key(
        dashboard.cards(all_returned_ledger),
        "card",
        "amount",
        "amount_text",
        "delta_text",
    )
    assert (cards["margin_pct"], cards["net_profit"]) == (
        (None, "—", None),
        (-60, "-$60", None),
    )
    assert (
        dashboard.margin_against_returns(all_returned_ledger).first().quadrant
        == "mixed"
    )
    assert pareto.rank_by_returns_cost(ledger(spark, {})).isEmpty()
    assert dashboard.revenue_by_month(ledger(spark, {"quantity": 0})).isEmpty()


def ranking(spark, candidates, **settings):
    rows = [(key, key.split("::")[0], float(impact), 0) for key, impact in candidates]
    candidates_df = table(
        spark,
        rows,
        "insight_key string, kind string, impact_usd double, precedence int",
    )
    ranked = (
        rank_candidates(candidates_df, settings=AnalysisSettings(**settings))
        .orderBy("insight_rank")
        .collect()
    )
    assert [row.insight_rank for row in ranked] == list(range(1, len(ranked) + 1))
    return [(row.insight_key, row.impact_usd, row.promoted) for row in ranked]


def test_ranking_deduplicates_by_highest_impact_and_breaks_ties_by_kind(spark):
    candidates = [
        ("churn_at_risk", 7),
        ("returns_sku::P", 2),
        ("returns_sku::P", 7),
        ("seasonal_drop::2024-02", 9),
    ]
    assert ranking(spark, candidates) == [
        ("seasonal_drop::2024-02", 9, False),
        ("returns_sku::P", 7, False),
        ("churn_at_risk", 7, False),
    ]


def test_top_product_insight_is_promoted_to_last_slot_unless_disabled(spark):
    candidates = [
        ("churn_at_risk", 9),
        ("discount_compression", 8),
        ("returns_sku::A", 1),
        ("returns_sku::B", 2),
    ]
    assert ranking(spark, candidates, top_n_insights=2)[1] == (
        "returns_sku::B",
        2,
        True,
    )
    ranked_by_impact = ranking(
        spark, candidates, top_n_insights=2, reserve_product_slot=False
    )
    assert ranked_by_impact[1] == ("discount_compression", 8, False)


def test_view_swaps_reversed_dates_and_treats_single_date_as_one_day(spark):
    orders_df = orders(
        spark,
        {"order_date": "2024-06-01", "customer_region": "South"},
        {"order_date": "2024-06-30", "category": None},
        {"order_date": "2024-07-01"},
    )
    june = (date(2024, 6, 30), date(2024, 6, 1))
    views = [
        View(),
        View(*june),
        View(*june, ["South"], ["Kitchen"]),
        View(end=june[0]),
        View(categories=["kitchen"]),
    ]
    assert [view.select(orders_df).count() for view in views] == [3, 2, 1, 1, 0]


def test_view_filter_preserves_customer_segments(spark):
    orders_df = orders(spark, {}, {"customer_id": "C2", "order_date": "2024-12-01"})
    january_analysis = analyze(
        orders_df, view=View(date(2024, 1, 1), date(2024, 1, 31))
    )
    assert collect_by_key(january_analysis.segments, "customer_segment", "orders") == {
        "At Risk": 1
    }
    with pytest.raises(SchemaError, match="no rows"):
        analyze(orders_df, view=View(regions=["Nowhere"]))


def test_analyze_rejects_empty_input_and_missing_columns(spark):
    with pytest.raises(SchemaError, match="no rows"):
        analyze(orders(spark))
    with pytest.raises(SchemaError, match="unit_cost"):
        analyze(orders(spark, {}).drop("unit_cost"))
