"""Check the dashboard view queries against hand-computed results."""

from datetime import date

import pytest

from marginlens.queries import dashboard, insights, jobs
from tests.comparing import assert_same_rows
from tests.rows import make_order_batch, collect_by_key, orders, table

FILTER_SCHEMA = "filter_id long, start_date date, end_date date, regions array<string>, categories array<string>"
EVERYTHING, NORTH, NOWHERE = 1, 2, 3


def write_views(spark, data_dir, regions_by_filter):
    rows = [
        (filter_id, None, None, regions, None)
        for filter_id, regions in regions_by_filter.items()
    ]
    table(spark, rows, FILTER_SCHEMA).write.mode("overwrite").parquet(
        f"{data_dir}/saved_filters.parquet"
    )


@pytest.fixture
def small_shop(spark, tmp_path):
    """Write sample data where North nets 4,000 on kettles in January (ten returns) and 1,000 on toys in February."""
    toy_fields = {"category": "Toys", "product_id": "P2", "unit_cost": 20}
    rows = [
        *make_order_batch(50, 10, return_reason="Leaks"),
        *make_order_batch(10, order_date="2024-02-05", **toy_fields),
    ]
    rows += make_order_batch(
        30,
        1,
        order_date="2024-08-05",
        customer_region="South",
        customer_id="C2",
        **toy_fields,
    )
    orders(spark, *rows).write.parquet(f"{tmp_path}/booked_orders.parquet")
    reason_actions_df = table(
        spark, [("Leaks", "Test the seals")], "return_reason string, action_text string"
    )
    reason_actions_df.write.parquet(f"{tmp_path}/reason_actions.parquet")
    write_views(
        spark, tmp_path, {EVERYTHING: None, NORTH: ["North"], NOWHERE: ["Nowhere"]}
    )
    return str(tmp_path)


def test_scorecards_benchmark_categories_within_each_view(spark, small_shop):
    scorecards_df = dashboard.saved_filter_scorecards(spark, small_shop)
    assert collect_by_key(
        scorecards_df.filter(scorecards_df.filter_id != EVERYTHING),
        *scorecards_df.columns[1:],
    ) == {
        "Kitchen": (
            50,
            4000,
            80,
            25,
            20,
            1600,
            "Leaks",
            False,
            36,
            True,
            "margin_bleed",
        ),
        "Toys": (10, 1000, 20, 80, 0, 0, "", True, 36, False, "healthy"),
    }


def test_chart_refresh_rebuilds_each_view_and_drops_deleted_views(
    spark, small_shop, caplog
):
    points_df = jobs.refresh_dashboard_charts(spark, small_shop, f"{small_shop}/out")
    north_points = {
        tuple(row[1:4]): row.amount
        for row in points_df.filter(points_df.filter_id == NORTH).collect()
    }
    assert {
        key[1:]: amount
        for key, amount in north_points.items()
        if key[2] in ("mom_pct", "orders", "share_pct")
    } == {
        ("2024-02", "mom_pct"): -75,
        **{("Kitchen", "orders"): 50, ("Toys", "orders"): 10},
        **{
            ("P1", "orders"): 50,
            ("P1", "share_pct"): 100,
            ("P2", "orders"): 10,
            ("P2", "share_pct"): 0,
        },
    }
    assert north_points["05_customer_segments", "At Risk", "net_revenue"] == 5000
    assert not any(chart == "04_regional_share_shift" for chart, *_ in north_points)
    assert f"Saved view {NOWHERE} has no orders" in caplog.text
    unfiltered_df = points_df.filter(points_df.filter_id == EVERYTHING).drop(
        "filter_id"
    )
    assert jobs.export_chart_tables(spark, small_shop).subtract(unfiltered_df).isEmpty()

    write_views(spark, small_shop, {NOWHERE: ["Nowhere"]})
    assert jobs.refresh_dashboard_charts(
        spark, small_shop, f"{small_shop}/out"
    ).isEmpty()


def test_actions_use_per_view_metrics(spark, small_shop):
    actions_df = insights.saved_filter_actions(spark, small_shop)
    north_df = actions_df.filter(
        f"filter_id = {NORTH} AND insight_key = 'returns_category::Kitchen'"
    )
    assert collect_by_key(
        north_df, "figure", "insight_rank", "amount", "detail", "remedy"
    ) == {
        "return_rate_pct": (2, 20, "Leaks", "Test the seals"),
        "share_of_returns_pct": (2, 100, "Leaks", "Test the seals"),
        "impact_usd": (2, 1600, "Leaks", "Test the seals"),
    }
    columns = ("insight_rank", "title", "impact_text", "owner", "summary", "action")
    expected_df = insights.insight_evidence_and_actions(spark, small_shop).selectExpr(
        *columns, "explode(evidence) AS evidence"
    )
    assert_same_rows(
        actions_df.filter(actions_df.filter_id == EVERYTHING).select(
            *expected_df.columns
        ),
        expected_df,
    )


def test_adhoc_view_analysis_reuses_stored_fact_table(
    spark, small_shop, tmp_path, caplog
):
    def run_analysis(**filters):
        options = {
            "start": None,
            "end": None,
            "regions": (),
            "categories": (),
        } | filters
        rows = jobs.analyze_adhoc_view(
            spark, small_shop, f"{tmp_path}/out", **options
        ).collect()
        return {tuple(row[:3]): row.amount for row in rows}

    actual = run_analysis(start=date(2024, 6, 30), end=date(2024, 1, 1))
    assert len({section for section, *_ in actual}) == 8
    assert {
        ("company_kpis", "all", "net_revenue"): 5000,
        ("monthly_trend", "2024-01", "mom_net_pct"): None,
        ("seasonal_drops", "2024-02", "impact_usd"): 3000,
        ("category_performance", "Toys", "low_volume"): 1,
        ("regional_performance", "North", "net_revenue_share_pct"): 100,
        ("top_return_drivers", "1:P1", "returns_cost"): 1600,
        ("segment_summary", "At Risk", "orders"): 60,
        ("analyze_orders", "seasonal_drop::2024-02", "insight_rank"): 1,
    }.items() <= actual.items()

    fact_table_paths = set((tmp_path / "out" / "fact_table").rglob("*"))
    assert run_analysis(categories=["Nothing"]) == {} and "has no orders" in caplog.text
    assert set((tmp_path / "out" / "fact_table").rglob("*")) == fact_table_paths
