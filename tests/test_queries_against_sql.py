"""Tests that each query with a SQL definition returns the same rows as that definition."""

import re
from importlib import resources

import pytest

from marginlens.queries.__main__ import main
from marginlens.queries.catalog import QUERIES
from marginlens.queries.insights import analyze_saved_filters, backfill_insights
from marginlens.queries.sql import load_definition, expand_subqueries
from marginlens.sources.tables import read_table
from tests.comparing import assert_same_rows, run_sql

QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if (resources.files("marginlens.queries.sql") / f"{name}.sql").is_file()
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_data(spark, awkward, capsys, name):
    result_df = QUERIES[name](spark, awkward)
    assert_same_rows(result_df, run_sql(load_definition(name), awkward))
    result_df.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "name",
    [
        "allocate_coupons",
        "capped_winback_budget",
        "enrich_orders",
        "impute_prices_by_category",
        "number_orders",
        "pareto_cut",
        "rejected_orders",
        "return_pareto",
        "return_reason_drift",
        "saved_filter_kpis",
        "upsert_fact_table",
    ],
)
def test_query_matches_sql_with_salted_joins_and_range_partitioned_sorts(
    spark, shop, as_if_large, name
):
    assert_same_rows(QUERIES[name](spark, shop), run_sql(load_definition(name), shop))


def test_batched_view_rankings_match_per_view_rankings(spark, awkward):
    expected = []
    for view in run_sql("SELECT filter_id FROM saved_filters", awkward):
        sql = """
            WITH segments AS {customer_segments},
                chosen AS (FROM booked_orders SEMI JOIN (FROM {filtered_orders} WHERE filter_id = ?) USING (order_id))
            SELECT ? AS filter_id, * FROM (WITH booked_orders AS (FROM chosen) FROM {ranked_findings})"""
        expected += run_sql(
            expand_subqueries(sql.replace("?", str(view["filter_id"]))), awkward
        )
    assert len({row["filter_id"] for row in expected}) >= 4
    assert_same_rows(analyze_saved_filters(spark, awkward), expected)


def test_backfill_matches_point_in_time_rankings_at_each_month_end(spark, awkward):
    def get_findings_as_of(month, subquery):
        sql = f"""
            WITH placed AS (FROM booked_orders WHERE strftime(order_date, '%Y-%m') <= '{month}')
            FROM (WITH booked_orders AS (FROM placed), segments AS {{customer_segments}} FROM {{{subquery}}})"""
        return {
            row["insight_key"]: row for row in run_sql(expand_subqueries(sql), awkward)
        }

    months_sql = """
        WITH span AS (SELECT date_trunc('month', min(order_date)) AS first, max(order_date) AS last FROM booked_orders)
        SELECT strftime(unnest(generate_series(first, last, INTERVAL 1 MONTH)), '%Y-%m') AS month FROM span"""
    expected, previous = [], {}
    for month in sorted(row["month"] for row in run_sql(months_sql, awkward)):
        current = get_findings_as_of(month, "ranked_findings")
        firing = get_findings_as_of(month, "firing_findings")
        for key in current.keys() | previous.keys():
            ranked_status = "continuing" if key in previous else "new"
            current_row = current.get(key, {})
            previous_row = previous.get(key, {})
            expected.append(
                {"snapshot_month": month, "insight_key": key}
                | {
                    "status": (
                        ranked_status
                        if key in current
                        else "outranked" if key in firing else "cleared"
                    )
                }
                | {
                    "insight_rank": current_row.get("insight_rank"),
                    "impact_usd": current_row.get("impact_usd"),
                }
                | {
                    "prev_rank": previous_row.get("insight_rank"),
                    "prev_impact_usd": previous_row.get("impact_usd"),
                }
            )
        previous = current
    assert len({row["status"] for row in expected}) == 4
    assert_same_rows(backfill_insights(spark, awkward), expected)


def test_cli_lists_and_runs_queries(spark, awkward, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())
    assert main(["monthly_trend", "--data", str(tmp_path)]) == 1
    assert main(["rejected_orders", "--data", awkward, "--out", str(tmp_path)]) == 0
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert (
        spark.read.parquet(f"{tmp_path}/results/rejected_orders").count()
        == quarantine_df.count()
        > 0
    )
    assert set(read_table(spark, awkward, "raw_orders").columns) < set(
        quarantine_df.columns
    )
