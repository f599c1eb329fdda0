"""Insight queries over the booked orders: per-rule findings, rankings and report text."""

from pyspark.sql import DataFrame, SparkSession

from marginlens.operators import backfill, findings, insights, wording
from marginlens.operators.ledger import CELL_KEYS, CUSTOMER_KEYS
from marginlens.plans.analyze import build_saved_view_ledger
from marginlens.queries.inputs import load_booked_ledger, booked_orders, remedies
from marginlens.sources.tables import read_table


def category_return_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns cost per category, flag problem categories and add the remedy for each top return reason."""
    categories = findings.category_returns(load_booked_ledger(spark, data_dir))
    categories = categories.drop("company_return_rate_pct", "refunded", "writeoff")
    return findings.with_recommended_action(
        categories, read_table(spark, data_dir, "reason_actions")
    )


def sku_return_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all products with excessive returns. The five costliest qualify as findings."""
    return findings.all_product_returns(load_booked_ledger(spark, data_dir))


def seasonal_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """List months where net revenue fell by at least 10 percent. The two largest shortfalls qualify as findings."""
    return findings.monthly_drops(load_booked_ledger(spark, data_dir))


def region_decline_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the region with the costliest loss of revenue share in the second half of the year."""
    return findings.region_decline(load_booked_ledger(spark, data_dir))


def discount_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure holiday margin compression and the resulting loss of profit."""
    return findings.discount_compression(load_booked_ledger(spark, data_dir))


def churn_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise lapsed customers: their count, historical value and favourite category."""
    ledger = load_booked_ledger(spark, data_dir).summarised(
        [("customer_id", "category")]
    )
    return findings.with_favourite_category(findings.churn(ledger), ledger)


def insight_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate findings from all six rules, before ranking."""
    ledger = (
        load_booked_ledger(spark, data_dir).summarised([CELL_KEYS]).without_reasons()
    )
    return insights.collect_candidates(ledger, insights.standard_rules(ledger)).drop(
        "precedence", "details"
    )


def insight_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each ranked finding for leadership as a headline and the dollar amount at risk."""
    ranked = insights.get_top_insights(
        load_booked_ledger(spark, data_dir).summarised([CELL_KEYS])
    )
    return wording.with_headlines(ranked).select(
        "insight_rank", "insight_key", "title", "impact_text"
    )


def insight_evidence_and_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ranked finding with its one-line summary, evidence sentences, action, owner and horizon."""
    ledger = load_booked_ledger(spark, data_dir).summarised([CELL_KEYS, CUSTOMER_KEYS])
    return wording.explained_insights(ledger, remedies=remedies(spark, data_dir))


def analyze_saved_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and rank findings independently for each saved dashboard view."""
    ledger = build_saved_view_ledger(
        booked_orders(spark, data_dir), read_table(spark, data_dir, "saved_filters")
    )
    return insights.get_top_insights(ledger).drop("details")


def saved_filter_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the action list for each saved view, with one row per ranked finding and supporting metric."""
    saved_views = read_table(spark, data_dir, "saved_filters")
    ledger = build_saved_view_ledger(
        booked_orders(spark, data_dir), saved_views, [("customer_id", "category")]
    )
    return wording.explode_evidence(ledger, remedies=remedies(spark, data_dir)).select(
        *(
            "filter_id",
            "insight_rank",
            "insight_key",
            "title",
            "impact_text",
            "owner",
            "horizon",
        ),
        *("figure", "amount", "detail", "remedy", "evidence", "summary", "action"),
    )


def backfill_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ranked findings as of each month end, showing which appeared, persisted, were outranked or cleared."""
    return backfill.build_ranking_history(load_booked_ledger(spark, data_dir))
