"""Order-level financial metrics, KPIs and scorecards for the booked orders."""

from pyspark.sql import DataFrame, SparkSession

from marginlens.operators import metrics, pareto
from marginlens.operators.features import with_order_features, with_sku_return_rate
from marginlens.operators.masters import with_master_data
from marginlens.operators.numbering import with_order_numbers
from marginlens.queries.inputs import load_booked_ledger, booked_orders
from marginlens.sources.tables import read_table


def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each order's revenue, cost, profit, margin, month and product return rate."""
    return with_order_features(
        with_sku_return_rate(booked_orders(spark, data_dir))
    ).selectExpr(
        "order_id",
        "return_flag",
        "discounted_unit_price",
        "gross_revenue",
        "cogs",
        "net_revenue",
        "revenue_lost_to_returns",
        "net_profit",
        "margin_pct",
        "sku_return_rate",
        "order_year_month",
        "month",
    )


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich orders with product and customer master data, flagging mismatches."""
    catalog, customers = (
        read_table(spark, data_dir, name)
        for name in ("product_catalog", "customer_master")
    )
    return with_master_data(
        booked_orders(spark, data_dir), catalog, customers
    ).selectExpr(
        "order_id",
        "product_known",
        "customer_known",
        "catalog_name",
        "catalog_category",
        "catalog_price",
        "catalog_cost",
        "home_region",
        "category_differs",
        "price_differs",
        "region_differs",
    )


def number_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless sequence numbers to orders by date, as required for invoicing."""
    return with_order_numbers(
        booked_orders(spark, data_dir).select("order_id", "order_date")
    )


def company_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 21 company-wide KPIs for the full period."""
    return metrics.kpis(load_booked_ledger(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue, profit and returns by month, with the month-over-month change."""
    return metrics.monthly_scorecard(load_booked_ledger(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's revenue, margin, return rate, returns cost and top return reason."""
    return metrics.category_scorecard(load_booked_ledger(spark, data_dir))


def regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers, revenue and returns by region, with revenue share for each half of the year."""
    return metrics.region_scorecard(load_booked_ledger(spark, data_dir))


def top_return_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product watchlist: the five frequently returned products with the highest returns cost."""
    return metrics.watchlist(load_booked_ledger(spark, data_dir))


def return_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by returns cost, with the cumulative share of that cost."""
    return pareto.rank_by_returns_cost(
        load_booked_ledger(spark, data_dir).summarised([metrics.LISTING_KEYS])
    )


def pareto_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum number of products that account for 80 percent of returns cost, overall and per category."""
    return pareto.compute_pareto_cutoff(booked_orders(spark, data_dir))
