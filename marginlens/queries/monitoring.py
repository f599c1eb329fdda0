"""Reconciliation, drift and freshness checks for the stored orders and the export."""

from pyspark.sql import DataFrame, SparkSession

from marginlens.operators import monitoring
from marginlens.operators.coercion import cast_orders
from marginlens.queries.inputs import booked_orders
from marginlens.sources.tables import read_table


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's list value to net revenue and profit, reporting any discrepancy in cents."""
    return monitoring.reconcile_revenue(booked_orders(spark, data_dir))


def return_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly return rate with its baseline over the previous three months."""
    return monitoring.compute_return_rate_drift(booked_orders(spark, data_dir))


def return_reason_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each category's return reasons, which can reveal a problem before the return rate does."""
    return monitoring.compute_return_reason_drift(booked_orders(spark, data_dir))


def regional_share_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by region and month, with an alert when a region's share drops by two percentage points."""
    return monitoring.flag_revenue_share_drops(booked_orders(spark, data_dir))


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size, date range and staleness for the booked orders and each export channel."""
    typed = cast_orders(read_table(spark, data_dir, "raw_orders"))
    return monitoring.check_freshness(booked_orders(spark, data_dir), typed)
