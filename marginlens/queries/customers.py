"""Queries for customer segmentation, segment migration and win-back campaigns."""

from pyspark.sql import DataFrame, SparkSession

from marginlens.operators import retention, segments
from marginlens.queries.inputs import load_booked_ledger, booked_orders
from marginlens.schema import ORDER_COLUMNS, require_table


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value (RFM) and assign a segment."""
    return segments.build_customer_profiles(
        require_table(booked_orders(spark, data_dir), ORDER_COLUMNS, "the order table")
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size and value of each customer segment."""
    return segments.compute_segment_mix(load_booked_ledger(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer segment transitions between consecutive month ends."""
    return retention.count_segment_transitions(booked_orders(spark, data_dir))


def segment_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast segment sizes over twelve months, assuming historical transition rates hold."""
    return retention.forecast_segments(booked_orders(spark, data_dir))


def winback_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List lapsed customers with a recommended offer, flagging those worth a personal call."""
    return retention.build_winback_list(booked_orders(spark, data_dir))


def reactivation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of lapsed customers who reactivated within 30 days, as a baseline for campaigns."""
    return retention.count_reactivations(booked_orders(spark, data_dir))
