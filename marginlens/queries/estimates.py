"""Low-cost approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from marginlens.operators import sketches
from marginlens.operators.screening import select_valid_order_columns
from marginlens.queries.cleaning import typed_orders
from marginlens.queries.inputs import booked_orders, resolve_output_folder
from marginlens.sources.tables import read_table, store


def approx_filter_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily sketches, then estimate distinct customers and products per saved view from the sketches alone."""
    path = f"{resolve_output_folder(spark, out_dir)}/daily_sketches"
    daily_sketches = store(
        sketches.build_daily_sketches(booked_orders(spark, data_dir)), path
    )
    return sketches.estimate_view_counts(
        daily_sketches, read_table(spark, data_dir, "saved_filters")
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers for each day over trailing 30-day, 90-day and all-time windows."""
    return sketches.estimate_active_customers(booked_orders(spark, data_dir))


def approx_price_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median prices needed for imputation in a single pass."""
    return sketches.estimate_price_medians(
        select_valid_order_columns(
            typed_orders(spark, data_dir), "category", "unit_price"
        )
    )


def approx_most_returned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with at least 0.5 percent of all returns (heavy hitters) without counting every product."""
    return sketches.estimate_most_returned(booked_orders(spark, data_dir))
