"""What-if analysis, budget allocation and sampling queries for campaign planning."""

from pyspark.sql import DataFrame, SparkSession

from marginlens.operators import allocation, promotions
from marginlens.operators.masters import stress_top_products
from marginlens.queries.inputs import booked_orders
from marginlens.sources.tables import read_table


def discount_cap_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue that capping holiday discounts at 20 percent would have recovered."""
    return promotions.cap_holiday_discounts(booked_orders(spark, data_dir))


def capped_winback_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate 10 percent of lapsed customers' value among them as vouchers capped at 100 dollars."""
    return promotions.allocate_winback_budget(booked_orders(spark, data_dir))


def allocate_coupons(
    spark: SparkSession, data_dir: str, coupons: int = 1_000_000
) -> DataFrame:
    """Allocate all coupons to customers in proportion to activity weight, using the largest remainder method."""
    customers = read_table(spark, data_dir, "customer_master")
    shares = allocation.allocate_by_largest_remainder(
        customers, "customer_id", "activity_weight", coupons
    )
    return shares.selectExpr("customer_id", "base AS base_coupons", "share AS coupons")


def weighted_customer_draw(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Draw a reproducible sample of five times the customer count, with replacement and weighted by activity."""
    customers = read_table(spark, data_dir, "customer_master")
    return allocation.sample_weighted(
        customers, "customer_id", "activity_weight", draws_per_row=5, seed=seed
    )


def top_product_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rates for a stress test in which returns spike for each category's most popular product."""
    return stress_top_products(read_table(spark, data_dir, "product_catalog"))
