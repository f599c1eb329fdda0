"""Queries that cast, clean and audit the raw order export."""

import logging

from pyspark.sql import DataFrame, SparkSession

from marginlens.operators.cleaning import (
    Cleaning,
    compare_strategies,
    select_rule_columns,
)
from marginlens.operators.coercion import count_coercions, cast_orders
from marginlens.operators.frames import with_columns, union_by_name
from marginlens.operators.imputation import PriceFill, RegionFill, valid_price
from marginlens.operators.quality import (
    assert_quality,
    compute_baseline_totals,
    check_quality,
    list_warnings,
)
from marginlens.operators.screening import (
    find_duplicate_conflicts,
    get_rejected_rows,
    select_valid_order_columns,
)
from marginlens.plans.layout import OutputLayout
from marginlens.queries.inputs import resolve_output_folder, read_raw_export
from marginlens.session import run_concurrently
from marginlens.settings import CleaningSettings
from marginlens.sources.fact_table import write_cleaning_report
from marginlens.sources.scratch import stage_as_parquet
from marginlens.sources.tables import read_table, store

log = logging.getLogger(__name__)


def typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the export's numeric, date and boolean columns, keeping all rows. Unparseable values become null."""
    return cast_orders(read_raw_export(spark, data_dir))


def coercion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and valid values per typed column to detect a broken feed."""
    return count_coercions(read_table(spark, data_dir, "raw_orders"))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the export using the default rules, flagging corrected values."""
    return Cleaning(typed_orders(spark, data_dir)).orders.selectExpr(
        "order_id",
        "line_no",
        "order_date",
        "customer_id",
        "customer_region",
        "product_id",
        "product_name",
        "category",
        "quantity",
        "quantity_adjusted",
        "unit_price",
        "unit_price_imputed",
        "unit_cost",
        "discount_pct",
        "returned",
        "return_reason",
    )


def clean_orders_drop_missing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the export without imputation, dropping and counting orders with a missing price or region."""
    settings = CleaningSettings(
        missing_price_strategy="drop", missing_region_strategy="drop"
    )
    cleaning = Cleaning(select_rule_columns(typed_orders(spark, data_dir)), settings)
    orders = cleaning.orders
    counters, _ = run_concurrently(
        spark, cleaning.counters, lambda: assert_quality(orders, settings)
    )
    log.info("Cleaning: %s", counters)
    write_cleaning_report(
        spark,
        counters,
        OutputLayout(resolve_output_folder(spark, out_dir)).cleaning_report,
    )
    return orders.selectExpr(
        "order_id",
        "line_no",
        "order_date",
        "customer_id",
        "customer_region",
        "product_id",
        "quantity",
        "quantity_adjusted",
        "unit_price",
        "unit_price_imputed",
        "discount_pct",
        "returned",
        "return_reason",
    )


def clean_orders_flag_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export, keeping duplicates and flagging negative quantities without correcting them."""
    settings = CleaningSettings(
        drop_duplicate_keys=False, fix_negative_quantities=False
    )
    orders = Cleaning(
        select_rule_columns(typed_orders(spark, data_dir)), settings
    ).orders
    assert_quality(orders, settings)
    return orders.selectExpr(
        "line_no",
        "order_id",
        "order_date",
        "customer_id",
        "customer_region",
        "quantity",
        "quantity_adjusted",
        "unit_price",
        "unit_price_imputed",
        "discount_pct",
        "returned",
        "return_reason",
    )


def cleaning_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the rows dropped or corrected by each cleaning rule, and also write the counts as JSON."""
    cleaning = Cleaning(select_rule_columns(typed_orders(spark, data_dir)))
    write_cleaning_report(
        spark,
        cleaning.counters(),
        OutputLayout(resolve_output_folder(spark, out_dir)).cleaning_report,
    )
    return cleaning.report


def rejected_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return rejected rows with their reasons, and write the full rows to a quarantine table for correction."""
    quarantine = store(
        get_rejected_rows(read_raw_export(spark, data_dir)),
        f"{resolve_output_folder(spark, out_dir)}/quarantine",
    )
    raw_columns = (
        f"{name} AS raw_{name}"
        for name in ("order_id", "order_date", "quantity", "unit_cost")
    )
    return quarantine.selectExpr(
        "line_no", "reject_reason", "kept_line_no", *raw_columns
    )


def duplicate_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate orders, distinguishing identical resends from rows that conflict with the retained row."""
    return find_duplicate_conflicts(typed_orders(spark, data_dir))


def impute_prices_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's price and its source: the original value, category median or overall median."""
    orders = select_valid_order_columns(
        typed_orders(spark, data_dir), "order_id", "line_no", "category", "unit_price"
    )
    orders = stage_as_parquet(
        with_columns(orders, unit_price=valid_price(CleaningSettings()))
    )
    imputed = PriceFill.category_medians(orders).apply(orders)
    return imputed.selectExpr(
        "order_id",
        "category",
        "unit_price",
        "_price_source != 'given' AS unit_price_imputed",
        "_price_source AS price_source",
    )


def fill_missing_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each missing region was imputed and how many of the customer's orders support that value."""
    columns = ("order_id", "customer_id", "customer_region")
    orders = stage_as_parquet(
        select_valid_order_columns(typed_orders(spark, data_dir), *columns, "line_no")
    )
    return (
        RegionFill.learn(orders)
        .resolve(orders)
        .selectExpr(*columns, "region_source", "supporting_orders")
    )


def compare_cleaning_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order counts and revenue across the strategies for missing prices and regions."""
    return compare_strategies(typed_orders(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of all nine data quality checks before and after cleaning."""
    typed = select_rule_columns(cast_orders(read_table(spark, data_dir, "raw_orders")))
    stages = {"typed": typed, "cleaned": Cleaning(typed).orders}
    return union_by_name(
        check_quality(df).selectExpr(f"'{stage}' AS stage", "*")
        for stage, df in stages.items()
    )


def cleaning_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cleaned orders with remaining anomalies: cost above price, or a return reason without a return."""
    return list_warnings(
        Cleaning(select_rule_columns(typed_orders(spark, data_dir))).orders
    )


def raw_versus_clean_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the export's volume, revenue and return rate before and after cleaning."""
    typed = select_rule_columns(cast_orders(read_table(spark, data_dir, "raw_orders")))
    stages = {"raw": typed, "cleaned": Cleaning(typed).orders}
    return union_by_name(
        compute_baseline_totals(df).selectExpr(f"'{stage}' AS stage", "*")
        for stage, df in stages.items()
    )
