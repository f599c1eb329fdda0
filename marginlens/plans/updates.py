"""Incremental updates to stored tables. Each job is idempotent and safe to rerun after a failure."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from marginlens.operators.corrections import (
    get_earliest_notices,
    monthly_summary,
    get_newly_returned_orders,
    compute_monthly_restatements,
    validate_notices,
)
from marginlens.operators.facts import to_fact_rows
from marginlens.operators.features import with_order_features
from marginlens.operators.lookup import sparse_lookup
from marginlens.operators.quality import assert_quality
from marginlens.settings import Settings
from marginlens.sources.fact_table import (
    finish_merge,
    merge_facts,
    get_order_table,
    read_facts,
)
from marginlens.sources.partitioned import PartitionedTable
from marginlens.sources.scratch import (
    HIGH_COMPRESSION_CODEC,
    checkpointed,
    stage_as_parquet,
)
from marginlens.sources.tables import store

# Columns stored per order with the monthly summary, so a corrected order's old values can be removed from the totals.
_SUMMARY_INPUT_COLUMNS = (
    "order_id",
    "order_date",
    "order_year_month",
    "returned",
    "net_revenue",
)


def merge_into_facts(
    cleaned_orders: DataFrame, path: str, settings: Settings = Settings()
) -> DataFrame:
    """Upsert orders into the fact table and return their ``(order_id, order_year_month, change_kind)``.

    Only month partitions that gain or lose an order are rewritten. Reads of the rest are pruned to five narrow columns.
    """
    assert_quality(cleaned_orders, replace(settings.cleaning, drop_duplicate_keys=True))
    fact_rows = to_fact_rows(cleaned_orders)
    replaced = merge_facts(fact_rows, path, settings.segmentation)
    updated_keys = replaced.selectExpr("order_id", "'updated' AS change_kind")
    changes = sparse_lookup(
        fact_rows.select("order_id", "order_year_month"), updated_keys, "order_id"
    )
    return stage_as_parquet(
        changes.fillna("inserted", "change_kind"), HIGH_COMPRESSION_CODEC
    )


def apply_returns(
    notices: DataFrame, path: str, rejects_path: str, settings: Settings = Settings()
) -> DataFrame:
    """Mark stored orders as returned based on return notices, and return the changed orders.

    Invalid notices are written to ``rejects_path`` with a reject reason. Only changed month partitions are
    rewritten. If the target is a fact table, its product return rates are also refreshed.
    """
    spark = notices.sparkSession
    finish_merge(spark, path, settings.segmentation)
    table = get_order_table(spark, path)
    is_fact_table = "sku_return_rate" in table.read().columns
    orders = read_facts(spark, path) if is_fact_table else table.read()
    validated = stage_as_parquet(validate_notices(notices, orders))
    store(validated.filter("reject_reason IS NOT NULL"), rejects_path)
    changed = stage_as_parquet(
        with_order_features(
            get_newly_returned_orders(
                orders, checkpointed(get_earliest_notices(validated))
            )
        )
    )
    if is_fact_table:
        merge_facts(changed, path, settings.segmentation)
    else:
        table.upsert(changed.select(*orders.columns), ["order_id"])
    return changed


class MonthlySummary:
    """Monthly totals and the order-level columns they aggregate, stored as two tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.totals = PartitionedTable(
            spark, f"{folder}/monthly_summary", "order_year_month"
        )
        self._orders = get_order_table(spark, f"{folder}/summarised_orders")

    def create_if_absent(self, booked_orders: DataFrame) -> None:
        """Initialise the summary from the booked orders if it does not already exist."""
        if not self._orders.exists():
            summary_input = with_order_features(booked_orders).select(
                *_SUMMARY_INPUT_COLUMNS
            )
            self.totals.create(monthly_summary(summary_input))
            self._orders.create(summary_input)

    def restate(self, updates: DataFrame) -> DataFrame:
        """Overwrite the months affected by new or corrected orders and return their totals before and after.

        Totals are written before orders, so a retry after a failure between the two writes computes the same totals.
        """
        summary_input = stage_as_parquet(
            with_order_features(updates).select(*_SUMMARY_INPUT_COLUMNS)
        )
        self._orders.recover()
        restated = checkpointed(
            compute_monthly_restatements(
                self._orders.read(summary_input.schema), summary_input
            )
        )
        total_exprs = (
            "orders_after AS orders",
            "returned_after AS returned_orders",
            "net_after AS net_revenue",
        )
        self.totals.replace_partitions(
            restated.selectExpr("order_year_month", *total_exprs)
        )
        self._orders.merge(summary_input, "order_id", summary_input.schema)
        return restated
