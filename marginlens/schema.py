"""Column lists, schemas and schema validation for the order tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from marginlens.errors import SchemaError

log = logging.getLogger(__name__)

# Required columns of an order export, in export order.
ORDER_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "customer_region",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "unit_cost",
    "discount_pct",
    "returned",
    "return_reason",
)

NUMBER_COLUMNS = ("quantity", "unit_price", "unit_cost", "discount_pct")

# Ingestion metadata added by the loader: row position in the export, arrival time and source file.
LOADER_COLUMNS = ("line_no", "received_at", "file_id")

# The standard columns of the fact table, in stored order.
FACT_COLUMNS = (
    "order_id",
    "order_date",
    "order_year_month",
    "month",
    "customer_id",
    "customer_region",
    "customer_segment",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "quantity_adjusted",
    "unit_price",
    "unit_price_imputed",
    "unit_cost",
    "discount_pct",
    "discounted_unit_price",
    "returned",
    "return_flag",
    "return_reason",
    "gross_revenue",
    "net_revenue",
    "cogs",
    "revenue_lost_to_returns",
    "net_profit",
    "margin_pct",
    "sku_return_rate",
)

# The fact table columns that downstream consumers can rely on.
ANALYSIS_COLUMNS = (
    "order_id",
    "order_date",
    "month",
    "customer_id",
    "customer_region",
    "customer_segment",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_cost",
    "discount_pct",
    "returned",
    "return_flag",
    "return_reason",
    "gross_revenue",
    "net_revenue",
    "cogs",
    "revenue_lost_to_returns",
    "net_profit",
)

# Explicit schemas for the tables that can be read as streams.
EXPORT_SCHEMA = """
    line_no bigint, received_at timestamp_ntz, order_id string, order_date string, customer_id string,
    customer_region string, product_id string, product_name string, category string, quantity string,
    unit_price string, unit_cost string, discount_pct string, returned string, return_reason string,
    sales_channel string"""

ORDER_SCHEMA = """
    order_id string, order_date date, customer_id string, customer_region string, product_id string,
    product_name string, category string, quantity bigint, unit_price decimal(12, 2),
    unit_cost decimal(12, 2), discount_pct decimal(5, 2), returned boolean, return_reason string"""

NOTICE_SCHEMA = """
    notice_id bigint, order_id string, returned_at timestamp_ntz, received_at timestamp_ntz,
    return_reason string"""


def require_columns(df: DataFrame, required: Sequence[str], table_label: str) -> None:
    """Raise ``SchemaError`` listing any required columns missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise SchemaError(f"{table_label} lacks required columns: {', '.join(missing)}")


def require_table(
    df: DataFrame, required: Sequence[str], table_label: str
) -> DataFrame:
    """Validate that ``df`` has the required columns and at least one row, and return it."""
    require_columns(df, required, table_label)
    if df.isEmpty():
        raise SchemaError(f"{table_label} has no rows")
    return df


def check_export(export_df: DataFrame) -> DataFrame:
    """Return ``export`` if it can be processed; extra columns are kept, with a warning."""
    require_table(export_df, ORDER_COLUMNS, "the order export")
    extra = sorted(set(export_df.columns) - {*ORDER_COLUMNS, *LOADER_COLUMNS})
    if extra:
        log.warning("Keeping extra columns of the order export: %s", ", ".join(extra))
    return export_df
