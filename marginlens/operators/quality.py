"""Data quality checks that orders must pass before being written, and post-cleaning reports."""

from pyspark.sql import DataFrame

from marginlens.errors import DataQualityError
from marginlens.functions.sql import percent
from marginlens.operators.frames import aggregate, join_summary, with_columns
from marginlens.operators.imputation import valid_price
from marginlens.settings import CleaningSettings

# Anomalies that are reported as warnings; cleaning keeps the affected rows.
WARNING_CHECKS = {
    "cost_above_price": "unit_cost > unit_price",
    "stray_reason": "NOT returned AND return_reason IS NOT NULL",
}


def check_quality(
    orders: DataFrame, settings: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Return ``(check_name, violations, passed)`` per check, skipping checks for disabled cleaning steps."""
    returned_is_boolean = dict(orders.dtypes)["returned"] == "boolean"
    checks = {
        "no_rows": "bigint(count(*) = 0)",
        "invalid_date": "count_if(order_date IS NULL)",
        "missing_price": "count_if(unit_price IS NULL)",
        "price_out_of_range": f"count(unit_price) - count({valid_price(settings)})",
        "missing_region": "count_if(customer_region IS NULL)",
        "returned_not_boolean": (
            "count_if(returned IS NULL)" if returned_is_boolean else "count(*)"
        ),
        "return_without_reason": "count_if(try_cast(returned AS BOOLEAN) AND return_reason IS NULL)",
    }
    if settings.fix_negative_quantities:
        checks["negative_quantity"] = "count_if(quantity < 0)"
    violations = aggregate(orders, **checks)
    if settings.drop_duplicate_keys:
        # Count duplicates separately so that only the ids are shuffled.
        id_counts = aggregate(orders, ["order_id"], copies="count(*)")
        violations = join_summary(
            violations,
            aggregate(id_counts, duplicate_order_id="coalesce(sum(copies - 1), 0)"),
        )
    return with_columns(
        violations.unpivot([], None, "check_name", "violations"),
        passed="violations = 0",
    )


def assert_quality(
    orders: DataFrame, settings: CleaningSettings = CleaningSettings()
) -> None:
    """Raise a single ``DataQualityError`` listing all failed checks, if there are any."""
    failed_checks = [
        check for check in check_quality(orders, settings).collect() if not check.passed
    ]
    if failed_checks:
        details = ", ".join(
            f"{check.check_name} ({check.violations})" for check in failed_checks
        )
        raise DataQualityError(f"orders failed the quality gate: {details}")


def list_warnings(cleaned_orders: DataFrame) -> DataFrame:
    """Return one row per order and warning: cost above price, or a return reason without a return."""
    warning_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in WARNING_CHECKS.items()
    )
    warnings_array = f"array({warning_exprs})"
    return cleaned_orders.selectExpr(
        "order_id",
        f"explode({warnings_array}) AS warning",
        "unit_price",
        "unit_cost",
        "unit_price_imputed",
        "return_reason",
    ).filter("warning IS NOT NULL")


def compute_baseline_totals(orders: DataFrame) -> DataFrame:
    """Compute counts, date range, unrounded revenue and return rate over all rows, including invalid ones."""
    totals = aggregate(
        orders,
        row_count="count(*)",
        first_date="min(order_date)",
        last_date="max(order_date)",
        gross_revenue="coalesce(sum(quantity * unit_price * (1 - discount_pct / 100)), 0D)",
        return_rate_pct=percent("count_if(returned)", "count(*)"),
    )
    totals = join_summary(
        totals, aggregate(orders, customers="count(DISTINCT customer_id)")
    )
    totals = join_summary(
        totals, aggregate(orders, products="count(DISTINCT product_id)")
    )
    return totals.selectExpr(
        "row_count",
        "customers",
        "products",
        "* EXCEPT (row_count, customers, products)",
    )
