"""Approximate aggregates from mergeable sketches, for when exact results would shuffle every order."""

import math

from pyspark.sql import DataFrame

from marginlens.functions.sql import over
from marginlens.operators.frames import aggregate, join_summary, with_columns
from marginlens.operators.imputation import valid_price
from marginlens.operators.scopes import COMPANY_KEY, SCOPE_COLUMNS, in_both_scopes
from marginlens.operators.views import ViewMatcher, normalise_views
from marginlens.settings import CleaningSettings, SegmentSettings

# 2^14 HyperLogLog registers: a standard error of 0.8 percent in at most 16 KB.
HLL_PRECISION = 14


def _build_sketch_expr(column: str) -> str:
    """Build an HLL sketch aggregate. Ids are hashed first because the sketch ignores empty strings."""
    return f"hll_sketch_agg(xxhash64({column}), {HLL_PRECISION})"


def build_daily_sketches(orders: DataFrame) -> DataFrame:
    """Compute the order count and HLL sketches of customers and products per day, region and category."""
    return aggregate(
        orders,
        ["order_date", "customer_region", "category"],
        orders="count(*)",
        customers=_build_sketch_expr("customer_id"),
        products=_build_sketch_expr("product_id"),
    )


def estimate_view_counts(
    daily_sketches: DataFrame, saved_views: DataFrame
) -> DataFrame:
    """Count orders and estimate distinct customers and products per saved view, using only the daily sketches.

    Equivalent filters are deduplicated first so that they get identical estimates.
    """
    views = normalise_views(saved_views)
    estimates = aggregate(
        ViewMatcher(views.select("view").distinct(), daily_sketches).match(
            daily_sketches
        ),
        ["view"],
        orders="sum(orders)",
        approx_customers="hll_sketch_estimate(hll_union_agg(customers))",
        approx_products="hll_sketch_estimate(hll_union_agg(products))",
    )
    return join_summary(views, estimates, ["view"]).drop("view").fillna(0)


def estimate_active_customers(
    orders: DataFrame, settings: SegmentSettings = SegmentSettings()
) -> DataFrame:
    """Estimate active customers for every calendar day, within each recency window and cumulatively.

    The windows run over one sketch per day, so they scale with the number of days rather than orders.
    """
    daily_sketches = aggregate(
        orders,
        ["order_date"],
        orders="count(*)",
        customers=_build_sketch_expr("customer_id"),
    )
    gap_end_expr = (
        f"coalesce(lead(order_date) {over(order='order_date')} - 1, order_date)"
    )
    date_spine = with_columns(
        with_columns(daily_sketches, until=gap_end_expr),
        gap="explode(sequence(0, datediff(until, order_date)))",
    ).selectExpr(
        "order_date + gap AS snapshot_date",
        "if(gap = 0, orders, 0) AS orders",
        "if(gap = 0, customers, NULL) AS customers",
    )

    def build_active_count_expr(lookback_days: int | str) -> str:
        union_expr = f"hll_union_agg(customers) {over(order='snapshot_date', frame=f'ROWS {lookback_days} PRECEDING')}"
        return f"hll_sketch_estimate({union_expr})"

    recency_thresholds = sorted(
        {settings.champion_recency_days, settings.at_risk_recency_days}
    )
    return date_spine.selectExpr(
        "snapshot_date",
        "orders",
        *(
            f"{build_active_count_expr(days)} AS active_{days}"
            for days in recency_thresholds
        ),
        f"{build_active_count_expr('UNBOUNDED')} AS ever_active",
    )


def estimate_price_medians(
    orders: DataFrame,
    settings: CleaningSettings = CleaningSettings(),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate the median price and count valid prices and prices to impute, company-wide and per category."""
    prices = in_both_scopes(
        orders.selectExpr("category", f"{valid_price(settings)} AS price")
    )
    # Guarantees a company-level row for empty input without affecting the aggregates.
    placeholder = orders.sparkSession.sql(f"SELECT {COMPANY_KEY} AS scope_key")
    medians = aggregate(
        with_columns(prices, unpriced="price IS NULL").unionByName(
            placeholder, allowMissingColumns=True
        ),
        ["scope_key"],
        valid_prices="count(price)",
        prices_to_fill="count_if(unpriced)",
        approx_median=f"percentile_approx(price, 0.5, {math.ceil(1 / rank_error)})",
    )
    return medians.selectExpr(*SCOPE_COLUMNS, "* EXCEPT (scope_key)")


def estimate_most_returned(
    orders: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find products with at least ``min_share`` of all returns, using a frequent-items sketch.

    Counts are off by at most ``max_error`` of all returns, so no product below ``min_share - 2 * max_error``
    is included. The sketch overcounts by at most 3.5 * total returns / number of tracked items.
    """
    threshold = min_share - max_error
    top_k_expr = f"approx_top_k(product_id, {math.ceil(1 / (threshold - max_error))}, {math.ceil(3.5 / max_error)})"
    sketch = aggregate(
        orders.filter("returned"), leaders=top_k_expr, total_returns="count(*)"
    )
    candidates = sketch.selectExpr(
        "inline(leaders) AS (product_id, approx_returns)", "total_returns"
    )
    return candidates.filter(f"approx_returns >= {threshold}D * total_returns")
