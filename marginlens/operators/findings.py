"""The six rules that derive findings from ledger metrics.

Each rule returns the rows it evaluated, with the dollars at risk in ``impact_usd`` and whether the
rule triggered in ``fires``, so that near misses can also be inspected.
"""

from pyspark.sql import DataFrame

from marginlens.functions.calendar import is_peak_season
from marginlens.functions.money import to_dollars
from marginlens.functions.sql import (
    max_by_weight,
    percent,
    ratio,
    round_off_float_noise,
)
from marginlens.operators.frames import aggregate, join_summary, with_columns
from marginlens.operators.ledger import METRIC_EXPRESSIONS, Ledger, metric_select_exprs
from marginlens.operators.metrics import (
    LISTING_COST_ORDER,
    LISTING_KEYS,
    has_sharp_decline,
    has_high_returns,
    month_totals,
    filter_high_return_listings,
    region_totals,
    watchlist,
)
from marginlens.operators.running import top, with_group_totals
from marginlens.operators.segments import AT_RISK, aggregate_segmented_customers
from marginlens.settings import AnalysisSettings, SegmentSettings
from marginlens.sources.scratch import checkpointed

# Changes below these thresholds are treated as noise.
MIN_SHARE_LOSS_PP = 2.0
MIN_MARGIN_GAP_PP = 1.5
MIN_LAPSED_CUSTOMERS = 10
MIN_LAPSED_REVENUE_PCT = 0.5

# Maximum number of monthly declines reported as findings.
MAX_REPORTED_DROPS = 2

# Fallback used when the return reason is missing or has no recommended action.
DEFAULT_REASON = "Changed mind"


def category_returns(
    ledger: Ledger, settings: AnalysisSettings = AnalysisSettings()
) -> DataFrame:
    """Compare each category's return rate with the company's. Impact is refunds plus write-offs."""
    categories = with_group_totals(
        ledger.totals_with_top_reason("category"),
        ledger.by,
        company_orders="sum(orders)",
        company_returns="sum(returned_orders)",
    )
    return categories.filter("category IS NOT NULL").selectExpr(
        *ledger.by,
        "'returns_category::' || category AS insight_key",
        "category",
        f"orders >= {settings.min_category_volume} AND {has_high_returns(settings)} AS fires",
        f"{METRIC_EXPRESSIONS['returns_cost']} AS impact_usd",
        *metric_select_exprs("return_rate_pct"),
        f"{ratio('double(returned_orders) * company_orders', 'double(orders) * company_returns')} AS rate_multiple",
        f"{percent('returned_orders', 'company_returns')} AS share_of_returns_pct",
        f"coalesce(nullif(top_return_reason, ''), '{DEFAULT_REASON}') AS top_reason",
        f"{percent('company_returns', 'company_orders')} AS company_return_rate_pct",
        *metric_select_exprs("refunded", "writeoff"),
    )


def with_recommended_action(categories: DataFrame, actions: DataFrame) -> DataFrame:
    """Add the ``action_text`` for each ``top_reason``, falling back to the default reason's action."""
    reason_actions = actions.selectExpr(
        "return_reason AS top_reason", "action_text AS own_remedy"
    )
    fallback = actions.filter(f"return_reason = '{DEFAULT_REASON}'").selectExpr(
        "min(action_text) AS fallback"
    )
    joined = join_summary(
        join_summary(categories, reason_actions, ["top_reason"]), fallback
    )
    return joined.selectExpr(
        *categories.columns, "coalesce(own_remedy, fallback) AS action_text"
    )


def product_returns(
    ledger: Ledger, settings: AnalysisSettings = AnalysisSettings()
) -> DataFrame:
    """Return a triggered finding for each watchlist product. Impact is refunds plus write-offs."""
    products = with_columns(
        watchlist(ledger, settings),
        fires="true",
        impact_usd="returns_cost",
        top_reason="nullif(top_return_reason, '')",
    )
    return _as_product_findings(products, ledger)


def all_product_returns(
    ledger: Ledger, settings: AnalysisSettings = AnalysisSettings()
) -> DataFrame:
    """Return all high-return products; only those on the watchlist trigger the rule."""
    listings = filter_high_return_listings(ledger.totals(*LISTING_KEYS), settings)
    listings = checkpointed(
        listings.selectExpr(
            *ledger.by,
            *LISTING_KEYS,
            "orders",
            "returned_orders",
            "refund_cents",
            "writeoff_cents",
        )
    )
    key_expr = f"struct({', '.join(LISTING_KEYS)})"
    top_listings = top(
        listings, LISTING_COST_ORDER, settings.top_n_return_drivers, "place", ledger.by
    )
    joined = join_summary(
        listings,
        aggregate(top_listings, ledger.by, leaders=f"collect_list({key_expr})"),
        ledger.by,
    )
    return _as_product_findings(joined, ledger).selectExpr(
        *ledger.by,
        *LISTING_KEYS,
        "insight_key",
        f"array_contains(leaders, {key_expr}) AS fires",
        f"{METRIC_EXPRESSIONS['returns_cost']} AS impact_usd",
        *metric_select_exprs(
            "orders", "returned_orders", "return_rate_pct", "company_return_rate_pct"
        ),
    )


def monthly_drops(
    ledger: Ledger, settings: AnalysisSettings = AnalysisSettings()
) -> DataFrame:
    """Rank months with a sharp decline, largest first. Impact is the month-over-month drop in net revenue."""
    rank_window = ledger.across("prev_net_cents - net_cents DESC, order_month")
    drops = with_columns(
        month_totals(ledger).filter(has_sharp_decline(settings)),
        drop_rank=f"row_number() {rank_window}",
    )
    return drops.selectExpr(
        *ledger.by,
        "order_year_month",
        "month_label",
        "'seasonal_drop::' || order_year_month AS insight_key",
        "drop_rank",
        f"drop_rank <= {MAX_REPORTED_DROPS} AS fires",
        f"{to_dollars('prev_net_cents - net_cents')} AS impact_usd",
        "mom_net_pct AS mom_pct",
        *metric_select_exprs(
            "prev_net_revenue", "net_revenue", "prev_orders", "orders"
        ),
    )


def region_decline(ledger: Ledger) -> DataFrame:
    """Find the region with the costliest share loss. Impact is its H2 revenue shortfall against its H1 share."""
    regions = with_columns(
        region_totals(ledger), drop_pp="share_h1_pct - share_h2_pct"
    ).filter("drop_pp IS NOT NULL")
    impact_order = (
        f"-{round_off_float_noise('drop_pp')} * signum(company_net_cents_h2)",
        "customer_region",
    )
    worst_region = top(regions, impact_order, 1, "place", ledger.by)
    rest_return_rate = percent(
        "company_returned_orders_h2 - returned_orders_h2",
        "company_orders_h2 - orders_h2",
    )
    return with_columns(
        worst_region, impact_usd=to_dollars("drop_pp / 100 * company_net_cents_h2")
    ).selectExpr(
        *ledger.by,
        "'region_decline::' || customer_region AS insight_key",
        "customer_region",
        f"{round_off_float_noise('drop_pp')} >= {MIN_SHARE_LOSS_PP} AND impact_usd > 0 AS fires",
        "impact_usd",
        "share_h1_pct",
        "share_h2_pct",
        "drop_pp",
        "orders_h1",
        "orders_h2",
        "company_orders_h1",
        "company_orders_h2",
        f"{percent('returned_orders_h2', 'orders_h2')} AS region_return_rate_pct",
        f"{rest_return_rate} AS rest_return_rate_pct",
    )


def discount_compression(ledger: Ledger) -> DataFrame:
    """Compare peak-season margin with the rest of the year. Impact is the margin gap times peak net revenue."""
    seasons = {
        "peak": is_peak_season("order_month"),
        "rest": f"NOT {is_peak_season('order_month')}",
    }
    aggs = {
        f"{season}_{measure}": f"sum(if({condition}, {measure}, 0))"
        for season, condition in seasons.items()
        for measure in ("orders", "net_cents", "profit_cents", "discount_sum")
    }
    totals = aggregate(ledger.having("order_month"), ledger.by, **aggs).filter(
        "peak_orders > 0 AND rest_orders > 0"
    )
    margins = {
        f"{name}_margin_pct": percent(f"{name}_profit_cents", f"{name}_net_cents")
        for name in seasons
    }
    return with_columns(
        with_columns(totals, **margins),
        compression_pp="rest_margin_pct - peak_margin_pct",
    ).selectExpr(
        *ledger.by,
        "'discount_compression' AS insight_key",
        f"({round_off_float_noise('compression_pp')} >= {MIN_MARGIN_GAP_PP}) IS TRUE AS fires",
        f"{to_dollars('compression_pp / 100 * peak_net_cents')} AS impact_usd",
        "compression_pp",
        *margins,
        f"{to_dollars('peak_net_cents')} AS peak_net_revenue",
        *(
            f"{ratio(f'{name}_discount_sum', f'{name}_orders')} AS {name}_avg_discount_pct"
            for name in seasons
        ),
    )


def churn(ledger: Ledger, settings: SegmentSettings = SegmentSettings()) -> DataFrame:
    """Summarise the customers at risk of churn. Impact is their total net revenue."""
    is_at_risk = f"customer_segment = '{AT_RISK}'"
    totals = aggregate(
        aggregate_segmented_customers(ledger, settings),
        ledger.by,
        everyone="count(*)",
        all_cents="sum(net_cents)",
        last_day="max(unix_date(last_order))",
        customers=f"count_if({is_at_risk})",
        lapsed_cents=f"coalesce(sum(net_cents) FILTER (WHERE {is_at_risk}), 0)",
        lapsed_days=f"sum(unix_date(last_order)) FILTER (WHERE {is_at_risk})",
    )
    revenue_share = percent("lapsed_cents", "all_cents")
    return totals.selectExpr(
        *ledger.by,
        "'churn_at_risk' AS insight_key",
        f"(customers >= {MIN_LAPSED_CUSTOMERS} AND {revenue_share} >= {MIN_LAPSED_REVENUE_PCT}) IS TRUE AS fires",
        f"{to_dollars('lapsed_cents')} AS impact_usd",
        "customers",
        f"{percent('customers', 'everyone')} AS customer_share_pct",
        f"{revenue_share} AS revenue_share_pct",
        f"{ratio('last_day * customers - lapsed_days', 'customers')} AS avg_silence_days",
    )


def with_favourite_category(
    finding: DataFrame, ledger: Ledger, settings: SegmentSettings = SegmentSettings()
) -> DataFrame:
    """Enrich the ``churn`` finding with the at-risk customers' top category by net revenue."""
    is_at_risk = f"customer_segment = '{AT_RISK}'"
    if "customer_segment" in ledger.entries.columns:
        at_risk_entries = ledger.having("customer_segment", "category").filter(
            is_at_risk
        )
    else:
        join_keys = [*ledger.by, "customer_id"]
        at_risk_customers = (
            aggregate_segmented_customers(ledger, settings)
            .filter(is_at_risk)
            .select(*join_keys)
        )
        at_risk_entries = ledger.totals("customer_id", "category").join(
            at_risk_customers, join_keys
        )
    categories = aggregate(
        at_risk_entries, [*ledger.by, "category"], net_cents="sum(net_cents)"
    )
    top_category = aggregate(
        categories, ledger.by, favourite_category=max_by_weight("category", "net_cents")
    )
    return join_summary(finding, top_category, ledger.by)


def _as_product_findings(products: DataFrame, ledger: Ledger) -> DataFrame:
    company = ledger.totals().selectExpr(
        *ledger.by,
        f"{METRIC_EXPRESSIONS['return_rate_pct']} AS company_return_rate_pct",
    )
    return with_columns(
        join_summary(products, company, ledger.by),
        insight_key="'returns_sku::' || product_id",
    )
