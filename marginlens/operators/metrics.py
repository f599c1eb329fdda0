"""Headline KPIs and scorecards by month, category, region and product."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from marginlens.functions.calendar import is_first_half_year, month_label, year_month
from marginlens.functions.money import to_dollars
from marginlens.functions.sql import percent, ratio
from marginlens.operators.frames import join_summary, with_columns
from marginlens.operators.ledger import (
    METRIC_EXPRESSIONS,
    Ledger,
    metric_select_exprs,
    roll_up,
)
from marginlens.operators.running import top, with_group_totals
from marginlens.settings import AnalysisSettings

# A renamed or recategorised product is listed once for each name and category.
LISTING_KEYS = ("product_id", "product_name", "category")
LISTING_COST_ORDER = ("-(refund_cents + writeoff_cents)", *LISTING_KEYS)


def has_high_returns(settings: AnalysisSettings) -> str:
    """Return a SQL predicate matching totals whose return rate reaches the threshold."""
    return f"{ratio('returned_orders', 'orders')} >= {settings.high_return_threshold}D"


def has_sharp_decline(settings: AnalysisSettings) -> str:
    """Return a SQL predicate matching ``month_totals`` rows whose revenue decline reaches the threshold."""
    mom_change = ratio("net_cents - prev_net_cents", "prev_net_cents")
    return f"coalesce({mom_change} <= {settings.mom_decline_threshold}D, false)"


def kpis(ledger: Ledger) -> DataFrame:
    """Compute the 21 headline KPIs.

    Customers and products are counted separately, because Spark duplicates every input row for each
    distinct count in an aggregation.
    """
    totals = roll_up(
        ledger.totals("order_month", "category"),
        *ledger.by,
        months="count(DISTINCT order_month)",
        categories="count(DISTINCT category)",
    )
    totals = join_summary(
        totals, ledger.distinct("customer_id", "customers"), ledger.by
    )
    totals = join_summary(totals, ledger.distinct("product_id", "products"), ledger.by)
    return totals.selectExpr(
        *ledger.by,
        "first_order AS period_start",
        "last_order AS period_end",
        *metric_select_exprs(
            "months",
            "orders",
            "customers",
            "products",
            "categories",
            "units AS units_sold",
        ),
        *metric_select_exprs(
            "gross_revenue", "net_revenue", "cogs", "net_profit", "margin_pct", "aov"
        ),
        *metric_select_exprs("returned_orders", "return_rate_pct"),
        f"{METRIC_EXPRESSIONS['refunded']} AS refunded_revenue",
        f"{METRIC_EXPRESSIONS['writeoff']} AS writeoff_cogs",
        *metric_select_exprs("returns_cost"),
        f"{percent('refund_cents + writeoff_cents', 'net_cents')} AS returns_cost_pct_of_net",
        *metric_select_exprs("avg_discount_pct"),
    )


def month_totals(ledger: Ledger) -> DataFrame:
    """Return monthly totals alongside those of the previous month with orders. Missing months are not filled."""
    window = ledger.across("order_month")
    return with_columns(
        ledger.totals("order_month"),
        order_year_month=year_month("order_month"),
        month_label=month_label("order_month"),
        prev_net_cents=f"lag(net_cents) {window}",
        prev_orders=f"lag(orders) {window}",
    ).selectExpr(
        "*",
        f"{to_dollars('prev_net_cents')} AS prev_net_revenue",
        f"{percent('net_cents - prev_net_cents', 'prev_net_cents')} AS mom_net_pct",
    )


def monthly_scorecard(ledger: Ledger) -> DataFrame:
    """Return orders, revenue, profit and returns per month, with the month-over-month change."""
    months = month_totals(ledger).selectExpr(
        *metric_select_exprs(
            *ledger.by,
            "order_year_month",
            "month_label",
            "orders",
            "gross_revenue",
            "net_revenue",
        ),
        *metric_select_exprs(
            "net_profit", "returned_orders", "avg_discount_pct", "return_rate_pct"
        ),
        *metric_select_exprs("prev_net_revenue", "prev_orders", "mom_net_pct"),
    )
    return months.orderBy(*ledger.by, "order_year_month")


def category_scorecard(
    ledger: Ledger, settings: AnalysisSettings = AnalysisSettings()
) -> DataFrame:
    """Return revenue, margin and returns per category, highest net revenue first. Null categories are excluded."""
    categories = ledger.totals_with_top_reason("category").filter(
        "category IS NOT NULL"
    )
    return (
        with_group_totals(categories, ledger.by, all_cents="sum(net_cents)")
        .selectExpr(
            *metric_select_exprs(
                *ledger.by,
                "category",
                "orders",
                "net_revenue",
                "net_profit",
                "refunded",
                "writeoff",
            ),
            *metric_select_exprs(
                "returned_orders",
                "avg_discount_pct",
                "top_return_reason",
                "returns_cost",
            ),
            f"{percent('net_cents', 'all_cents')} AS net_revenue_share_pct",
            *metric_select_exprs("margin_pct", "return_rate_pct"),
            f"orders < {settings.min_category_volume} AS low_volume",
        )
        .orderBy(*ledger.by, desc("net_revenue"), "category")
    )


def region_totals(ledger: Ledger) -> DataFrame:
    """Return totals per region, with regional and company-wide measures for each half of the year.

    Years are pooled. A region's share for a half is null unless the region has orders in that half
    and the company has orders in both.
    """
    halves = {
        "h1": is_first_half_year("order_month"),
        "h2": f"NOT {is_first_half_year('order_month')}",
    }
    region_aggs = {
        f"{measure}_{half}": f"sum(if({condition}, {measure}, NULL))"
        for half, condition in halves.items()
        for measure in ("net_cents", "orders", "returned_orders")
    }
    regions = roll_up(
        ledger.having("customer_region", "order_month"),
        *ledger.by,
        "customer_region",
        **region_aggs,
    )
    company_aggs = {
        f"company_{name}": f"sum({name})" for name in ("net_cents", *region_aggs)
    }
    has_both_halves = "company_orders_h1 > 0 AND company_orders_h2 > 0"
    share_exprs = {
        f"share_{half}_pct": f"if({has_both_halves}, {percent(f'net_cents_{half}', f'company_net_cents_{half}')}, NULL)"
        for half in halves
    }
    regions = with_group_totals(regions, ledger.by, **company_aggs)
    return with_columns(
        with_columns(regions, **share_exprs),
        share_change_pp="share_h2_pct - share_h1_pct",
    )


def region_scorecard(ledger: Ledger) -> DataFrame:
    """Return orders, customers, revenue, returns and half-year shares per region, highest net revenue first."""
    customer_counts = ledger.distinct("customer_id", "customers", "customer_region")
    regions = join_summary(
        region_totals(ledger), customer_counts, [*ledger.by, "customer_region"]
    )
    return regions.selectExpr(
        *metric_select_exprs(
            *ledger.by,
            "customer_region",
            "orders",
            "customers",
            "net_revenue",
            "returned_orders",
        ),
        f"{percent('net_cents', 'company_net_cents')} AS net_revenue_share_pct",
        *metric_select_exprs(
            "return_rate_pct", "share_h1_pct", "share_h2_pct", "share_change_pp"
        ),
    ).orderBy(*ledger.by, desc("net_revenue"), "customer_region")


def filter_high_return_listings(
    listings: DataFrame, settings: AnalysisSettings
) -> DataFrame:
    """Filter listing totals to those with a name, a category, the minimum order volume and a high return rate."""
    valid_listings = listings.filter(
        "product_name IS NOT NULL AND category IS NOT NULL"
    )
    return valid_listings.filter(
        f"orders >= {settings.min_sku_volume} AND {has_high_returns(settings)}"
    )


def watchlist(
    ledger: Ledger, settings: AnalysisSettings = AnalysisSettings()
) -> DataFrame:
    """Return the top N high-return products, ranked by the cost of their returns."""
    listings = filter_high_return_listings(
        ledger.totals_with_top_reason(*LISTING_KEYS), settings
    )
    top_listings = top(
        listings,
        LISTING_COST_ORDER,
        settings.top_n_return_drivers,
        "driver_rank",
        ledger.by,
    )
    return top_listings.selectExpr(
        *metric_select_exprs(
            *ledger.by,
            "driver_rank",
            *LISTING_KEYS,
            "orders",
            "units",
            "net_revenue",
            "refunded",
            "writeoff",
        ),
        *metric_select_exprs(
            "returned_orders", "top_return_reason", "returns_cost", "return_rate_pct"
        ),
    )
