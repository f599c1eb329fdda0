"""Build the tables for the dashboard's KPI cards and charts."""

import math

from pyspark.sql import DataFrame

from marginlens.functions import display
from marginlens.functions.calendar import year_month
from marginlens.functions.money import to_dollars
from marginlens.functions.sql import over, percent, round_off_float_noise
from marginlens.operators.findings import MIN_SHARE_LOSS_PP
from marginlens.operators.frames import join_summary, with_columns
from marginlens.operators.ledger import (
    METRIC_EXPRESSIONS,
    Ledger,
    metric_select_exprs,
    roll_up,
)
from marginlens.operators.metrics import (
    category_scorecard,
    has_sharp_decline,
    has_high_returns,
    month_totals,
    region_totals,
)
from marginlens.operators.running import with_row_number, with_group_totals
from marginlens.settings import AnalysisSettings

# Metric expression and display style for each card.
_CARDS = {
    "net_revenue": (METRIC_EXPRESSIONS["net_revenue"], "usd"),
    "net_profit": (METRIC_EXPRESSIONS["net_profit"], "usd"),
    "margin_pct": (METRIC_EXPRESSIONS["margin_pct"], "pct"),
    "return_rate_pct": (METRIC_EXPRESSIONS["return_rate_pct"], "pct"),
    "refunded_revenue": (METRIC_EXPRESSIONS["refunded"], "usd"),
    "returns_cost": (METRIC_EXPRESSIONS["returns_cost"], "usd"),
    "aov": (METRIC_EXPRESSIONS["aov"], "usd"),
    "orders": ("double(orders)", "count"),
}

# Label and display style for each KPI listed in a report.
_KPI_LINES = {
    "net_revenue": ("Net revenue", "usd"),
    "net_profit": ("Net profit", "usd"),
    "margin_pct": ("Margin", "pct"),
    "return_rate_pct": ("Return rate", "pct"),
    "refunded_revenue": ("Refunds", "usd"),
    "returns_cost": ("Refunds and write-offs", "usd"),
    "aov": ("Net revenue per order", "cents"),
    "avg_discount_pct": ("Mean discount", "pct"),
    "orders": ("Orders", "count"),
    "customers": ("Customers", "count"),
    "products": ("Products sold", "count"),
    "months": ("Months", "count"),
}

_CUBE_DIMENSIONS = {"M": "order_month", "R": "customer_region", "C": "category"}

# Every subset of the dimensions is a prefix of one of these sort orders.
_CUBE_ORDERS = ("MRC", "RC", "CM")

# Scale the number of sort tasks with the order count to keep partition size bounded.
_CUBE_ORDERS_PER_TASK = 250_000


def cards(ledger: Ledger) -> DataFrame:
    """Return the eight KPI cards, each with its change between the last two months and its display text."""
    card_fields = ", ".join(f"{expr} AS {card}" for card, (expr, _) in _CARDS.items())
    latest_first = ledger.across("order_month DESC")
    months = with_columns(
        ledger.totals("order_month"),
        age=f"row_number() {latest_first}",
        cards=f"struct({card_fields})",
    )
    totals = roll_up(
        months,
        *ledger.by,
        latest="max(if(age = 1, cards, NULL))",
        prior="max(if(age = 2, cards, NULL))",
    )
    stack_args = ", ".join(
        f"'{card}', '{style}', {expr}, latest.{card} - prior.{card}"
        for card, (expr, style) in _CARDS.items()
    )
    unpivoted = totals.selectExpr(
        *ledger.by,
        f"stack({len(_CARDS)}, {stack_args}) AS (card, style, amount, delta)",
    )
    # These totals differ by whole cents, so rounding only removes floating-point error from the subtraction.
    delta_expr = """CASE WHEN card IN ('net_revenue', 'net_profit', 'refunded_revenue') THEN round(delta, 2)
        WHEN card != 'returns_cost' THEN delta END"""
    return with_columns(
        with_columns(unpivoted, delta=delta_expr),
        amount_text=display.format_value("amount", "style"),
        delta_text=display.format_change("delta", "style"),
    ).drop("style")


def format_kpi_lines(kpis: DataFrame) -> DataFrame:
    """Unpivot a ``metrics.kpis`` row into report lines: ``(line_no, metric, label, value, value_text)``."""
    stack_args = ", ".join(
        f"{line_no}, '{name}', '{label}', double({name}), '{style}'"
        for line_no, (name, (label, style)) in enumerate(_KPI_LINES.items(), 1)
    )
    lines = kpis.selectExpr(
        f"stack({len(_KPI_LINES)}, {stack_args}) AS (line_no, metric, label, value, style)"
    )
    return with_columns(lines, value_text=display.format_value("value", "style")).drop(
        "style"
    )


def format_product_labels(ledger: Ledger) -> DataFrame:
    """Return each product's revenue and profit, with display text for revenue, profit and margin."""
    select_exprs = metric_select_exprs(
        *ledger.by, "product_id", "net_revenue", "net_profit", "margin_pct"
    )
    products = ledger.totals("product_id").selectExpr(*select_exprs)
    return products.selectExpr(
        "* EXCEPT (margin_pct)",
        f"{display.money_text('net_revenue')} AS net_text",
        f"{display.money_text('net_profit')} AS profit_text",
        f"{display.axis_money_text('net_revenue')} AS axis_text",
        f"{display.percent_text('margin_pct')} AS margin_text",
    )


def revenue_by_month(
    ledger: Ledger, settings: AnalysisSettings = AnalysisSettings()
) -> DataFrame:
    """Return monthly net revenue, revenue lost to returns and return rate, flagging sharp declines."""
    months = with_columns(
        month_totals(ledger), all_gross=f"sum(gross_cents) {ledger.across()}"
    )
    return months.filter("all_gross > 0").selectExpr(
        *metric_select_exprs(*ledger.by, "order_year_month", "net_revenue"),
        f"{to_dollars('greatest(refund_cents, 0)')} AS lost_revenue",
        *metric_select_exprs("return_rate_pct"),
        f"{has_sharp_decline(settings)} AS is_drop",
        "mom_net_pct AS mom_pct",
    )


def margin_against_returns(
    ledger: Ledger, settings: AnalysisSettings = AnalysisSettings()
) -> DataFrame:
    """Assign each category a quadrant based on its return rate and its margin relative to the company margin."""
    company_margin = percent("sum(profit_cents)", "sum(net_cents)")
    categories = with_group_totals(
        ledger.totals("category"), ledger.by, company_margin_pct=company_margin
    ).selectExpr(
        *metric_select_exprs(
            *ledger.by,
            "category",
            "net_revenue",
            "margin_pct",
            "return_rate_pct",
            "company_margin_pct",
        ),
        "orders",
        f"{has_high_returns(settings)} AS over_threshold",
        f"orders < {settings.min_category_volume} AS low_volume",
    )
    quadrant_expr = """CASE
        WHEN over_threshold AND margin_pct < company_margin_pct THEN 'margin_bleed'
        WHEN NOT over_threshold AND margin_pct >= company_margin_pct THEN 'healthy'
        ELSE 'mixed' END"""
    return with_columns(
        categories.filter("category IS NOT NULL"), quadrant=quadrant_expr
    )


def scorecard_with_quadrants(
    ledger: Ledger, settings: AnalysisSettings = AnalysisSettings()
) -> DataFrame:
    """Join the category scorecard with the quadrants from ``margin_against_returns``."""
    join_keys = [*ledger.by, "category"]
    quadrants = margin_against_returns(ledger, settings).select(
        *join_keys, "company_margin_pct", "over_threshold", "quadrant"
    )
    return join_summary(category_scorecard(ledger, settings), quadrants, join_keys)


def share_shift(ledger: Ledger) -> DataFrame:
    """Rank regions by the revenue share lost between the first and second half of the year."""
    regions = with_columns(
        region_totals(ledger), change=round_off_float_noise("share_change_pp")
    ).filter("change IS NOT NULL")
    return with_row_number(
        regions, ["change", "customer_region"], "place", ledger.by
    ).selectExpr(
        *ledger.by,
        "customer_region",
        "int(place) AS decline_rank",
        "share_h1_pct",
        "share_h2_pct",
        "share_change_pp",
        f"change <= -{MIN_SHARE_LOSS_PP} AS alert",
    )


def build_cube(orders: DataFrame) -> DataFrame:
    """Aggregate metrics for every grouping set of month, region and category, with exact distinct customer counts.

    A plain ``CUBE`` with a distinct count expands each customer's rows eight times. Flagging only a customer's first
    row in each group makes the counts additive like the other metrics, so only pre-aggregated totals are expanded.
    """
    dimensions = tuple(_CUBE_DIMENSIONS.values())
    num_tasks = max(
        math.ceil(orders.count() / _CUBE_ORDERS_PER_TASK),
        orders.sparkSession.sparkContext.defaultParallelism,
    )
    cells = (
        Ledger.of(orders)
        .totals("customer_id", *dimensions)
        .repartition(num_tasks, "customer_id")
    )
    count_cols = {}
    for sort_order in _CUBE_ORDERS:
        sort_cols = [_CUBE_DIMENSIONS[key] for key in sort_order]
        first_row_flags = {}
        for prefix_len in range(len(sort_order) + 1):
            grain = "".join(
                key if key in sort_order[:prefix_len] else "-"
                for key in _CUBE_DIMENSIONS
            )
            group = f"struct({', '.join(['customer_id', *sort_cols[:prefix_len]])})"
            count_cols[grain] = f"customers_{grain.replace('-', '')}"
            first_row_flags[count_cols[grain]] = (
                f"NOT ({group} <=> lag({group}) {over(['customer_id'], ', '.join(sort_cols))})"
            )
        cells = with_columns(cells, **first_row_flags)
    totals = roll_up(
        cells,
        *dimensions,
        **{name: f"count_if({name})" for name in count_cols.values()},
    )

    stack_args = ", ".join(f"'{grain}', {name}" for grain, name in count_cols.items())
    dim_exprs = {
        name: f"if(contains(grain, '{key}'), {name}, NULL)"
        for key, name in _CUBE_DIMENSIONS.items()
    }
    expanded = with_columns(
        totals.selectExpr(
            "*", f"stack({len(count_cols)}, {stack_args}) AS (grain, customers)"
        ),
        **dim_exprs,
    )
    cube = roll_up(expanded, "grain", *dimensions, customers="sum(customers)")
    return cube.selectExpr(
        "grain",
        f"{year_month('order_month')} AS order_year_month",
        *metric_select_exprs(
            "customer_region", "category", "orders", "returned_orders", "customers"
        ),
        *metric_select_exprs("net_revenue", "net_profit", "returns_cost"),
    )
