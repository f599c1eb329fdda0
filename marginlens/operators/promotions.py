"""Promotion planning: discount cap simulation and win-back budget allocation."""

from pyspark.sql import DataFrame

from marginlens.functions.calendar import is_peak_season
from marginlens.functions.money import to_dollars
from marginlens.operators.features import with_amounts
from marginlens.operators.frames import aggregate, join_summary, with_columns
from marginlens.operators.ledger import Ledger
from marginlens.operators.retention import filter_lapsed_customers
from marginlens.operators.running import with_running_aggregates
from marginlens.settings import SegmentSettings
from marginlens.sources.scratch import checkpointed

DISCOUNT_CAP_PCT = 20
SIGN_OFF_ABOVE_PCT = 25


def cap_holiday_discounts(
    orders: DataFrame,
    cap_pct: float = DISCOUNT_CAP_PCT,
    sign_off_pct: float = SIGN_OFF_ABOVE_PCT,
) -> DataFrame:
    """Compare holiday net revenue with and without a discount cap, per year and category.

    Assumes quantities and returns are unchanged, so the regained revenue is an upper bound.
    """
    holiday_orders = with_amounts(
        orders.filter(f"{is_peak_season('order_date')} AND category IS NOT NULL"),
        "gross_cents",
    )
    net_expr = "if(returned, 0, gross_cents)"
    capped_orders = with_columns(
        holiday_orders,
        net=net_expr,
        granted_pct="discount_pct",
        discount_pct=f"least(discount_pct, {cap_pct})",
    )
    return aggregate(
        with_columns(
            with_amounts(capped_orders, "gross_cents"),
            order_year="year(order_date)",
            capped=net_expr,
        ),
        ["order_year", "category"],
        orders="count(*)",
        capped_orders=f"count_if(granted_pct > {cap_pct})",
        sign_off_orders=f"count_if(granted_pct > {sign_off_pct})",
        net_revenue=to_dollars("sum(net)"),
        capped_net_revenue=to_dollars("sum(capped)"),
        regained_revenue=to_dollars("sum(capped) - sum(net)"),
    )


def allocate_winback_budget(
    orders: DataFrame,
    budget_share: float = 0.10,
    cap_usd: float = 100,
    settings: SegmentSettings = SegmentSettings(),
) -> DataFrame:
    """Allocate the voucher budget to lapsed customers in proportion to lifetime value, up to ``cap_usd`` each.

    Capping all customers above a given value leaves a remaining budget that implies a rate for the
    rest. The correct rate is the largest of these candidates, so one sorted pass finds it.
    """
    customers = filter_lapsed_customers(
        Ledger.of(orders).totals("customer_id"), orders, settings
    )
    customers = checkpointed(
        customers.filter("net_cents > 0").select("customer_id", "net_cents")
    )
    value_histogram = with_columns(
        aggregate(customers, ["net_cents"], n="count(*)"), value="net_cents * n"
    )
    # In ascending order, the running totals at each value cover the customers left uncapped.
    uncapped = with_running_aggregates(
        checkpointed(value_histogram),
        ["net_cents"],
        uncapped_n="n",
        uncapped_value="value",
    )
    uncapped = join_summary(
        uncapped,
        aggregate(
            customers, everyone="count(*)", budget=f"sum(net_cents) * {budget_share}D"
        ),
    )
    rate = aggregate(
        uncapped,
        rate=f"max((budget - {100 * cap_usd}D * (everyone - uncapped_n)) / uncapped_value)",
    )
    return join_summary(customers, rate).selectExpr(
        "customer_id",
        f"{to_dollars('net_cents')} AS lifetime_value",
        f"least({cap_usd}D, {to_dollars('rate * net_cents')}) AS voucher_usd",
    )
