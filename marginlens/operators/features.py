"""Compute revenue, cost and profit per order. Returned goods are written off: no revenue, full cost."""

from pyspark.sql import DataFrame

from marginlens.functions.calendar import year_month
from marginlens.functions.money import (
    to_dollars,
    round_to_four_places,
    line_cents,
    to_scaled_bigint,
    to_wide_amount,
    wide_ratio,
    wide_line_cents,
)
from marginlens.functions.sql import ratio
from marginlens.operators.frames import aggregate, with_columns
from marginlens.operators.lookup import lookup
from marginlens.sources.scratch import checkpointed

# Per-unit inputs as fixed-point BIGINTs (millionths or 10^-12 dollars); null if a value exceeds the range or scale.
_NARROW_INPUTS = {
    "_units": "if(abs(quantity) < 900000000, bigint(quantity), NULL)",
    "_price": to_scaled_bigint("unit_price", 6, 10**6),
    "_share": f"1000000 - {to_scaled_bigint('discount_pct', 4, 500)}",
    "_cost": f"{to_scaled_bigint('unit_cost', 6, 10**6)} * 1000000",
}

_NARROW_AMOUNTS = {
    "unit_paid_cents": line_cents("1", "_price * _share"),
    "list_cents": line_cents("_units", "_price * 1000000"),
    "gross_cents": line_cents("_units", "_price * _share"),
    "cogs_cents": line_cents("_units", "_cost"),
    "sale_profit_cents": line_cents("_units", "_price * _share - _cost"),
    "sale_margin": ratio("_price * _share - _cost", "_price * _share"),
}

# DECIMAL fallbacks, evaluated only where the BIGINT expressions above are null.
_UNIT_PAID = f"try_multiply({to_wide_amount('unit_price')}, (100 - try_cast(discount_pct AS DECIMAL(22, 18))) * 0.01)"
_UNIT_PROFIT = f"{_UNIT_PAID} - {to_wide_amount('unit_cost')}"
_WIDE_AMOUNTS = {
    "unit_paid_cents": wide_line_cents("1", _UNIT_PAID),
    "list_cents": wide_line_cents("bigint(quantity)", to_wide_amount("unit_price")),
    "gross_cents": wide_line_cents("bigint(quantity)", _UNIT_PAID),
    "cogs_cents": wide_line_cents("bigint(quantity)", to_wide_amount("unit_cost")),
    "sale_profit_cents": wide_line_cents("bigint(quantity)", _UNIT_PROFIT),
    # The lambda forces Spark codegen to emit one method per column. A single method for all features would be too large
    # for the JVM to JIT-compile and would run seven times slower.
    "sale_margin": f"transform(array({_UNIT_PAID}), paid -> {wide_ratio(_UNIT_PROFIT, 'paid')})[0]",
}

_FEATURE_AMOUNTS = (
    "unit_paid_cents",
    "gross_cents",
    "cogs_cents",
    "sale_profit_cents",
    "sale_margin",
)


def with_amounts(orders: DataFrame, *names: str) -> DataFrame:
    """Add the named amounts for each order, ignoring returns. Each is rounded once, half away from zero.

    Most rows use BIGINT arithmetic. Rows with 900 million or more units, a price or cost of a million or more, or over
    six decimals (four for a discount) fall back to DECIMAL with the same rounding. Cents that overflow BIGINT are null.
    """
    amount_exprs = {
        name: f"coalesce({_NARROW_AMOUNTS[name]}, {_WIDE_AMOUNTS[name]})"
        for name in names
    }
    return with_columns(with_columns(orders, **_NARROW_INPUTS), **amount_exprs).drop(
        *_NARROW_INPUTS
    )


def with_order_features(orders: DataFrame) -> DataFrame:
    """Add the row-level monetary and date columns. ``margin_pct`` is a fraction."""
    return with_columns(
        with_amounts(orders, *_FEATURE_AMOUNTS),
        return_flag="int(returned)",
        discounted_unit_price=to_dollars("unit_paid_cents"),
        gross_revenue=to_dollars("gross_cents"),
        cogs=to_dollars("cogs_cents"),
        net_revenue=to_dollars("if(returned, 0, gross_cents)"),
        revenue_lost_to_returns=to_dollars("if(returned, gross_cents, 0)"),
        net_profit=to_dollars("if(returned, -cogs_cents, sale_profit_cents)"),
        margin_pct=f"if(returned OR quantity = 0, NULL, {round_to_four_places('sale_margin')})",
        order_year_month=year_month("order_date"),
        month="month(order_date)",
    ).drop(*_FEATURE_AMOUNTS)


def product_return_rates(orders: DataFrame, **extra_aggs: str) -> DataFrame:
    """Compute ``sku_return_rate``, the fraction of each product's orders that were returned, to four decimal places."""
    return aggregate(
        orders,
        ["product_id"],
        sku_return_rate=round_to_four_places("count_if(returned) / count(*)"),
        **extra_aggs,
    )


def with_sku_return_rate(orders: DataFrame) -> DataFrame:
    """Join each order to its product's return rate. A window would cause partition skew on best-selling products."""
    return lookup(orders, checkpointed(product_return_rates(orders)), "product_id")
