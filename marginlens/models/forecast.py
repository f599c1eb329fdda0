"""A seasonal forecast of each category's monthly net revenue."""

from pyspark.sql import DataFrame

from marginlens.errors import SettingsError
from marginlens.functions.calendar import year_month
from marginlens.functions.money import to_dollars
from marginlens.functions.sql import ratio
from marginlens.operators.frames import aggregate, join_summary, with_columns
from marginlens.operators.ledger import Ledger
from marginlens.sources.scratch import checkpointed


def forecast_categories(
    orders: DataFrame, months: int = 3, held_out_months: int = 0
) -> DataFrame:
    """Forecast net revenue per category ``months`` ahead, excluding the last ``held_out_months`` from the history.

    The company-wide forecast is the same month of the prior year times year-on-year growth. It is allocated to
    categories by their share of the trailing twelve months, because monthly category revenue is too noisy to
    estimate seasonality. With under a year of history, the forecast falls back to the baseline, the monthly mean.
    """
    if not 1 <= months <= 12:
        raise SettingsError(f"months must lie between 1 and 12, not {months!r}")
    keys = ("category", "order_month")
    monthly = checkpointed(Ledger.of(orders).totals(*keys).select(*keys, "net_cents"))
    last_month = f"add_months(max(order_month), -{held_out_months})"
    history_span = aggregate(
        monthly,
        last_month=last_month,
        history=f"int(months_between({last_month}, min(order_month))) + 1",
    )
    # Step 0 is the last month of the history; the forecast starts at step 1.
    monthly = with_columns(
        join_summary(monthly, history_span),
        step="int(months_between(order_month, last_month))",
    )
    trailing_year_expr = "sum(if(step BETWEEN -11 AND 0, net_cents, 0))"
    company_totals = aggregate(
        monthly,
        company_last_year=trailing_year_expr,
        growth=ratio(
            "sum(if(step BETWEEN greatest(-11, 13 - history) AND 0, net_cents, 0))",
            "sum(if(step BETWEEN -23 AND -12, net_cents, 0))",
        ),
        year_before=_net_cents_by_step(range(-11, months - 11)),
    )
    category_totals = aggregate(
        monthly.filter("category IS NOT NULL"),
        ["category", "last_month", "history"],
        history_cents="sum(net_cents) FILTER (WHERE step <= 0)",
        last_year=trailing_year_expr,
        actual=_net_cents_by_step(range(1, months + 1)),
    ).filter("history_cents IS NOT NULL")
    steps = join_summary(category_totals, company_totals).selectExpr(
        "*", "posexplode(actual) AS (ahead, actual_cents)"
    )
    seasonal_expr = f"year_before[ahead] * coalesce(growth, 1) * {ratio('last_year', 'company_last_year')}"
    forecast_expr = f"greatest(coalesce(if(history >= 12, {seasonal_expr}, NULL), history_cents / history), 0)"
    return steps.selectExpr(
        "category",
        f"{year_month('add_months(last_month, ahead + 1)')} AS order_year_month",
        f"if(ahead < {held_out_months}, {to_dollars('actual_cents')}, NULL) AS actual_net_revenue",
        f"{to_dollars('history_cents / history')} AS baseline_net_revenue",
        f"{to_dollars(forecast_expr)} AS forecast_net_revenue",
    )


def _net_cents_by_step(steps: range) -> str:
    return (
        f"array({', '.join(f'sum(if(step = {step}, net_cents, 0))' for step in steps)})"
    )
