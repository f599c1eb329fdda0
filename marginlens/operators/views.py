"""Dashboard views: filter orders by date range, regions and categories.

Reversed dates are swapped, a single date selects that day, and an empty list applies no filter.
Customer segments are always computed over the full period.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_format, lit

from marginlens.functions.calendar import month_start, count_months_inclusive
from marginlens.operators.frames import aggregate, join_summary, with_columns
from marginlens.operators.ledger import CELL_KEYS, Ledger
from marginlens.operators.lookup import Lookup
from marginlens.operators.metrics import kpis
from marginlens.operators.running import with_row_number
from marginlens.sources.scratch import checkpointed

_VIEW_MATCH_CONDITION = """
    (view.first_date IS NULL OR order_date BETWEEN view.first_date AND view.last_date)
    AND (view.regions IS NULL OR array_contains(view.regions, customer_region))
    AND (view.categories IS NULL OR array_contains(view.categories, category))"""


@dataclass(frozen=True)
class View:
    """An ad hoc filter on date range, regions and categories."""

    start: date | None = None
    end: date | None = None
    regions: Sequence[str] = ()
    categories: Sequence[str] = ()

    def select(self, orders: DataFrame) -> DataFrame:
        """Filter orders to this view. The filters allow predicate pushdown and partition pruning by month."""
        dates = [day for day in (self.start, self.end) if day]
        if dates:
            start_date, end_date = (
                lit(day).cast("date") for day in (min(dates), max(dates))
            )
            orders = orders.filter(
                col("order_date").cast("date").between(start_date, end_date)
            )
            if "order_year_month" in orders.columns:
                month_bounds = (
                    date_format(day, "yyyy-MM") for day in (start_date, end_date)
                )
                orders = orders.filter(col("order_year_month").between(*month_bounds))
        if self.regions:
            orders = orders.filter(col("customer_region").isin(list(self.regions)))
        if self.categories:
            orders = orders.filter(col("category").isin(list(self.categories)))
        return orders

    def cut(self, ledger: Ledger) -> Ledger:
        """Return the ledger filtered to this view."""
        return Ledger(self.select(ledger.entries), ledger.by, ledger.whole or ledger)


def normalise_views(saved_views: DataFrame) -> DataFrame:
    """Return ``(filter_id, view)`` rows in which equivalent filters have equal ``view`` structs."""
    regions, categories = (
        f"if(size({name}) > 0, sort_array(array_distinct(array_compact({name}))), NULL) AS {name}"
        for name in ("regions", "categories")
    )
    dates = "least(start_date, end_date) AS first_date, greatest(start_date, end_date) AS last_date"
    return saved_views.selectExpr(
        "filter_id", f"struct({dates}, {regions}, {categories}) AS view"
    )


class ViewMatcher:
    """Joins rows to the normalised views whose filters they match.

    Each view is exploded into one row per month of ``orders`` that it covers. This turns the range join
    into an equi-join on month, leaving only the residual filters to be evaluated per row.
    """

    def __init__(self, views: DataFrame, orders: DataFrame) -> None:
        date_range = aggregate(
            orders, data_start="min(order_date)", data_end="max(order_date)"
        )
        months_expr = count_months_inclusive(
            "greatest(view.first_date, data_start)", "least(view.last_date, data_end)"
        )
        self._monthly = checkpointed(
            join_summary(views, date_range).selectExpr(
                *views.columns, f"explode({months_expr}) AS _month"
            )
        )
        self._lookup = Lookup.measure(
            self._keyed(orders), self._monthly, "_month", "_row"
        )

    def match(self, df: DataFrame) -> DataFrame:
        """Return each order or daily total once per matching ``view``, with the columns of both sides."""
        matched = self._lookup.join(self._keyed(df), self._monthly, "inner")
        return matched.filter(_VIEW_MATCH_CONDITION).drop("_month", "_row")

    @staticmethod
    def _keyed(df: DataFrame) -> DataFrame:
        row_key = (
            "order_id"
            if "order_id" in df.columns
            else "struct(order_date, customer_region, category)"
        )
        return with_columns(df, _month=month_start("order_date"), _row=row_key)


def slice_by_saved_views(ledger: Ledger, saved_views: DataFrame) -> Ledger:
    """Return a ledger with one slice per saved view, keyed by ``filter_id``.

    Metrics that need no product or customer detail are pre-aggregated by day, before the join fans out the rows.
    """
    matcher = ViewMatcher(normalise_views(saved_views), ledger.entries)
    daily_totals = ledger.totals("order_date", *ledger.known(CELL_KEYS))
    entries, daily_totals = (
        matcher.match(df).drop("view") for df in (ledger.entries, daily_totals)
    )
    return Ledger(
        entries, (*ledger.by, "filter_id"), ledger.whole or ledger, (daily_totals,)
    )


def compute_saved_view_kpis(orders: DataFrame, saved_views: DataFrame) -> DataFrame:
    """Compute the KPIs of every saved view. An empty view has zero counts and null ratios."""
    view_kpis = kpis(slice_by_saved_views(Ledger.of(orders), saved_views))
    zero_fill_columns = (
        "orders",
        "customers",
        "products",
        "net_revenue",
        "net_profit",
        "returns_cost",
    )
    return join_summary(
        saved_views.select("filter_id"), view_kpis, ["filter_id"]
    ).selectExpr(
        "filter_id",
        "period_start",
        "period_end",
        *(f"coalesce({name}, 0) AS {name}" for name in zero_fill_columns),
        "margin_pct",
        "aov",
        "return_rate_pct",
    )


def get_view_options(orders: DataFrame) -> DataFrame:
    """Return the available filter values: the first and last date, and the sorted regions and categories."""
    date_ranges = aggregate(
        orders,
        ["customer_region", "category"],
        first="min(order_date)",
        last="max(order_date)",
    )
    unpivoted = date_ranges.selectExpr("""stack(4,
            'region', customer_region, date(NULL),
            'category', category, date(NULL),
            'first_date', '', first,
            'last_date', '', last) AS (option_kind, name, day)""")
    options = aggregate(
        unpivoted.filter("name IS NOT NULL"),
        ["option_kind", "name"],
        first="min(day)",
        last="max(day)",
    )
    ranked = with_row_number(checkpointed(options), ["name"], "place", ["option_kind"])
    return ranked.selectExpr(
        "option_kind",
        "int(place) AS option_rank",
        "coalesce(string(if(option_kind = 'first_date', first, last)), name) AS option_value",
    )
