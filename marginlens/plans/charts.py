"""The chart stage: writes one small table for each of the five decision charts."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from marginlens.errors import MarginLensError
from marginlens.operators import dashboard
from marginlens.operators.frames import unpivot_measures, union_by_name
from marginlens.operators.ledger import Ledger
from marginlens.operators.pareto import top_products_by_returns_cost
from marginlens.operators.segments import compute_segment_mix
from marginlens.plans.layout import OutputLayout
from marginlens.session import run_concurrently
from marginlens.settings import Settings
from marginlens.sources.tables import store

log = logging.getLogger(__name__)

PARETO_BARS = 12


class Chart(NamedTuple):
    """A chart definition: its table builder, label column, plotted measures and tooltip columns."""

    table: Callable[[Ledger, Settings], DataFrame]
    label: str
    measures: tuple[str, ...]
    on_hover: tuple[str, ...] = ()


CHARTS = {
    "01_revenue_trend": Chart(
        lambda ledger, settings: dashboard.revenue_by_month(ledger, settings.analysis),
        "order_year_month",
        ("net_revenue", "lost_revenue", "return_rate_pct", "is_drop"),
        ("mom_pct",),
    ),
    "02_category_margin_vs_returns": Chart(
        lambda ledger, settings: dashboard.margin_against_returns(
            ledger, settings.analysis
        ),
        "category",
        ("return_rate_pct", "margin_pct", "net_revenue", "company_margin_pct"),
        ("orders",),
    ),
    "03_return_pareto": Chart(
        lambda ledger, settings: top_products_by_returns_cost(
            ledger, PARETO_BARS, settings.analysis
        ),
        "product_id",
        ("returns_cost", "cumulative_share_pct", "on_watchlist"),
        ("cost_rank", "orders", "share_pct"),
    ),
    "04_regional_share_shift": Chart(
        lambda ledger, _: dashboard.share_shift(ledger),
        "customer_region",
        ("share_h1_pct", "share_h2_pct", "share_change_pp", "alert"),
        ("decline_rank",),
    ),
    "05_customer_segments": Chart(
        lambda ledger, settings: compute_segment_mix(ledger, settings.segmentation),
        "customer_segment",
        ("customers", "net_revenue", "net_revenue_share_pct"),
    ),
}


def write_charts(
    ledger: Ledger,
    layout: OutputLayout,
    settings: Settings = Settings(),
    charts: Mapping[str, Chart] = CHARTS,
) -> dict[str, DataFrame]:
    """Overwrite each chart's table from a summarised ledger and return the ones that succeeded.

    A failed chart's table is overwritten with a single ``error`` row, so that stale data from an earlier
    run is never mixed with this run's output. The stage fails only if every chart fails.
    """
    spark = ledger.entries.sparkSession

    def try_write_chart(name: str) -> DataFrame | None:
        try:
            return store(charts[name].table(ledger, settings), layout.chart_table(name))
        except Exception as error:
            log.exception("Chart %s failed; going on with the others", name)
            store(
                spark.range(1).select(lit(str(error)).alias("error")),
                layout.chart_table(name),
            )
            return None

    tables = run_concurrently(
        spark, *(partial(try_write_chart, name) for name in charts)
    )
    written = {name: table for name, table in zip(charts, tables) if table is not None}
    if not written:
        raise MarginLensError("every chart failed; see the log for the causes")
    return written


def extract_chart_points(
    tables: Mapping[str, DataFrame],
    slice_keys: Sequence[str] = (),
    with_hover: bool = False,
) -> DataFrame:
    """Unpivot the chart tables into ``(chart, label, measure, amount)`` rows per slice."""

    def unpivot_chart(name: str) -> DataFrame:
        chart, table = CHARTS[name], tables[name]
        keys = [*slice_keys, f"'{name}' AS chart", f"{chart.label} AS label"]
        if not (with_hover and chart.on_hover):
            return unpivot_measures(table, keys, chart.measures)
        # The trend chart shows the month-over-month change only for months flagged as drops.
        hover_rows = table.filter("is_drop") if "is_drop" in table.columns else table
        return union_by_name(
            [
                unpivot_measures(table, keys, chart.measures),
                unpivot_measures(hover_rows, keys, chart.on_hover),
            ]
        )

    return union_by_name(map(unpivot_chart, tables))
