"""Markdown rendering of the executive memo."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import desc

from marginlens.functions.display import (
    NULL_PLACEHOLDER,
    count_text,
    decimal_text,
    money_text,
    percent_text,
    points_change_text,
)
from marginlens.functions.sql import round_off_float_noise
from marginlens.operators.dashboard import format_kpi_lines
from marginlens.operators.findings import MIN_SHARE_LOSS_PP
from marginlens.plans.layout import OutputLayout
from marginlens.session import run_concurrently
from marginlens.settings import AnalysisSettings
from marginlens.sources import files
from marginlens.sources.fact_table import read_cleaning_report

_WATCHLIST_COLUMNS = {
    "Rank": "driver_rank",
    "Product": "product_id",
    "Name": "product_name",
    "Category": "category",
    "Orders": count_text("orders"),
    "Returned": percent_text("return_rate_pct"),
    "Returns cost": money_text("returns_cost"),
    "Leading reason": "top_return_reason",
}
_REGION_COLUMNS = {
    "Region": "customer_region",
    "Net revenue": money_text("net_revenue"),
    "Share": percent_text("net_revenue_share_pct"),
    "Returned": percent_text("return_rate_pct"),
    "H1 share": percent_text("share_h1_pct"),
    "H2 share": percent_text("share_h2_pct"),
    "Change": points_change_text("share_change_pp"),
}
_SEGMENT_COLUMNS = {
    "Segment": "customer_segment",
    "Customers": count_text("customers"),
    "Orders": count_text("orders"),
    "Net revenue": money_text("net_revenue"),
    "Share": percent_text("net_revenue_share_pct"),
}


def write_memo(
    tables: Mapping[str, DataFrame],
    layout: OutputLayout,
    settings: AnalysisSettings = AnalysisSettings(),
) -> dict[str, str]:
    """Render the memo from the stored analysis tables, overwrite its file and return its sections.

    Row counts from the run's cleaning report are included if the report is readable.
    """
    spark = tables["kpis"].sparkSession
    sections = render_memo_sections(
        tables, settings, read_cleaning_report(spark, layout.cleaning_report)
    )
    body = "".join(f"\n## {heading}\n\n{text}\n" for heading, text in sections.items())
    files.write_text(spark, layout.memo, f"# Sales performance and actions\n{body}")
    return sections


def render_memo_sections(
    tables: Mapping[str, DataFrame],
    settings: AnalysisSettings,
    cleaning_report: Mapping[str, int] | None,
) -> dict[str, str]:
    """Return Markdown sections by heading. Spark formats the rows, one per finding, category, region or segment."""
    warning_expr = (
        f"if(return_rate_pct / 100 >= {settings.high_return_threshold}D, ' ⚠', '')"
    )
    category_columns = {
        "Category": "category",
        "Net revenue": money_text("net_revenue"),
        "Share": percent_text("net_revenue_share_pct"),
        "Margin": percent_text("margin_pct"),
        "Returned": f"{percent_text('return_rate_pct')} || {warning_expr}",
        "Returns cost": money_text("returns_cost"),
        "Leading reason": "top_return_reason",
    }
    insights, kpi_summary, products, categories, regions, region_decline, segments = (
        run_concurrently(
            tables["kpis"].sparkSession,
            lambda: sorted(
                tables["insights"].collect(), key=lambda row: row.insight_rank
            ),
            partial(_render_kpi_summary, tables["kpis"]),
            lambda: sorted(
                tables["return_drivers"]
                .selectExpr(*_WATCHLIST_COLUMNS.values())
                .collect()
            ),
            partial(_render_scorecard, tables["categories"], category_columns),
            partial(_render_scorecard, tables["regions"], _REGION_COLUMNS),
            partial(_render_region_decline, tables["regions"]),
            partial(_render_scorecard, tables["segments"], _SEGMENT_COLUMNS),
        )
    )
    no_findings_text = "No finding reached its threshold in this period."
    return {
        "Priorities": "\n".join(map(_render_priority, insights)) or no_findings_text,
        "At a glance": kpi_summary,
        "Actions, by dollars at risk": "\n\n".join(map(_render_action, insights))
        or no_findings_text,
        "Product watchlist": (
            _render_table(_WATCHLIST_COLUMNS, products)
            if products
            else "No product has a return problem."
        ),
        "Categories": categories,
        "Regions": regions + region_decline,
        "Customer segments": segments,
        "Method": _render_methodology(insights, cleaning_report),
    }


def _escape_inline(value: object) -> str:
    """Format a value on one line, escaping pipes so that it is safe in a Markdown table cell."""
    return (
        NULL_PLACEHOLDER
        if value in (None, "")
        else " ".join(str(value).splitlines()).replace("|", "\\|")
    )


def _render_table(headings: Iterable[str], rows: Iterable[Iterable[object]]) -> str:
    lines = [headings, ["---" for _ in headings], *rows]
    return "\n".join(f"| {' | '.join(map(_escape_inline, line))} |" for line in lines)


def _render_scorecard(scorecard: DataFrame, columns: Mapping[str, str]) -> str:
    ordered = scorecard.orderBy(desc("net_revenue"), scorecard.columns[0])
    return _render_table(columns, ordered.selectExpr(*columns.values()).collect())


def _render_kpi_summary(kpis: DataFrame) -> str:
    start, end = kpis.select("period_start", "period_end").first()
    lines = format_kpi_lines(kpis).select("label", "value_text").collect()
    return f"Orders from {start} to {end}.\n\n" + _render_table(
        ["Figure", "Value"], lines
    )


def _render_region_decline(regions: DataFrame) -> str:
    declining_regions = regions.filter(
        f"{round_off_float_noise('share_change_pp')} <= -{MIN_SHARE_LOSS_PP}"
    )
    largest_decline = declining_regions.orderBy(
        "share_change_pp", "customer_region"
    ).limit(1)
    row = largest_decline.selectExpr(
        "customer_region", decimal_text("-share_change_pp")
    ).first()
    return (
        f"\n\n⚠ **{_escape_inline(row[0])}** lost {row[1]} points of revenue share from H1 to H2."
        if row
        else ""
    )


def _render_priority(insight: Row) -> str:
    title = _escape_inline(insight.title)
    summary = _escape_inline(insight.summary)
    return f"{insight.insight_rank}. **{title}.** {summary} ({insight.impact_text} at risk; {insight.owner})."


def _render_action(insight: Row) -> str:
    evidence = "\n".join(
        f"- {_escape_inline(sentence)}" for sentence in insight.evidence
    )
    return (
        f"### {insight.insight_rank}. {_escape_inline(insight.title)}\n\n"
        f"At risk: **{insight.impact_text}**. Owner: {insight.owner}. When: {insight.horizon}.\n\n"
        f"{evidence}\n\n**Action:** {_escape_inline(insight.action)}"
    )


def _render_methodology(
    insights: list[Row], cleaning_report: Mapping[str, int] | None
) -> str:
    notes = [
        "Returned goods are written off, so a return costs both its refund and its goods.",
        "Dollars at risk are totals of the period, not forecasts, and findings may overlap.",
        *sorted(
            {f"`{insight.kind}`: {insight.impact_definition}." for insight in insights}
        ),
    ]
    if any(insight.promoted for insight in insights):
        notes.append(
            "The last place went to the costliest product, ahead of a larger finding."
        )
    if cleaning_report and {"rows_in", "rows_out"} <= cleaning_report.keys():
        notes.append(
            f"Cleaning kept {cleaning_report['rows_out']:,} of {cleaning_report['rows_in']:,} exported rows."
        )
    return "\n".join(f"- {note}" for note in notes)
