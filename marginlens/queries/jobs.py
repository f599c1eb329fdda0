"""Batch jobs over the shop's tables. Each job writes its output and returns the results."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import BooleanType, NumericType

from marginlens.operators.cleaning import Cleaning, select_rule_columns
from marginlens.operators.facts import build_facts
from marginlens.operators.features import with_order_features
from marginlens.operators.frames import unpivot_measures, union_by_name
from marginlens.operators.ledger import CELL_KEYS, Ledger
from marginlens.operators.lookup import lookup, sparse_lookup
from marginlens.operators.metrics import LISTING_KEYS
from marginlens.operators.views import View
from marginlens.plans import updates
from marginlens.plans.analyze import (
    Analysis,
    analyze,
    build_validated_ledger,
    build_saved_view_ledger,
)
from marginlens.plans.charts import extract_chart_points, write_charts
from marginlens.plans.deliveries import process_deliveries
from marginlens.plans.layout import OutputLayout
from marginlens.plans.memo import write_memo
from marginlens.plans.stages import Run, run_stages
from marginlens.queries.cleaning import typed_orders
from marginlens.queries.inputs import (
    booked_orders,
    resolve_output_folder,
    remedies,
    find_remedies_path,
)
from marginlens.schema import ANALYSIS_COLUMNS, ORDER_COLUMNS
from marginlens.session import run_concurrently
from marginlens.settings import Settings
from marginlens.sources.fact_table import (
    get_order_table,
    read_cleaning_report,
    read_facts,
    write_facts,
)
from marginlens.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

_RANKING_COLUMNS = ("insight_rank", "insight_key", "kind", "impact_usd", "promoted")

# Maps each analysis table to (name of the equivalent query over all orders, SQL expression for the row label).
_SECTIONS = {
    "kpis": ("company_kpis", "'all'"),
    "monthly": ("monthly_trend", "order_year_month"),
    "drops": ("seasonal_drops", "order_year_month"),
    "categories": ("category_performance", "category"),
    "regions": ("regional_performance", "customer_region"),
    "return_drivers": ("top_return_drivers", "driver_rank || ':' || product_id"),
    "segments": ("segment_summary", "customer_segment"),
    "insights": ("analyze_orders", "insight_key"),
}


def _resolve_layout(spark: SparkSession, out_dir: str | None) -> OutputLayout:
    return OutputLayout(resolve_output_folder(spark, out_dir))


def _store_facts_if_absent(spark: SparkSession, data_dir: str, path: str) -> None:
    if not get_order_table(spark, path).exists():
        write_facts(build_facts(booked_orders(spark, data_dir)), path)


def analyze_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write KPIs, scorecards and findings for the booked orders, and return the top five findings by impact."""
    tables = analyze(
        booked_orders(spark, data_dir), settings, remedies(spark, data_dir)
    ).write(_resolve_layout(spark, out_dir))
    return tables["insights"].selectExpr(
        *_RANKING_COLUMNS, "owner", "horizon", "impact_definition"
    )


def analyze_adhoc_view(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date | None = date(2024, 10, 15),
    end: date | None = date(2025, 9, 14),
    regions: Sequence[str] = ("Highmoor", "Saltcoast", "Midvale"),
    categories: Sequence[str] = ("Footwear", "Knitwear", "Cookware", "Audio & Video"),
) -> DataFrame:
    """Write the full analysis for a filtered view of the fact table and return all its metrics in long format."""
    layout = _resolve_layout(spark, out_dir)
    view = View(start, end, regions, categories)
    _store_facts_if_absent(spark, data_dir, layout.fact_table)
    ledger = view.cut(Ledger.of(read_facts(spark, layout.fact_table))).summarised()
    if ledger.having().isEmpty():
        log.warning("%s has no orders", view)
    tables = Analysis(ledger, remedies=remedies(spark, data_dir)).write(layout)

    def unpivot_table(name: str) -> DataFrame:
        section, label_expr = _SECTIONS[name]
        measures = [
            field.name
            for field in tables[name].schema
            if isinstance(field.dataType, NumericType | BooleanType)
        ]
        return unpivot_measures(
            tables[name],
            [f"'{section}' AS section", f"{label_expr} AS label"],
            measures,
        )

    return union_by_name(map(unpivot_table, _SECTIONS))


def executive_memo(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the executive memo and return its sections as Markdown."""
    layout = _resolve_layout(spark, out_dir)
    analysis = analyze(
        booked_orders(spark, data_dir), remedies=remedies(spark, data_dir)
    )
    sections = write_memo(analysis.write(layout), layout)
    rows = [
        (section_no, *section) for section_no, section in enumerate(sections.items(), 1)
    ]
    return spark.createDataFrame(
        rows, "section_no int, heading string, markdown string"
    )


def export_chart_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the tables for the five decision charts and return all their data points."""
    ledger = build_validated_ledger(booked_orders(spark, data_dir)).summarised(
        [CELL_KEYS, LISTING_KEYS]
    )
    return extract_chart_points(write_charts(ledger, _resolve_layout(spark, out_dir)))


def refresh_dashboard_charts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the five chart tables sliced by saved view and return all their data points, including hover values."""
    saved_views = read_table(spark, data_dir, "saved_filters")
    ledger = build_saved_view_ledger(
        booked_orders(spark, data_dir), saved_views, [LISTING_KEYS]
    )
    layout = OutputLayout(f"{resolve_output_folder(spark, out_dir)}/dashboard")
    return extract_chart_points(
        write_charts(ledger, layout), ledger.by, with_hover=True
    )


def process_export_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the branch shops' CSV files into a fact table and return the load outcome for each file's records."""
    return process_deliveries(
        read_table(spark, data_dir, "export_files"), _resolve_layout(spark, out_dir)
    )


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Process, analyse and chart the raw export, and return the ranked findings with input and output row counts."""
    layout = _resolve_layout(spark, out_dir)
    run_stages(
        spark,
        Run(
            layout,
            table_path(data_dir, "raw_orders"),
            find_remedies_path(spark, data_dir),
            settings,
        ),
    )
    counters = read_cleaning_report(spark, layout.cleaning_report)
    ranking = spark.read.parquet(layout.analysis_table("insights")).select(
        *_RANKING_COLUMNS
    )
    return ranking.withColumns(
        {name: lit(counters[name]).cast("bigint") for name in ("rows_in", "rows_out")}
    )


def load_fact_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the booked orders as a fact table and read it back with the standard read-time validation."""
    path = _resolve_layout(spark, out_dir).fact_table
    write_facts(build_facts(booked_orders(spark, data_dir)), path)
    return read_facts(spark, path).selectExpr(*ANALYSIS_COLUMNS)


def upsert_fact_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the cleaned export into the fact table (seeded from booked orders if absent) and return the table."""
    path = _resolve_layout(spark, out_dir).fact_table
    _, cleaned_orders = run_concurrently(
        spark,
        lambda: _store_facts_if_absent(spark, data_dir, path),
        lambda: Cleaning(typed_orders(spark, data_dir)).orders,
    )
    in_existing_partition = get_order_table(spark, path).in_present_partitions()
    changes = updates.merge_into_facts(cleaned_orders, path)
    # Partitions created by the merge contain no unchanged orders, so inserts into them need no lookup.
    change_lookup = changes.filter(
        in_existing_partition | (col("change_kind") == "updated")
    ).drop("order_year_month")
    return sparse_lookup(read_facts(spark, path), change_lookup, "order_id").select(
        "order_id",
        coalesce(
            "change_kind", when(in_existing_partition, "kept").otherwise("inserted")
        ).alias("change_kind"),
        "order_date",
        "customer_id",
        "product_id",
        "quantity",
        "returned",
        "net_revenue",
        "sku_return_rate",
        "customer_segment",
    )


def apply_return_notices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply return notices to the order table (seeded from booked orders if absent) and return all orders."""
    root = _resolve_layout(spark, out_dir).root
    table = get_order_table(spark, f"{root}/orders")
    columns = (
        *ORDER_COLUMNS,
        "order_year_month",
        "net_revenue",
        "revenue_lost_to_returns",
    )
    if not table.exists():
        table.create(
            with_order_features(booked_orders(spark, data_dir)).selectExpr(*columns)
        )
    notices = read_table(spark, data_dir, "return_notices")
    changed = updates.apply_returns(notices, table.path, f"{root}/rejected_notices")
    return lookup(
        table.read(), changed.selectExpr("order_id", "true AS changed"), "order_id"
    ).selectExpr(
        "order_id",
        "returned",
        "return_reason",
        "changed IS TRUE AS changed",
        "net_revenue",
        "revenue_lost_to_returns",
    )


def restate_monthly_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the cleaned export to the monthly totals (seeded from booked orders) and return the restated months."""
    summary = updates.MonthlySummary(spark, resolve_output_folder(spark, out_dir))
    _, cleaned_orders = run_concurrently(
        spark,
        lambda: summary.create_if_absent(booked_orders(spark, data_dir)),
        lambda: Cleaning(select_rule_columns(typed_orders(spark, data_dir))).orders,
    )
    return summary.restate(cleaned_orders)
