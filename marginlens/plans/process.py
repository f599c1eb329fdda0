"""The processing stage: builds the fact table and its cleaning report from a raw export."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from marginlens.functions.sql import percent
from marginlens.operators.cleaning import Cleaning
from marginlens.operators.coercion import cast_orders, with_parse_error_counts
from marginlens.operators.facts import build_facts
from marginlens.operators.quality import WARNING_CHECKS, assert_quality
from marginlens.plans.layout import OutputLayout
from marginlens.session import run_concurrently
from marginlens.settings import Settings
from marginlens.sources.fact_table import read_facts, write_cleaning_report, write_facts

log = logging.getLogger(__name__)

# Summary metrics that help identify a run in the log.
_SUMMARY_AGGREGATES = {
    "orders": "count(*)",
    **{
        name: f"round(sum({name}), 2)"
        for name in ("gross_revenue", "net_revenue", "net_profit")
    },
    "revenue_lost_to_returns": "round(sum(revenue_lost_to_returns), 2)",
    "margin_pct": percent("sum(net_profit)", "sum(net_revenue)"),
    "return_rate_pct": percent("count_if(returned)", "count(*)"),
}


def process_export(
    export: DataFrame, layout: OutputLayout, settings: Settings = Settings()
) -> DataFrame:
    """Clean, enrich and write an export, and return the stored table. Writes nothing if a quality check fails."""
    spark = export.sparkSession
    cleaning = Cleaning(cast_orders(with_parse_error_counts(export)), settings.cleaning)
    orders = cleaning.orders
    # Skip the uniqueness check: when deduplication is enabled, cleaning has already grouped by id.
    quality_settings = replace(settings.cleaning, drop_duplicate_keys=False)
    _, counters, facts = run_concurrently(
        spark,
        lambda: assert_quality(orders, quality_settings),
        lambda: _log_cleaning_report(cleaning),
        lambda: build_facts(orders, settings.segmentation),
    )
    observation = Observation()
    metric_exprs = _SUMMARY_AGGREGATES | {
        name: f"count_if({condition})" for name, condition in WARNING_CHECKS.items()
    }
    # Clear the report first, so that an interrupted run cannot leave a stale report next to the new table.
    write_cleaning_report(spark, {}, layout.cleaning_report)
    write_facts(
        facts.observe(
            observation, *(expr(sql).alias(name) for name, sql in metric_exprs.items())
        ),
        layout.fact_table,
    )
    write_cleaning_report(spark, counters, layout.cleaning_report)

    metrics = observation.get
    for check_name in WARNING_CHECKS:
        if count := metrics.pop(check_name):
            log.warning("%d orders were kept despite %s", count, check_name)
    log.info("Stored %s: %s", layout.fact_table, metrics)
    return read_facts(spark, layout.fact_table)


def _log_cleaning_report(cleaning: Cleaning) -> dict[str, int]:
    """Log the cleaning counters and per-column parse errors, and return the counters."""
    counters = cleaning.counters()
    log.info("Cleaning: %s", counters)
    for column, count in cleaning.unreadable().items():
        if count:
            log.warning("%d values of %s are unreadable", count, column)
    return counters
