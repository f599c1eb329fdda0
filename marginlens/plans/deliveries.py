"""Ingestion of the CSV files delivered by branch shops."""

import logging

from pyspark.sql import DataFrame

from marginlens.functions.money import to_dollars, to_cents
from marginlens.operators.coercion import (
    PARSE_ERROR_COLUMNS,
    cast_orders,
    with_parse_error_counts,
)
from marginlens.operators.deliveries import explode_delivery_records, parse_deliveries
from marginlens.operators.frames import aggregate, join_summary, with_columns
from marginlens.operators.lookup import lookup
from marginlens.operators.running import with_row_number
from marginlens.operators.screening import with_reject_reason
from marginlens.plans.layout import OutputLayout
from marginlens.plans.process import process_export
from marginlens.schema import LOADER_COLUMNS, ORDER_COLUMNS
from marginlens.settings import Settings
from marginlens.sources.scratch import checkpointed, stage_as_parquet
from marginlens.sources.tables import store

log = logging.getLogger(__name__)


def load_deliveries(files: DataFrame, path: str) -> DataFrame:
    """Parse each file once, write the result partitioned by ``status`` and return the typed orders.

    The 'ok' partition is the order table. The others quarantine each rejected file in full, in ``rejected``.
    """
    parsed = parse_deliveries(files).selectExpr(
        "file_id",
        "status",
        "header",
        "records",
        "struct(missing_columns, extra_columns) AS drift",
        f"if(status = 'ok', NULL, struct({', '.join(files.columns)})) AS rejected",
    )
    orders = store(
        cast_orders(explode_delivery_records(parsed)), path, partition="status"
    ).filter("status = 'ok'")
    drifted_files = orders.filter("record_no = 1 AND drift.extra_columns != ''")
    count, example = drifted_files.selectExpr(
        "count(*)", "min(drift.extra_columns)"
    ).first()
    if count:
        log.warning(
            "%d loaded files have extra columns, such as %s; those are not loaded",
            count,
            example,
        )
    return orders.selectExpr("file_id", "record_no", *ORDER_COLUMNS)


def process_deliveries(
    files: DataFrame, layout: OutputLayout, settings: Settings = Settings()
) -> DataFrame:
    """Process the records of all valid files into one fact table and return per-file load statistics.

    Deduplication keeps the order that arrived first. Rejected files are logged and report only their ``status``.
    """
    parsed = parse_deliveries(files).select(
        "file_id", "file_name", "received_at", "status", "header", "records"
    )
    records = stage_as_parquet(explode_delivery_records(parsed))
    file_statuses = checkpointed(
        records.filter("coalesce(record_no, 1) = 1").drop("record_no", *ORDER_COLUMNS)
    )
    for rejected in file_statuses.filter("status != 'ok'").toLocalIterator():
        log.warning(
            "Refused file %s (%s): %s",
            rejected.file_id,
            rejected.file_name,
            rejected.status,
        )

    arrival_order = with_row_number(
        file_statuses, ["received_at", "file_id"], "arrival"
    ).select("file_id", "arrival")
    accepted = records.filter("status = 'ok'")
    sequenced = lookup(
        accepted, checkpointed(arrival_order), "file_id", spread_by="record_no"
    )
    sequenced = with_columns(sequenced, line_no="(arrival << 32) + record_no")
    facts = process_export(
        sequenced.select(*ORDER_COLUMNS, *LOADER_COLUMNS), layout, settings
    )

    input_stats = aggregate(
        with_reject_reason(
            cast_orders(with_parse_error_counts(accepted)), settings.cleaning
        ),
        ["file_id"],
        rows_in="count(*)",
        rows_dropped_unrecoverable="count_if(_rejected = 'unrecoverable')",
        rows_dropped_bad_dates="count_if(_rejected = 'bad_date')",
        usable="count_if(_rejected IS NULL)",
        **{name: f"sum({name})" for name in PARSE_ERROR_COLUMNS.values()},
    )
    revenue_cents = f"sum({to_cents('net_revenue')})"
    output_stats = aggregate(
        facts,
        ["file_id"],
        kept="count(*)",
        imputed="count_if(unit_price_imputed)",
        cents=revenue_cents,
    )
    file_stats = join_summary(input_stats, output_stats, ["file_id"]).fillna(0)
    return join_summary(file_statuses, file_stats, ["file_id"]).selectExpr(
        "file_id",
        "status",
        "rows_in",
        "rows_dropped_unrecoverable",
        "rows_dropped_bad_dates",
        "usable - kept AS duplicates_removed",
        "imputed AS prices_imputed",
        "kept AS rows_out",
        *PARSE_ERROR_COLUMNS.values(),
        f"{to_dollars('cents')} AS net_revenue",
    )
