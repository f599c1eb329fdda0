"""Queries that ingest files from branch shops and write files in the export format."""

from pyspark.sql import DataFrame, SparkSession

from marginlens.operators.audits import reconcile_reports
from marginlens.operators.deliveries import VALIDATION_COLUMNS, parse_deliveries
from marginlens.operators.faults import to_shuffled_export, inject_faults
from marginlens.plans.deliveries import load_deliveries
from marginlens.queries.inputs import resolve_output_folder
from marginlens.sources.exports import to_csv_records, write_export
from marginlens.sources.tables import read_table


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each delivered CSV file can be loaded, and list its missing and extra columns."""
    return parse_deliveries(read_table(spark, data_dir, "export_files")).selectExpr(
        "file_id", *VALIDATION_COLUMNS
    )


def ingest_export_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all valid delivered files into one typed table and quarantine the invalid files."""
    files = read_table(spark, data_dir, "export_files")
    return load_deliveries(files, f"{resolve_output_folder(spark, out_dir)}/deliveries")


def read_audit_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each previous load's cleaning report can be parsed and its row counts reconcile."""
    return reconcile_reports(read_table(spark, data_dir, "audit_reports"))


def export_orders_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the booked orders in the export format and return each order's CSV record."""
    orders = read_table(spark, data_dir, "booked_orders")
    write_export(orders, f"{resolve_output_folder(spark, out_dir)}/export")
    return to_csv_records(orders)


def inject_data_issues(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an export with faults injected into 3.2 percent of orders, and return the issue applied to each."""
    corrupted = inject_faults(read_table(spark, data_dir, "booked_orders"))
    write_export(
        to_shuffled_export(corrupted),
        f"{resolve_output_folder(spark, out_dir)}/spoiled_export",
    )
    return corrupted.selectExpr(
        "order_id",
        "customer_id",
        "product_id",
        "issue",
        "copies",
        "order_date",
        "customer_region",
        "quantity",
        "double(unit_price) AS unit_price",
    )
