"""Shared helpers for reading query inputs and resolving the output folder."""

from pyspark.sql import DataFrame, SparkSession

from marginlens.operators.ledger import Ledger
from marginlens.schema import check_export
from marginlens.sources import files
from marginlens.sources.scratch import make_scratch_folder
from marginlens.sources.tables import read_table, table_path


def read_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw export as strings, failing if it is empty or missing a required column."""
    return check_export(read_table(spark, data_dir, "raw_orders"))


def booked_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed order history."""
    return read_table(spark, data_dir, "booked_orders")


def load_booked_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    """Load the order history as a ledger."""
    return Ledger.of(booked_orders(spark, data_dir))


def find_remedies_path(spark: SparkSession, data_dir: str) -> str | None:
    """Return the path of the ``reason_actions`` table, or ``None`` if it does not exist."""
    path = table_path(data_dir, "reason_actions")
    return path if files.exists(spark, path) else None


def remedies(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the lookup table of remedies by return reason, or return ``None`` if it does not exist."""
    return (
        read_table(spark, data_dir, "reason_actions")
        if find_remedies_path(spark, data_dir)
        else None
    )


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new shared scratch folder that exists for the application's lifetime."""
    return out_dir or make_scratch_folder(spark)
