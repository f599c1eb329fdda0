"""Read and write the fact table and its cleaning report.

Any merge can change the return rates and segments of orders in every month partition. To avoid rewriting them all, a
merge stores those two columns in side tables under ``_shared``, and ``read_facts`` reads them from there. A full
rewrite materializes them in the table's data files again.
"""

import json
import logging
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marginlens.errors import MissingInputError, SchemaError
from marginlens.functions.sql import identifier
from marginlens.operators.facts import compute_aggregate_columns, with_aggregate_columns
from marginlens.operators.frames import with_columns
from marginlens.schema import (
    ANALYSIS_COLUMNS,
    FACT_COLUMNS,
    LOADER_COLUMNS,
    require_table,
)
from marginlens.settings import SegmentSettings
from marginlens.sources import files
from marginlens.sources.partitioned import PartitionedTable
from marginlens.sources.tables import store

log = logging.getLogger(__name__)

_MISSING_TABLE_HINT = "run the 'process' stage first"
_SIDE_TABLES = ("products", "customers")


def get_order_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the order table at ``path``, partitioned by month and sorted by date and order ID."""
    return PartitionedTable(spark, path, "order_year_month", ("order_date", "order_id"))


def reorder_columns(facts: DataFrame) -> DataFrame:
    """Select the standard fact columns first, followed by any extra columns."""
    columns = facts.columns
    ordered = sorted(
        columns,
        key=lambda name: (
            FACT_COLUMNS.index(name) if name in FACT_COLUMNS else len(FACT_COLUMNS)
        ),
    )
    return facts.selectExpr(*map(identifier, ordered))


def write_facts(facts: DataFrame, path: str) -> None:
    """Create or overwrite the fact table, logging a warning if it has extra or missing columns.

    Rows are sorted and written within the partitions produced by ``build_facts``, without repartitioning.
    """
    extra = set(facts.columns) - {*FACT_COLUMNS, *LOADER_COLUMNS}
    missing = set(FACT_COLUMNS) - set(facts.columns)
    if extra or missing:
        log.warning(
            "Fact table columns have drifted: extra %s, lacking %s",
            sorted(extra),
            sorted(missing),
        )
    get_order_table(facts.sparkSession, path).create(
        reorder_columns(facts), gather=False
    )


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """Read the fact table, raising if it is missing, partially written, empty or lacks required columns."""
    if not files.exists(spark, path):
        raise MissingInputError(
            f"there is no fact table at {path}; {_MISSING_TABLE_HINT}"
        )
    merge_state = _read_merge_state(spark, path)
    if not files.is_complete(spark, path) or merge_state == "begun":
        raise MissingInputError(
            f"the fact table at {path} is only half written; repeat a stopped merge, or {_MISSING_TABLE_HINT}"
        )
    try:
        if not files.glob_exists(spark, f"{path}/[^_.]*"):
            raise SchemaError(f"the fact table at {path} has no rows")
        facts = require_table(
            _read_stored_rows(spark, path),
            ANALYSIS_COLUMNS,
            f"the fact table at {path}",
        )
    except SchemaError as error:
        raise SchemaError(f"{error}; {_MISSING_TABLE_HINT}") from None
    if merge_state == "done":
        side_tables = [
            spark.read.parquet(f"{path}/_shared/{name}") for name in _SIDE_TABLES
        ]
        facts = with_aggregate_columns(facts, side_tables)
    return reorder_columns(
        with_columns(facts, order_date="date(order_date)", returned="boolean(returned)")
    )


def merge_facts(
    updates_df: DataFrame, path: str, settings: SegmentSettings = SegmentSettings()
) -> DataFrame:
    """Upsert orders and return the replaced IDs. Only the affected partitions and the side tables are rewritten."""
    spark = updates_df.sparkSession
    finish_merge(spark, path, settings)
    schema = reorder_columns(
        read_facts(spark, path).unionByName(updates_df, allowMissingColumns=True)
    ).schema
    files.write_text(spark, f"{path}/_shared/schema.json", schema.json())
    files.write_text(spark, f"{path}/_shared/state", "begun")
    replaced_ids = get_order_table(spark, path).merge(updates_df, "order_id", schema)
    finish_merge(spark, path, settings)
    return replaced_ids


def finish_merge(
    spark: SparkSession, path: str, settings: SegmentSettings = SegmentSettings()
) -> None:
    """Complete any in-progress merge by recovering the month partitions and recomputing the side tables."""
    get_order_table(spark, path).recover()
    if _read_merge_state(spark, path) == "begun":
        for name, table in zip(
            _SIDE_TABLES,
            compute_aggregate_columns(_read_stored_rows(spark, path), settings),
            strict=True,
        ):
            store(table, f"{path}/_shared/{name}")
        files.write_text(spark, f"{path}/_shared/state", "done")


def consolidate_facts(spark: SparkSession, path: str) -> None:
    """Rewrite the table with current return rates and segments, for tools that read the data files directly."""
    table = get_order_table(spark, path)
    table.recover()
    table.rewrite(read_facts(spark, path))


def _read_merge_state(spark: SparkSession, path: str) -> str | None:
    """Return 'begun' or 'done', or None if there has been no merge since the last full write."""
    marker_path = f"{path}/_shared/state"
    return (
        (files.read_text(spark, marker_path) or "begun")
        if files.exists(spark, marker_path)
        else None
    )


def _read_stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the data files without the side tables. A merge may have added columns that older partitions lack."""
    if _read_merge_state(spark, path) is None:
        return spark.read.parquet(path)
    if schema_json := files.read_text(spark, f"{path}/_shared/schema.json"):
        return spark.read.schema(StructType.fromJson(json.loads(schema_json))).parquet(
            path
        )
    return spark.read.parquet(path, mergeSchema=True)


def write_cleaning_report(
    spark: SparkSession, counters: Mapping[str, int], path: str
) -> None:
    """Create or overwrite the cleaning report as a single JSON object with sorted keys."""
    files.write_json(spark, path, dict(counters))


def read_cleaning_report(spark: SparkSession, path: str) -> dict[str, int] | None:
    """Return the report's counters. A missing or unreadable report returns None instead of raising."""
    if not files.exists(spark, path):
        return None
    try:
        entries = json.loads(files.read_text(spark, path)).items()
    except (ValueError, AttributeError, Py4JJavaError) as error:
        log.warning("Ignoring the unreadable cleaning report at %s: %s", path, error)
        return None
    return {name: value for name, value in entries if type(value) is int}
