"""Read and write raw order exports: CSV with a header row and all fields as strings."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marginlens.errors import MissingInputError, SchemaError
from marginlens.functions.csv_text import quote
from marginlens.operators.frames import with_columns
from marginlens.schema import ORDER_COLUMNS, check_export
from marginlens.sources import files
from marginlens.sources.scratch import stage_as_parquet
from marginlens.sources.strict_csv import read_strict_csv, with_line_numbers

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_TWO_DECIMAL_COLUMNS = ("unit_price", "unit_cost", "discount_pct")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export from a CSV file, folder or glob, or from a Parquet copy named ``*.parquet``.

    Adds a ``line_no`` column if the export has none. Raises ``SchemaError`` for malformed CSV.
    """
    if not files.glob_exists(spark, path):
        raise MissingInputError(f"there is no order export at {path}")
    try:
        is_parquet = path.rstrip("/").endswith(".parquet")
        export_df = check_export(
            _read_parquet_export(spark, path)
            if is_parquet
            else read_strict_csv(spark, path)
        )
    except AnalysisException as error:
        raise SchemaError(
            f"the order export at {path} cannot be read: {error.getMessage()}"
        ) from error
    export_df = with_columns(export_df, line_no="bigint(line_no)")
    if "received_at" in export_df.columns:
        return with_columns(
            export_df, received_at="try_cast(received_at AS TIMESTAMP_NTZ)"
        )
    return export_df


def write_export(orders: DataFrame, path: str) -> None:
    """Write orders to a folder of CSV files, each with a header, overwriting any existing export."""
    # The writer quotes a first field that starts with the comment character, so use a comma, which is quoted anyway.
    writer = _cast_to_strings(orders).write.options(
        **CSV_OPTIONS, emptyValue="", comment=",", lineSep="\n"
    )
    writer.mode("overwrite").csv(path)


def to_csv_records(orders: DataFrame) -> DataFrame:
    """Return ``(order_id, csv_record)`` rows, serialized as in ``write_export`` but without the line terminator."""
    dtypes = dict(orders.dtypes)
    fields = ", ".join(
        f"coalesce({quote(name) if dtypes[name] == 'string' else name}, '')"
        for name in ORDER_COLUMNS
    )
    return _cast_to_strings(orders).selectExpr(
        "order_id", f"concat_ws(',', {fields}) AS csv_record"
    )


def _cast_to_strings(orders: DataFrame) -> DataFrame:
    exprs = {name: name for name in ORDER_COLUMNS}
    exprs |= {name: f"cast({name} AS DECIMAL(18, 2))" for name in _TWO_DECIMAL_COLUMNS}
    exprs["returned"] = "if(returned, 'True', 'False')"
    return orders.selectExpr(
        *(f"string({expr}) AS {name}" for name, expr in exprs.items())
    )


def _read_parquet_export(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return (
        df
        if "line_no" in df.columns
        else stage_as_parquet(with_line_numbers(df).drop("_file", "_split"))
    )
