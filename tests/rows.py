"""Helpers for building small order DataFrames from defaults and per-test overrides. All data is synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from marginlens.schema import EXPORT_SCHEMA, NOTICE_SCHEMA, ORDER_SCHEMA

_DEFAULT_ORDER = {
    "order_date": "2024-01-05",
    "customer_id": "C1",
    "customer_region": "North",
    "product_id": "P1",
    "product_name": "Kettle",
    "category": "Kitchen",
    "quantity": 1,
    "unit_price": "100",
    "unit_cost": "60",
    "discount_pct": "0",
    "returned": False,
    "return_reason": None,
}


def export_row(line_no: int, **overrides) -> dict:
    row = {
        "order_id": f"O{line_no}",
        **_DEFAULT_ORDER,
        "sales_channel": "web",
        **overrides,
    }
    received_at = datetime.fromisoformat(row.pop("received_at", "2024-01-05 12:00"))
    return {"line_no": line_no, "received_at": received_at} | {
        k: v if v is None else str(v) for k, v in row.items()
    }


def order_row(number: int, **overrides) -> dict:
    row = {"order_id": f"O{number:04}", **_DEFAULT_ORDER, **overrides}
    row |= {
        name: Decimal(str(row[name]))
        for name in ("unit_price", "unit_cost", "discount_pct")
    }
    return row | {"order_date": date.fromisoformat(str(row["order_date"]))}


def notice_row(
    notice_id: int,
    order_id: str | None,
    returned_at: str | None,
    reason: str | None = None,
) -> dict:
    return {
        "notice_id": notice_id,
        "order_id": order_id,
        "returned_at": returned_at and datetime.fromisoformat(returned_at),
        "received_at": datetime(2026, 1, 1),
        "return_reason": reason,
    }


def table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Create a JVM-backed DataFrame via Arrow, so evaluating it does not start a Python worker."""
    struct_type = DataType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def export(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(
        spark,
        [export_row(**{"line_no": i, **row}) for i, row in enumerate(rows, 1)],
        EXPORT_SCHEMA,
    )


def orders(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(
        spark,
        [order_row(number, **row) for number, row in enumerate(rows, 1)],
        ORDER_SCHEMA,
    )


def make_notices(spark: SparkSession, *rows: tuple) -> DataFrame:
    return table(spark, [notice_row(*row) for row in rows], NOTICE_SCHEMA)


def make_order_batch(count: int, returns: int = 0, **overrides) -> list[dict]:
    """Build ``count`` orders with the same overrides, marking the first ``returns`` as returned."""
    return [{**overrides, "returned": i < returns} for i in range(count)]


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping each key to its column value, or to a tuple if several columns are given."""
    return {
        row[0]: tuple(row[1:]) if len(columns) > 1 else row[1]
        for row in df.select(key, *columns).collect()
    }


def evaluate(
    spark: SparkSession, expression: str, data_type: str, values: list
) -> list:
    """Evaluate the SQL ``expression`` with ``values`` as column ``x`` and return the results in input order."""
    df = table(spark, list(enumerate(values)), f"position int, x {data_type}")
    return [
        row[1]
        for row in sorted(
            df.selectExpr("position", expression).collect(), key=lambda row: row[0]
        )
    ]
