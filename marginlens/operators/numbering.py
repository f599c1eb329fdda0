"""Gapless order numbers."""

from pyspark.sql import DataFrame

from marginlens.operators.frames import with_columns
from marginlens.operators.running import with_row_number


def with_order_numbers(orders: DataFrame) -> DataFrame:
    """Add a 1-based ``sequence_no``, ordered by date then id, and an ``order_number`` such as 'ORD-000001'."""
    numbered = with_row_number(orders, ["order_date", "order_id"], "sequence_no")
    return with_columns(
        numbered,
        order_number="'ORD-' || lpad(sequence_no, greatest(length(sequence_no), 6), '0')",
    )
