"""Inject faults into a known fraction of valid orders to test cleaning and its audit at full scale."""

from decimal import ROUND_HALF_UP, Decimal
from itertools import accumulate

from pyspark.sql import DataFrame

from marginlens.errors import SettingsError
from marginlens.functions.sql import string_literals
from marginlens.operators.frames import with_columns
from marginlens.operators.lookup import lookup
from marginlens.operators.running import with_row_number
from marginlens.schema import ORDER_COLUMNS
from marginlens.sources.scratch import checkpointed

# Percentage of corrupted orders per fault type. The rounding remainder goes to the first type.
FAULT_MIX = {
    "missing_price": 30,
    "missing_region": 25,
    "negative_quantity": 15,
    "out_of_range_price": 10,
    "malformed_date": 10,
    "duplicate_row": 10,
}

# Malformed dates keep the order's date but format it as another locale or a non-conforming system would.
WRONG_DATE_FORMATS = ("dd.MM.yyyy", "yyyyMMdd", "d MMM yyyy")

# Values injected as out-of-range prices.
TOO_LOW_PRICE = "0.00"
TOO_HIGH_PRICE = "999999.99"

NO_FAULT = "none"


def compute_fault_counts(order_count: int, fraction: float) -> dict[str, int]:
    """Return the number of orders to corrupt with each fault type."""
    if not 0 <= fraction <= 1:
        raise SettingsError(
            f"the fraction to spoil must lie between 0 and 1, not {fraction!r}"
        )
    total_faults = int(
        (order_count * Decimal(str(fraction))).to_integral_value(ROUND_HALF_UP)
    )
    counts = {fault: total_faults * pct // 100 for fault, pct in FAULT_MIX.items()}
    return counts | {"missing_price": total_faults - sum(list(counts.values())[1:])}


def inject_faults(
    orders: DataFrame, fraction: float = 0.032, seed: int = 42
) -> DataFrame:
    """Return all orders, with an exact fraction given one fault each and its type recorded in ``issue``.

    Orders with the lowest seeded hashes are selected, so the sample is independent of row order.
    Only the IDs are sorted. ``order_date`` is cast to string, and ``copies`` is 2 for duplicates.
    """
    counts = compute_fault_counts(orders.count(), fraction)
    rank_cutoffs = dict(zip(counts, accumulate(counts.values())))
    hashed_ids = orders.selectExpr(f"xxhash64({seed}L, order_id) AS lot", "order_id")
    ranked = with_row_number(hashed_ids, ["lot", "order_id"], "place")
    sampled = checkpointed(
        ranked.filter(f"place <= {sum(counts.values())}").drop("lot")
    )
    when_clauses = " ".join(
        f"WHEN place <= {cutoff} THEN '{fault}'"
        for fault, cutoff in rank_cutoffs.items()
    )
    labelled = with_columns(
        lookup(orders, sampled, "order_id"),
        issue=f"CASE {when_clauses} ELSE '{NO_FAULT}' END",
    )
    low_price_cutoff = (
        rank_cutoffs["negative_quantity"] + counts["out_of_range_price"] // 2
    )
    format_expr = f"elt(int(place % {len(WRONG_DATE_FORMATS)}) + 1, {string_literals(WRONG_DATE_FORMATS)})"
    return with_columns(
        labelled,
        unit_price=f"""CASE issue
            WHEN 'missing_price' THEN NULL
            WHEN 'out_of_range_price' THEN if(place <= {low_price_cutoff}, {TOO_LOW_PRICE}, {TOO_HIGH_PRICE})
            ELSE unit_price END""",
        customer_region="if(issue = 'missing_region', NULL, customer_region)",
        quantity="if(issue = 'negative_quantity', -abs(quantity), quantity)",
        order_date=f"if(issue = 'malformed_date', date_format(order_date, {format_expr}), string(order_date))",
        copies="if(issue = 'duplicate_row', 2, 1)",
    ).drop("place")


def to_shuffled_export(corrupted: DataFrame, seed: int = 42) -> DataFrame:
    """Return the export columns of ``inject_faults`` output in seeded random order, with duplicates as extra rows."""
    records = with_columns(corrupted, copy="explode(sequence(1, copies))")
    hashed = with_columns(records, position=f"xxhash64({seed}L, copy, order_id)")
    return (
        hashed.repartition("position")
        .sortWithinPartitions("position")
        .selectExpr(*ORDER_COLUMNS)
    )
