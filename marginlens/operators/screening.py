"""Row-level validation and deduplication of order exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marginlens.functions.money import AMOUNT_LIMIT
from marginlens.functions.sql import identifier
from marginlens.operators.coercion import cast_orders
from marginlens.operators.frames import aggregate, with_columns
from marginlens.operators.imputation import valid_price
from marginlens.operators.lookup import lookup, with_bloom_filter_flag
from marginlens.schema import ORDER_COLUMNS
from marginlens.settings import CleaningSettings
from marginlens.sources.scratch import (
    HIGH_COMPRESSION_CODEC,
    checkpointed,
    stage_as_parquet,
)

ID_COLUMNS = ("order_id", "customer_id", "product_id")

# Required columns that cannot be imputed.
NON_NULL_COLUMNS = (*ID_COLUMNS, "quantity", "unit_cost")

# An order whose amounts could reach the limit cannot be booked. Null or out-of-range prices are later imputed
# with a valid price, so assume the maximum valid price for them.
_AMOUNT_OVERFLOW_SQL = f"""greatest(abs(quantity), 1) * greatest(coalesce({{price}}, {{highest}}D), abs(unit_cost), 1)
    >= {AMOUNT_LIMIT}D"""


def build_unrecoverable_predicate(
    settings: CleaningSettings = CleaningSettings(),
) -> str:
    """Build a SQL predicate matching rows with a missing required value or amounts that could overflow."""
    overflow_predicate = _AMOUNT_OVERFLOW_SQL.format(
        price=valid_price(settings), highest=settings.max_valid_price
    )
    return f"({' OR '.join(f'{name} IS NULL' for name in NON_NULL_COLUMNS)} OR {overflow_predicate})"


def with_reject_reason(
    typed_orders: DataFrame, settings: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Add ``_rejected``: the reason a row fails row-level validation, or null if it passes."""
    reason_expr = f"CASE WHEN {build_unrecoverable_predicate(settings)} THEN 'unrecoverable' WHEN order_date IS NULL THEN 'bad_date' END"
    return with_columns(typed_orders, _rejected=reason_expr)


def validate_and_deduplicate(
    typed_orders: DataFrame,
    settings: CleaningSettings = CleaningSettings(),
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Keep each order's valid row with the lowest ``line_no``, and mark invalid rows in ``_rejected``.

    ``_copies`` counts the input rows each output row represents, so the result reconciles with the
    export. Uses an aggregation rather than a window so that duplicates of an order, and rows sharing a
    reject reason, are combined map-side before the shuffle. ``sum_cols`` are summed within each group.
    """
    validated = with_reject_reason(typed_orders, settings)
    if not settings.drop_duplicate_keys:
        return with_columns(validated, _copies="1L")
    first_row_expr = f"min_by(struct({', '.join(map(identifier, typed_orders.drop(*sum_cols).columns))}), line_no)"
    keyed = with_columns(validated, _order="if(_rejected IS NULL, order_id, NULL)")
    sum_exprs = {name: f"sum({name})" for name in sum_cols}
    deduplicated = aggregate(
        keyed,
        ["_order", "_rejected"],
        kept=first_row_expr,
        _copies="count(*)",
        **sum_exprs,
    )
    return deduplicated.selectExpr("kept.*", "_rejected", "_copies", *sum_cols)


def validate_and_deduplicate_staged(
    typed_orders: DataFrame,
    settings: CleaningSettings = CleaningSettings(),
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Run ``validate_and_deduplicate`` eagerly, staging the result as Parquet.

    Ids are counted first so that full rows are shuffled only for possible duplicates. All other rows,
    valid or not, pass through with ``_copies`` set to 1.
    """
    if not settings.drop_duplicate_keys:
        return stage_as_parquet(
            validate_and_deduplicate(typed_orders, settings, sum_cols),
            HIGH_COMPRESSION_CODEC,
        )
    duplicate_ids = aggregate(typed_orders, ["order_id"], copies="count(*)").filter(
        "copies > 1"
    )
    staged = stage_as_parquet(
        with_bloom_filter_flag(
            with_reject_reason(typed_orders, settings),
            duplicate_ids,
            "order_id",
            "_may_repeat",
        ),
        HIGH_COMPRESSION_CODEC,
    )
    unique_rows = with_columns(
        staged.filter("NOT _may_repeat").drop("_may_repeat"), _copies="1L"
    )
    deduplicated = validate_and_deduplicate(
        staged.filter("_may_repeat").drop("_may_repeat", "_rejected"),
        settings,
        sum_cols,
    )
    return unique_rows.unionByName(
        stage_as_parquet(deduplicated, HIGH_COMPRESSION_CODEC)
    )


def filter_valid_orders(validated: DataFrame) -> DataFrame:
    """Return the valid orders from the output of ``validate_and_deduplicate``."""
    return validated.filter("_rejected IS NULL").drop("_rejected", "_copies")


def select_valid_order_columns(typed_orders: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from the valid, deduplicated orders without reading or shuffling unused columns."""
    required_cols = dict.fromkeys(
        ["line_no", "order_date", "unit_price", *NON_NULL_COLUMNS, *columns]
    )
    return filter_valid_orders(
        validate_and_deduplicate(typed_orders.selectExpr(*required_cols))
    ).selectExpr(*columns)


def get_invalid_rows(
    raw_orders: DataFrame, settings: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Return the raw rows that fail row-level validation, with their ``reject_reason``."""
    invalid_rows = _parse_with_raw_values(raw_orders, settings).filter(
        "_rejected IS NOT NULL"
    )
    return invalid_rows.selectExpr("_original.*", "_rejected AS reject_reason")


def get_rejected_rows(raw_orders: DataFrame) -> DataFrame:
    """Return all rejected raw rows with their reason and, for duplicates, the line number of the retained row."""
    parsed = _parse_with_raw_values(raw_orders)
    retained_lines = _find_duplicate_orders(parsed).select("order_id", "kept_line_no")
    joined = lookup(parsed, retained_lines, "order_id", spread_by="line_no")
    return joined.filter("_rejected IS NOT NULL OR line_no > kept_line_no").selectExpr(
        "_original.*",
        "coalesce(_rejected, 'duplicate') AS reject_reason",
        "if(_rejected IS NULL, kept_line_no, NULL) AS kept_line_no",
    )


def find_duplicate_conflicts(typed_orders: DataFrame) -> DataFrame:
    """Report the number of distinct versions and the conflicting columns for each duplicated order."""
    validated = with_reject_reason(typed_orders)
    duplicate_ids = _find_duplicate_orders(validated)
    duplicate_rows = lookup(
        validated.filter("_rejected IS NULL"),
        duplicate_ids,
        "order_id",
        "inner",
        spread_by="line_no",
    )
    versions = duplicate_rows.selectExpr(
        *duplicate_ids.columns, *ORDER_COLUMNS[1:]
    ).distinct()
    conflict_exprs = ", ".join(
        f"if(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in ORDER_COLUMNS[1:]
    )
    return aggregate(
        versions,
        duplicate_ids.columns,
        versions="count(*)",
        differing_columns=f"concat_ws(',', {conflict_exprs})",
    )


def _parse_with_raw_values(
    raw_orders: DataFrame, settings: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Cast the rows and add ``_rejected``, preserving the raw values in the ``_original`` struct."""
    return with_reject_reason(
        cast_orders(raw_orders.selectExpr("*", "struct(*) AS _original")), settings
    )


def _find_duplicate_orders(validated: DataFrame) -> DataFrame:
    valid_rows = validated.filter("_rejected IS NULL")
    id_counts = aggregate(
        valid_rows,
        ["order_id"],
        copies="count(*)",
        kept_line_no="min(line_no)",
        last_line_no="max(line_no)",
    )
    return checkpointed(id_counts.filter("copies > 1"))
