"""Cast the string columns of an export to their target types."""

from pyspark.sql import DataFrame

from marginlens.functions.parsing import (
    is_missing,
    parse_date,
    parse_flag,
    parse_number,
    parse_text,
)
from marginlens.functions.sql import identifier
from marginlens.operators.frames import with_columns
from marginlens.schema import NUMBER_COLUMNS, ORDER_COLUMNS

_PARSERS = {
    **dict.fromkeys(NUMBER_COLUMNS, parse_number),
    "order_date": parse_date,
    "returned": parse_flag,
}

# Maps each typed column to the column that counts its parse errors.
PARSE_ERROR_COLUMNS = {name: f"unreadable_{name}" for name in _PARSERS}


def cast_orders(raw_orders: DataFrame) -> DataFrame:
    """Parse numbers, dates and the returned flag, and convert missing-value tokens in other strings to null.

    An unrecognised or missing flag defaults to false. Also supports streaming DataFrames.
    """

    def cast_expr(name: str, dtype: str) -> str:
        column = identifier(name)
        if dtype != "string" and name not in ORDER_COLUMNS:
            return column
        parsed = _PARSERS.get(name, parse_text)(f"string({column})")
        return f"coalesce({parsed}, false)" if name == "returned" else parsed

    return raw_orders.selectExpr(
        *(
            f"{cast_expr(name, dtype)} AS {identifier(name)}"
            for name, dtype in raw_orders.dtypes
        )
    )


def with_parse_error_counts(raw_orders: DataFrame) -> DataFrame:
    """Add the ``PARSE_ERROR_COLUMNS``, set to 1 where a value is present but ``cast_orders`` cannot parse it."""

    def parse_error_expr(name: str) -> str:
        text = f"string({name})"
        return f"bigint({_PARSERS[name](text)} IS NULL AND NOT {is_missing(text)})"

    return with_columns(
        raw_orders,
        **{
            error_col: parse_error_expr(name)
            for name, error_col in PARSE_ERROR_COLUMNS.items()
        },
    )


def count_coercions(raw_orders: DataFrame) -> DataFrame:
    """Count the missing, unparseable and parsed values of each typed column in a single pass."""

    def counts_expr(name: str) -> str:
        missing = f"count_if({is_missing(name)})"
        parsed = f"count({_PARSERS[name](name)})"
        return f"'{name}', {missing}, count(*) - {missing} - {parsed}, {parsed}"

    stack_args = ", ".join(map(counts_expr, _PARSERS))
    return raw_orders.selectExpr(
        f"stack({len(_PARSERS)}, {stack_args}) AS (column_name, missing, unreadable, parsed)"
    )
