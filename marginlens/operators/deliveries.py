"""Parse and validate small CSV files from branch shops, stored one per row as ``(file_id, csv_text)``."""

from pyspark.sql import DataFrame

from marginlens.functions.csv_text import (
    split_lines,
    split_records,
    unquote,
    strip_byte_order_mark,
)
from marginlens.functions.sql import string_literals
from marginlens.operators.frames import with_columns, repartition_if_small
from marginlens.schema import ORDER_COLUMNS

_REQUIRED = f"array({string_literals(ORDER_COLUMNS)})"

VALIDATION_COLUMNS = ("status", "record_count", "missing_columns", "extra_columns")


def parse_deliveries(files: DataFrame) -> DataFrame:
    """Parse each file into ``header`` and ``records``, and add the validation columns.

    ``status`` is 'absent', 'malformed' (an unclosed quote or a record with too many fields), 'empty',
    'missing_columns' or 'ok'. The other validation columns are populated only for the last two.
    """
    stripped = with_columns(
        repartition_if_small(files), text=strip_byte_order_mark("csv_text")
    )
    lines = with_columns(stripped, lines=split_lines("text"))
    tokenised = with_columns(
        lines,
        table=split_records("lines"),
        cut_short="aggregate(lines, 0, (size, line) -> size + octet_length(line)) < octet_length(text)",
    )
    parsed = with_columns(
        tokenised,
        header=f"transform(get(table, 0), name -> {unquote('name')})",
        records="slice(table, 2, size(table))",
    )
    status_expr = f"""CASE
        WHEN csv_text IS NULL THEN 'absent'
        WHEN cut_short OR exists(records, fields -> size(fields) > size(header)) THEN 'malformed'
        WHEN size(records) = 0 THEN 'empty'
        WHEN size(array_except({_REQUIRED}, header)) > 0 THEN 'missing_columns'
        ELSE 'ok' END"""
    validation_exprs = {
        "record_count": "bigint(size(records))",
        "missing_columns": f"array_join(array_except({_REQUIRED}, header), ',')",
        "extra_columns": f"array_join(sort_array(array_except(header, {_REQUIRED})), ',')",
    }
    return with_columns(parsed, status=status_expr).selectExpr(
        "* EXCEPT (text, lines, table, cut_short)",
        *(
            f"if(status IN ('ok', 'missing_columns'), {expr}, NULL) AS {name}"
            for name, expr in validation_exprs.items()
        ),
    )


def explode_delivery_records(parsed: DataFrame) -> DataFrame:
    """Explode each valid file into one row per record, with ``record_no`` and the export columns as strings.

    Every other file yields a single row with null order columns.
    """
    records = with_columns(
        parsed,
        places=f"transform({_REQUIRED}, name -> int(array_position(header, name)) - 1)",
        records="if(status = 'ok', records, NULL)",
    ).selectExpr(
        "* EXCEPT (header, records)", "posexplode_outer(records) AS (position, fields)"
    )
    aligned = with_columns(
        records,
        fields=f"transform(transform(places, at -> get(fields, at)), f -> {unquote('f')})",
    )
    return aligned.selectExpr(
        "* EXCEPT (places, position, fields)",
        "position + 1L AS record_no",
        *(f"fields[{index}] AS {name}" for index, name in enumerate(ORDER_COLUMNS)),
    )
