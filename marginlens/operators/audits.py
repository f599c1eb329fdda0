"""Validate and reconcile the JSON cleaning reports of previous loads."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json

from marginlens.operators.frames import with_columns

# Counters for the rows removed during a load.
REMOVAL_COUNTERS = (
    "rows_dropped_unrecoverable",
    "rows_dropped_bad_dates",
    "duplicates_removed",
    "rows_dropped_missing_price",
    "rows_dropped_missing_region",
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def reconcile_reports(reports: DataFrame) -> DataFrame:
    """Check, for each ``run_id``, whether ``report_json`` parses and its row counts reconcile.

    Spark ignores anything after the first JSON value. To detect trailing content, the text is wrapped in an array with
    a sentinel holding its MD5 digest. The sentinel is the second element only if the text is exactly one value.
    """
    fields_ddl = ", ".join(
        f"{name}: VARIANT" for name in ("rows_in", "rows_out", *REMOVAL_COUNTERS)
    )
    wrapped_json = expr(
        """'[' || report_json || ',{"seal":"' || md5(report_json) || '"}]'"""
    )
    parsed = reports.withColumn(
        "parsed",
        from_json(
            wrapped_json, f"ARRAY<STRUCT<{fields_ddl}, seal: STRING>>", _STRICT_JSON
        ),
    )

    def counter_expr(name: str) -> str:
        return f"if(schema_of_variant(report.{name}) = 'BIGINT', bigint(report.{name}), 0L)"

    removed_expr = reduce("try_add({}, {})".format, map(counter_expr, REMOVAL_COUNTERS))
    validated = with_columns(
        with_columns(parsed, report="get(parsed, 0)"),
        readable="report IS NOT NULL AND get(parsed, 1).seal = md5(report_json)",
    )
    row_counts = validated.selectExpr(
        "run_id",
        "CASE WHEN report_json IS NULL THEN 'absent' WHEN readable THEN 'ok' ELSE 'unreadable' END AS status",
        f"if(readable, {counter_expr('rows_in')}, NULL) AS rows_in",
        f"if(readable, {counter_expr('rows_out')}, NULL) AS rows_out",
        f"if(readable, {removed_expr}, NULL) AS rows_removed",
    )
    return with_columns(
        row_counts, balanced="try_subtract(rows_in, rows_removed) = rows_out"
    )
