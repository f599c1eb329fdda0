"""Common DataFrame helpers shared by the operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. Every SQL expression is evaluated against the original input columns."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def aggregate(
    rows: DataFrame, keys: Sequence[str] = (), /, **expressions: str
) -> DataFrame:
    """Group by ``keys`` and aggregate. Without keys, return a single row."""
    return rows.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in expressions.items())
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left join a summary that has at most one row per ``by``.

    Without join keys the summary is added as a scalar subquery, so a grand total needs no join.
    """
    if by:
        return rows.join(summary, list(by), "left")
    summary_struct = summary.selectExpr("struct(*)").scalar()
    return rows.withColumn("_summary", summary_struct).selectExpr(
        "* EXCEPT (_summary)", "_summary.*"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def unpivot_measures(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot ``measures`` into rows of ``keys``, ``measure`` and ``amount``. Booleans are cast to 0 or 1."""
    stack_args = ", ".join(f"'{measure}', double({measure})" for measure in measures)
    return rows.selectExpr(
        *keys, f"stack({len(measures)}, {stack_args}) AS (measure, amount)"
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition an input with too few files or splits to use every core. Call before expensive per-row work."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = (
        0 < len(rows.inputFiles()) < num_cores
        and rows.rdd.getNumPartitions() <= num_cores
    )
    return rows.repartition(num_cores) if is_small else rows
