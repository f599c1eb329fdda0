"""Weighted allocation: exact apportionment and deterministic random sampling."""

import logging

from pyspark.sql import DataFrame

from marginlens.errors import DataQualityError, SettingsError
from marginlens.functions.money import to_cents
from marginlens.operators.frames import aggregate, join_summary
from marginlens.operators.running import with_row_number, with_running_aggregates
from marginlens.session import shuffle_partitions
from marginlens.sources.scratch import checkpointed

log = logging.getLogger(__name__)


def allocate_by_largest_remainder(
    df: DataFrame, key: str, weight_col: str, total: int
) -> DataFrame:
    """Allocate ``total`` whole units in proportion to two-decimal weights, using the largest remainder method.

    Returns ``(key, base, share)``, where ``base`` is the quota rounded down and ``share`` adds any remainder unit.
    """
    if total < 0:
        raise SettingsError(f"the total to apportion must be 0 or more, not {total}")
    weighted, _, weight_sum = _filter_positive_weights(df, key, weight_col)
    numerator = f"cast(weight AS DECIMAL(18, 0)) * {total}"
    quotas = weighted.selectExpr(
        key,
        f"{numerator} div {weight_sum} AS base",
        f"-bigint({numerator} % {weight_sum}) AS queue",
    )
    ranked = join_summary(
        with_row_number(quotas, ["queue", key], "place"),
        aggregate(quotas, spare=f"{total} - sum(base)"),
    )
    return ranked.selectExpr(key, "base", "base + if(place <= spare, 1, 0) AS share")


def sample_weighted(
    df: DataFrame, key: str, weight_col: str, draws_per_row: int, seed: int
) -> DataFrame:
    """Sample keys independently with replacement, in proportion to two-decimal weights. Returns ``(draw_no, key)``.

    Cumulative weights in key order give each key an interval, and each draw hashes to a point in the total range.
    Interval starts and draws are sorted together, and each draw takes the largest key starting at or before it.
    This avoids a join, so a heavily weighted key does not cause skew.
    """
    spark = df.sparkSession
    weighted, eligible_count, weight_sum = _filter_positive_weights(df, key, weight_col)
    starts = with_running_aggregates(weighted, [key], reach="weight").selectExpr(
        "reach - weight AS point", "0L AS draw_no", key
    )
    draw_ids = spark.range(
        1, draws_per_row * eligible_count + 1, numPartitions=shuffle_partitions(spark)
    )
    draws = draw_ids.selectExpr(
        f"pmod(xxhash64({seed}L, id), {weight_sum}L) AS point", "id AS draw_no"
    )
    points = checkpointed(starts).unionByName(draws, allowMissingColumns=True)
    assigned = with_running_aggregates(
        points, ["point", "draw_no"], function="max", winner=key
    )
    return assigned.filter("draw_no > 0").selectExpr("draw_no", f"winner AS {key}")


def _filter_positive_weights(
    df: DataFrame, key: str, weight_col: str
) -> tuple[DataFrame, int, int]:
    """Return the rows with a positive weight (scaled to hundredths), their count and their total weight."""
    weighted = df.selectExpr(key, f"{to_cents(weight_col)} AS weight")
    row_count, eligible_count, weight_sum = weighted.selectExpr(
        "count(*)", "count_if(weight > 0)", "sum(greatest(weight, 0))"
    ).first()
    if not eligible_count:
        raise DataQualityError(f"no row has a positive {weight_col}")
    if eligible_count < row_count:
        log.warning(
            "Leaving out %d rows whose %s is null, zero or negative",
            row_count - eligible_count,
            weight_col,
        )
    return weighted.filter("weight > 0"), eligible_count, weight_sum
