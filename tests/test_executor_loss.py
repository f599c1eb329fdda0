"""Tests that query results can be recomputed after executor loss."""

import pytest

from marginlens.queries.catalog import QUERIES
from marginlens.queries.sql import load_definition
from tests.comparing import assert_same_rows, run_sql


def simulate_executor_loss(spark):
    """Drop all cached blocks and shuffle output, as happens when an executor is lost."""
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "name", ["clean_orders", "number_orders", "order_features", "insight_headlines"]
)
def test_result_is_unchanged_after_executor_loss(spark, awkward, as_if_large, name):
    result_df = QUERIES[name](spark, awkward)
    expected = run_sql(load_definition(name), awkward)
    for _ in range(2):
        simulate_executor_loss(spark)
        assert_same_rows(result_df, expected)
