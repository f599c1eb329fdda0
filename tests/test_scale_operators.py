"""Tests that skew-resistant operators match their naive equivalents and distribute work across partitions."""

import random
import re
import statistics
from collections import defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from marginlens.errors import SettingsError
from marginlens.operators.lookup import lookup
from marginlens.operators.running import (
    exact_median,
    top,
    with_row_number,
    with_running_aggregates,
)
from marginlens.sources.scratch import get_shared_folder
from tests.comparing import assert_same_rows
from tests.rows import collect_by_key, table


@pytest.fixture
def fixed_plans(spark):
    """Return a session with automatic broadcast joins and AQE disabled, so partitions are not coalesced."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def largest_task_share(df, column):
    partition_sizes = [
        row[1]
        for row in df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.max(column))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, as_if_large, how):
    df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 50 END AS key"
    )
    lookup_df = spark.range(40).selectExpr("id AS key", "'name ' || id AS name")
    assert_same_rows(
        lookup(df, lookup_df, "key", how, spread_by="id"),
        df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_lookup_distributes_hot_key_across_partitions(
    fixed_plans, as_if_large, hot_key
):
    skewed_df = fixed_plans.range(90_000).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    lookup_df = fixed_plans.range(90_000).selectExpr("id AS key", "string(id) AS name")
    assert largest_task_share(skewed_df.join(lookup_df, "key", "left"), "name") > 0.5
    assert (
        largest_task_share(lookup(skewed_df, lookup_df, "key", spread_by="id"), "name")
        < 0.3
    )


def test_row_number_distributes_hot_sort_key_across_partitions(
    fixed_plans, as_if_large
):
    skewed_df = fixed_plans.range(20_000).selectExpr(
        "id", "if(id % 2 = 0, 7, id) AS day"
    )
    assert (
        largest_task_share(with_row_number(skewed_df, ["day", "id"], "place"), "place")
        < 0.4
    )


@pytest.mark.parametrize(
    ("by", "step"),
    [((), "TakeOrderedAndProject"), (("team",), "WindowGroupLimit.*Partial")],
)
def test_top_n_applies_limit_before_shuffle(fixed_plans, capsys, by, step):
    top_df = top(
        fixed_plans.range(100).selectExpr("id", "id div 1000 AS team"),
        ["-id"],
        2,
        "place",
        by,
    )
    assert collect_by_key(top_df, "place", "id") == {1: 99, 2: 98}
    top_df.explain()
    assert re.search(step, capsys.readouterr().out)


def test_running_totals_match_sequential_computation(spark, as_if_large):
    rng = random.Random(1)
    groups = ["a", "a", "b", "", None]
    names = ["x", "é", "\uffff", "\U0001f600", '"\\', None]
    rows = [
        (row_id, rng.choice(groups), rng.choice(names), rng.randrange(-5, 50))
        for row_id in range(400)
    ]
    totals, expected = defaultdict(int), {}
    for row_id, group, _, value in sorted(
        rows, key=lambda row: (row[2] is not None, row[2] or "", row[0])
    ):
        totals[group] += value
        expected[row_id] = totals[group]
    df = table(spark, rows, "id int, team string, name string, value long")
    assert (
        collect_by_key(
            with_running_aggregates(df, ["name", "id"], ["team"], total="value"),
            "id",
            "total",
        )
        == expected
    )


def test_row_number_handles_empty_input(spark):
    assert with_row_number(spark.range(0), ["id"], "place").collect() == []


def test_medians_are_exact_for_odd_and_even_counts(spark, as_if_large):
    rng = random.Random(2)
    rows = [
        (f"g{size}", rng.randrange(40) / 4, rng.choice([1, 1, 5]))
        for size in range(1, 14)
        for _ in range(size)
    ]
    values = defaultdict(list)
    for group, value, count in rows:
        values[group] += [value] * count
    counts_df = table(
        spark, [*rows, ("g1", None, 9)], "team string, price double, n long"
    )
    assert collect_by_key(
        exact_median(counts_df, "price", "team"), "team", "median"
    ) == {group: statistics.median(prices) for group, prices in values.items()}
    assert exact_median(counts_df, "price").first().median == statistics.median(
        sum(values.values(), [])
    )
    assert (
        exact_median(counts_df.filter("price IS NULL"), "price").first().median is None
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
