"""Check memory usage, shuffle size and bytes written for the large jobs. All orders are synthetic."""

from collections import Counter

import pytest

from marginlens.operators import facts, lookup
from marginlens.operators.cleaning import Cleaning
from marginlens.operators.coercion import cast_orders
from marginlens.operators.dashboard import build_cube
from marginlens.operators.facts import (
    build_facts,
    compute_aggregate_columns,
    with_aggregate_columns,
)
from marginlens.operators.frames import with_columns
from marginlens.plans.layout import OutputLayout
from marginlens.plans.process import process_export
from marginlens.plans.updates import merge_into_facts
from marginlens.queries.jobs import upsert_fact_table
from marginlens.sources.exports import CSV_OPTIONS, read_export
from marginlens.sources.fact_table import write_facts
from tests.comparing import as_dicts, assert_same_rows
from tests.costs import configured, measured
from tests.rows import export, collect_by_key, orders

# Incompressible names that dominate the row size, so shuffle bytes show how many times full rows are shuffled.
LONG_NAME = (
    "array_join(transform(sequence(1, 32), part -> sha2(id || '/' || part, 256)), '')"
)
ROWS = 2000
NAME_BYTES = ROWS * 32 * 64


@pytest.fixture
def few_broadcasts(spark, monkeypatch):
    """Limit broadcast joins to tables with only a few rows."""
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 1000)
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


def replicate_row(template_df, count, **column_exprs):
    """Replicate a single-row DataFrame ``count`` times, applying ``column_exprs`` as SQL over each row's ``id``."""
    df = template_df.sparkSession.range(count, numPartitions=2).crossJoin(
        template_df.hint("broadcast")
    )
    return with_columns(df, **{"order_id": "'O' || id", **column_exprs}).drop("id")


def test_cube_does_not_duplicate_customers_in_memory_per_grain(spark):
    num_customers = 600_000
    orders_df = replicate_row(orders(spark, {}), num_customers, customer_id="'C' || id")
    with configured(spark, "spark.sql.shuffle.partitions", "1"), measured(
        spark
    ) as costs:
        customers_by_grain = collect_by_key(build_cube(orders_df), "grain", "customers")
    assert list(customers_by_grain.values()) == [num_customers] * 8
    assert costs.memory < 900 * num_customers


def test_merge_does_not_shuffle_full_rows(spark, tmp_path, few_broadcasts):
    path = str(tmp_path / "facts")
    write_facts(
        build_facts(replicate_row(orders(spark, {}), ROWS, product_name=LONG_NAME)),
        path,
    )
    updates_df = replicate_row(
        orders(spark, {}),
        ROWS,
        product_name=LONG_NAME,
        order_id="if(id < 50, 'O', 'N') || id",
    )
    with measured(spark) as costs:
        change_counts_df = (
            merge_into_facts(updates_df, path).groupBy("change_kind").count()
        )
    assert collect_by_key(change_counts_df, "change_kind", "count") == {
        "updated": 50,
        "inserted": ROWS - 50,
    }
    assert costs.shuffled < NAME_BYTES / 4


def test_upsert_classifies_changes_in_existing_and_new_months(spark, tmp_path):
    existing_rows = [
        {"order_id": order_id} for order_id in ("kept", "amended", "moved")
    ]
    new_month_rows = [
        {"order_id": order_id, "order_date": "2024-06-01"}
        for order_id in ("moved", "new")
    ]
    orders(spark, *existing_rows).write.parquet(f"{tmp_path}/booked_orders.parquet")
    export(
        spark, {"order_id": "amended"}, {"order_id": "late"}, *new_month_rows
    ).write.parquet(f"{tmp_path}/raw_orders.parquet")
    actual = collect_by_key(
        upsert_fact_table(spark, str(tmp_path)), "order_id", "change_kind"
    )
    assert actual == {
        "kept": "kept",
        "amended": "updated",
        "moved": "updated",
        "late": "inserted",
        "new": "inserted",
    }


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_sparse_lookup_matches_join_when_filter_is_saturated(
    spark, as_if_large, monkeypatch, how
):
    monkeypatch.setattr(lookup, "_FILTER_WORDS", 2)
    df = spark.range(400).selectExpr("id", "nullif(id % 300, 0) AS key")
    dimension_df = spark.range(70).selectExpr(
        "int(nullif(id % 60 * 4, 0)) AS key", "id AS value"
    )
    assert_same_rows(
        lookup.sparse_lookup(df, dimension_df, "key", how),
        df.join(dimension_df, "key", how),
    )


def test_aggregate_join_does_not_shuffle_orders_with_skewed_keys(
    spark, few_broadcasts, monkeypatch
):
    key_exprs = {
        "customer_id": "'C' || if(id % 20 = 0, id, 1)",
        "product_id": "'P' || if(id % 30 = 0, id, 1)",
    }
    orders_df = replicate_row(
        orders(spark, {}),
        ROWS,
        product_name=LONG_NAME,
        returned="id % 7 = 0",
        **key_exprs,
    )
    aggregates = compute_aggregate_columns(orders_df)
    with measured(spark) as costs:
        actual = as_dicts(with_aggregate_columns(orders_df, aggregates))
    assert costs.shuffled < NAME_BYTES / 4
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 10**6)
    assert_same_rows(actual, with_aggregate_columns(orders_df, aggregates))


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_csv_staging_is_compact_and_shuffles_only_multiline_records(
    spark, tmp_path, few_broadcasts, compression
):
    reason_expr = r"if(id % 100 = 0, 'Two\nlines', NULL)"
    raw_df = replicate_row(
        export(spark, {}).drop("received_at"),
        ROWS,
        line_no="id",
        product_name=LONG_NAME,
        return_reason=reason_expr,
    )
    raw_df.write.options(**CSV_OPTIONS).csv(
        f"{tmp_path}/export", compression=compression
    )
    with measured(spark) as costs:
        assert_same_rows(read_export(spark, f"{tmp_path}/export"), raw_df)
    assert costs.shuffled < NAME_BYTES / 4
    assert costs.written < NAME_BYTES * 0.75


def test_cleaning_shuffles_only_duplicate_orders(spark, few_broadcasts):
    raw_df = replicate_row(
        export(spark, {}),
        ROWS,
        line_no="id",
        order_id=f"'O' || (id % {ROWS - 20})",
        product_name=LONG_NAME,
    )
    with measured(spark) as costs:
        cleaning = Cleaning(cast_orders(raw_df))
        retained_line_numbers = sorted(row.line_no for row in cleaning.orders.collect())
    assert retained_line_numbers == list(range(ROWS - 20))
    assert cleaning.counters()["duplicates_removed"] == 20
    assert costs.shuffled < NAME_BYTES / 4


@pytest.mark.parametrize("limit", [1000, 10**6])
def test_process_export_shuffles_orders_once_at_any_broadcast_limit(
    spark, tmp_path, few_broadcasts, monkeypatch, limit
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", limit)
    raw_df = replicate_row(
        export(spark, {}),
        ROWS,
        line_no="id",
        customer_id="'C' || id",
        product_name=LONG_NAME,
    )
    with measured(spark) as costs:
        assert process_export(raw_df, OutputLayout(str(tmp_path))).count() == ROWS
    assert costs.shuffled < NAME_BYTES * 1.5


@pytest.mark.parametrize(
    "large",
    [["customer_id"], ["product_id"], ["customer_id", "product_id"]],
    ids="+".join,
)
def test_output_partition_size_is_bounded(spark, few_broadcasts, monkeypatch, large):
    monkeypatch.setattr(facts, "ORDERS_PER_TASK", 100)
    key_exprs = dict.fromkeys(large, "'K' || if(id % 3 = 0, 0, id)")
    orders_df = replicate_row(
        orders(spark, {}), ROWS, returned="id % 7 = 0", **key_exprs
    )
    with configured(spark, "spark.sql.shuffle.partitions", "1"):
        actual = as_dicts(
            with_columns(build_facts(orders_df), task="spark_partition_id()")
        )
    assert max(Counter(row.pop("task") for row in actual).values()) < 250
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 10**6)
    assert_same_rows(actual, build_facts(orders_df))


def test_build_facts_avoids_sort_merge_join(spark, few_broadcasts):
    facts_df = build_facts(
        replicate_row(
            orders(spark, {}), ROWS, customer_id="'C' || id", product_id="'P' || id"
        )
    )
    assert (
        "SortMergeJoin" not in facts_df._jdf.queryExecution().executedPlan().toString()
    )
