"""Tests that table updates are idempotent and lose no data on failure."""

import pytest
from pyspark.errors import SparkRuntimeException

from marginlens.errors import DataQualityError
from marginlens.operators.facts import build_facts
from marginlens.operators.features import with_order_features
from marginlens.plans.updates import MonthlySummary, apply_returns, merge_into_facts
from marginlens.queries import jobs
from marginlens.sources.fact_table import (
    consolidate_facts,
    get_order_table,
    read_facts,
    write_facts,
)
from tests.comparing import as_dicts, assert_same_rows
from tests.rows import export, collect_by_key, make_notices, orders, table

BOOKED = (
    {"order_id": "moves", "order_date": "2024-01-05"},
    {"order_id": "stays", "order_date": "2024-02-05"},
)
UPDATES = (
    {"order_id": "moves", "order_date": "2024-09-01", "customer_id": "C2"},
    {
        "order_id": "new",
        "order_date": "2024-09-02",
        "customer_id": "C2",
        "returned": True,
        "return_reason": "Late",
    },
)
EXPECTED_MERGED_STATE = {
    "moves": ("2024-09", "New", 0.3333),
    "new": ("2024-09", "New", 0.3333),
    "stays": ("2024-02", "At Risk", 0.3333),
}


@pytest.fixture
def facts(spark, tmp_path):
    path = str(tmp_path / "facts")
    write_facts(build_facts(orders(spark, *BOOKED)), path)
    return path


def read_stored_state(spark, path):
    facts_df = read_facts(spark, path)
    state = collect_by_key(
        facts_df, "order_id", "order_year_month", "customer_segment", "sku_return_rate"
    )
    assert facts_df.count() == len(state)
    return state


def test_build_facts_raises_on_missing_segment(spark):
    with pytest.raises(SparkRuntimeException, match="no segment"):
        build_facts(orders(spark, {"customer_id": None})).collect()


def test_merge_upserts_orders_and_recomputes_derived_columns(spark, facts):
    changes_df = merge_into_facts(orders(spark, *UPDATES), facts)
    assert collect_by_key(changes_df, "order_id", "change_kind") == {
        "moves": "updated",
        "new": "inserted",
    }
    assert read_stored_state(spark, facts) == EXPECTED_MERGED_STATE
    first_merge_rows = as_dicts(read_facts(spark, facts))
    merge_into_facts(orders(spark, *UPDATES), facts)
    with pytest.raises(DataQualityError):
        merge_into_facts(orders(spark, {"unit_price": 0}), facts)
    assert_same_rows(read_facts(spark, facts), first_merge_rows)


def test_merge_rewrites_only_affected_partitions_and_clears_journal(
    spark, facts, tmp_path
):
    february_files = set((tmp_path / "facts" / "order_year_month=2024-02").iterdir())
    merge_into_facts(
        orders(spark, *UPDATES).selectExpr("*", "'web' AS sales_channel"), facts
    )
    assert (
        set((tmp_path / "facts" / "order_year_month=2024-02").iterdir())
        == february_files
    )
    assert not list((tmp_path / "facts.journal").rglob("*.parquet"))
    assert collect_by_key(read_facts(spark, facts), "order_id", "sales_channel") == {
        "moves": "web",
        "new": "web",
        "stays": None,
    }
    merged_rows = as_dicts(read_facts(spark, facts))
    consolidate_facts(spark, facts)
    assert_same_rows(spark.read.parquet(facts), merged_rows)


def test_incremental_loads_preserve_earlier_batches_and_are_idempotent(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    first_batch_rows = [
        {"order_id": "A", "order_date": "2024-03-01"},
        {"order_id": "B", "order_date": "2024-04-01"},
    ]
    batches = {
        "first": (first_batch_rows, "moves"),
        "second": (
            [{"order_id": "B", "order_date": "2024-05-01", "unit_price": 7}],
            "stays",
        ),
    }
    for batch, (rows, returned_id) in batches.items():
        orders(spark, *BOOKED).write.parquet(
            f"{tmp_path}/{batch}/booked_orders.parquet"
        )
        export(spark, *rows).write.parquet(f"{tmp_path}/{batch}/raw_orders.parquet")
        make_notices(spark, (1, returned_id, "2024-06-01")).write.parquet(
            f"{tmp_path}/{batch}/return_notices.parquet"
        )

    def load_batch(batch):
        jobs.restate_monthly_summary(spark, f"{tmp_path}/{batch}", out_dir)
        return (
            collect_by_key(
                jobs.upsert_fact_table(spark, f"{tmp_path}/{batch}", out_dir),
                "order_id",
                "net_revenue",
            ),
            collect_by_key(
                jobs.apply_return_notices(spark, f"{tmp_path}/{batch}", out_dir),
                "order_id",
                "returned",
            ),
            collect_by_key(
                MonthlySummary(spark, out_dir).totals.read(),
                "order_year_month",
                "net_revenue",
            ),
        )

    load_batch("first")
    for _ in range(2):
        assert load_batch("second") == (
            {"moves": 100, "stays": 100, "A": 100, "B": 7},
            {"moves": True, "stays": True},
            {
                "2024-01": 100,
                "2024-02": 100,
                "2024-03": 100,
                "2024-04": 0,
                "2024-05": 7,
            },
        )


def test_apply_returns_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    order_table = get_order_table(spark, str(tmp_path / "orders"))
    order_table.create(with_order_features(orders(spark, *BOOKED)))
    february_files = set((tmp_path / "orders" / "order_year_month=2024-02").iterdir())
    notices_df = make_notices(
        spark,
        (3, "moves", "2024-01-05 00:00", "Same time, higher id"),
        (2, "moves", "2024-01-05 00:00"),
        (1, "moves", "2024-01-09 00:00", "Later"),
        (4, "stays", "2024-02-04 23:59"),
        (5, "stays", None),
        (6, None, "2024-03-01"),
        (7, "STAYS", "2024-03-01"),
    )
    assert [
        apply_returns(notices_df, order_table.path, str(tmp_path / "rejects")).count()
        for _ in range(2)
    ] == [1, 0]
    actual = collect_by_key(
        order_table.read(),
        "order_id",
        "return_reason",
        "net_revenue",
        "revenue_lost_to_returns",
    )
    assert actual == {"moves": ("Unknown", 0, 100), "stays": (None, 100, 0)}
    assert (
        set((tmp_path / "orders" / "order_year_month=2024-02").iterdir())
        == february_files
    )
    assert collect_by_key(
        spark.read.parquet(str(tmp_path / "rejects")), "notice_id", "reject_reason"
    ) == {
        4: "before_order",
        5: "no_return_time",
        6: "no_order_id",
        7: "unknown_order",
    }


def test_apply_returns_updates_sku_return_rate_in_fact_table(spark, facts, tmp_path):
    apply_returns(
        make_notices(spark, (1, "moves", "2024-01-09")),
        facts,
        str(tmp_path / "rejects"),
    )
    actual = collect_by_key(
        read_facts(spark, facts), "order_id", "net_profit", "sku_return_rate"
    )
    assert actual == {"moves": (-60, 0.5), "stays": (40, 0.5)}


def test_restate_overwrites_only_affected_partitions(spark, tmp_path):
    summary = MonthlySummary(spark, str(tmp_path))
    summary.create_if_absent(orders(spark, *BOOKED))
    february_files = set(
        (tmp_path / "monthly_summary" / "order_year_month=2024-02").iterdir()
    )
    for expected in (
        {"2024-01": (100, 0), "2024-09": (0, 100)},
        {"2024-09": (100, 100)},
    ):
        restated_df = summary.restate(orders(spark, *UPDATES))
        assert (
            collect_by_key(restated_df, "order_year_month", "net_before", "net_after")
            == expected
        )
        assert collect_by_key(summary.totals.read(), "order_year_month", "orders") == {
            "2024-01": 0,
            "2024-02": 1,
            "2024-09": 2,
        }
    assert (
        set((tmp_path / "monthly_summary" / "order_year_month=2024-02").iterdir())
        == february_files
    )
