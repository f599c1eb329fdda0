"""Tests for the batch stages, their persisted outputs, and failure recovery."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marginlens.__main__ import main
from marginlens.errors import (
    DataQualityError,
    MarginLensError,
    MissingInputError,
    SchemaError,
)
from marginlens.operators.frames import with_columns
from marginlens.operators.ledger import Ledger
from marginlens.operators.screening import get_rejected_rows
from marginlens.operators.views import View
from marginlens.plans.analyze import ANALYSIS_TABLES
from marginlens.plans.charts import CHARTS, Chart, write_charts
from marginlens.plans.layout import OutputLayout
from marginlens.plans.process import process_export
from marginlens.plans.stages import Run, run_stages, select_stages
from marginlens.queries.jobs import executive_memo
from marginlens.queries.sql import load_definition
from marginlens.schema import FACT_COLUMNS
from marginlens.sources.exports import CSV_OPTIONS
from marginlens.sources.fact_table import read_cleaning_report, read_facts, write_facts
from marginlens.sources.scratch import get_shared_folder
from marginlens.sources.tables import read_table
from tests.comparing import as_dicts, assert_same_rows, run_sql
from tests.rows import export, orders


@pytest.fixture(scope="module")
def finished(spark, awkward, tmp_path_factory):
    """Run the full pipeline on a CSV export via the CLI and return its output layout."""
    run_dir = tmp_path_factory.mktemp("run")
    raw_df = with_columns(
        read_table(spark, awkward, "raw_orders"), received_at="string(received_at)"
    )
    raw_df.repartition(3).write.options(**CSV_OPTIONS).csv(str(run_dir / "export"))
    assert (
        main(["--export", str(run_dir / "export"), "--out", str(run_dir / "out")]) == 0
    )
    return OutputLayout(str(run_dir / "out"))


def test_fact_table_matches_processed_export(spark, awkward, finished):
    facts_df = read_facts(spark, finished.fact_table)
    assert facts_df.columns == [
        *FACT_COLUMNS,
        "line_no",
        "received_at",
        "sales_channel",
    ]
    assert_same_rows(facts_df, run_sql(load_definition("processed_facts"), awkward))


def test_facts_are_partitioned_by_month_and_sorted_by_date(finished):
    paths = list(Path(finished.fact_table).glob("*/*.parquet"))
    assert paths
    for path in paths:
        order_dates = (
            pq.ParquetFile(path).read(["order_date"])["order_date"].to_pylist()
        )
        assert order_dates == sorted(order_dates)
        assert {
            f"order_year_month={order_date:%Y-%m}" for order_date in order_dates
        } == {path.parent.name}
        assert pq.read_metadata(path).row_group(0).column(0).compression == "SNAPPY"


def test_view_prunes_month_partitions(spark, finished, capsys):
    View(date(2024, 6, 1), date(2024, 7, 1)).select(
        read_facts(spark, finished.fact_table)
    ).explain("formatted")
    (filter_line,) = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PartitionFilters")
    ]
    assert "2024-06" in filter_line and "2024-07" in filter_line


def test_cleaning_report_is_sorted_json_and_cited_in_memo(awkward, finished):
    counters = json.loads(Path(finished.cleaning_report).read_text())
    assert list(counters) == sorted(counters)
    assert counters == {
        row["metric"]: row["n"]
        for row in run_sql(load_definition("cleaning_report"), awkward)
    }
    assert (
        json.loads(Path(finished.analysis_note).read_text())["cleaning_report"]
        == counters
    )
    assert (
        f"Cleaning kept {counters['rows_out']} of {counters['rows_in']}"
        in Path(finished.memo).read_text()
    )


def test_interrupted_analysis_is_rebuilt_from_stored_facts(spark, finished):
    def read_analysis_tables():
        return [
            as_dicts(spark.read.parquet(finished.analysis_table(name)))
            for name in ANALYSIS_TABLES
        ]

    def get_fact_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in Path(finished.fact_table).rglob("*")
        }

    tables = read_analysis_tables()
    fact_mtimes = get_fact_mtimes()
    memo = Path(finished.memo).read_text()
    # Corrupt the outputs to simulate an interrupted run.
    Path(finished.analysis_table("kpis"), "part-00009.parquet").write_text("cut off")
    Path(finished.memo).write_text(memo[:40])
    assert run_stages(spark, Run(finished), ["analyze"]) == {"analyze": "done"}
    for before, after in zip(tables, read_analysis_tables()):
        assert_same_rows(after, before)
    assert (get_fact_mtimes(), Path(finished.memo).read_text()) == (fact_mtimes, memo)


def test_process_export_logs_totals_and_data_quality_warnings(spark, tmp_path, caplog):
    with caplog.at_level("INFO", "marginlens"):
        process_export(
            export(spark, {"unit_cost": 101}, {"return_reason": "Stray"}),
            OutputLayout(str(tmp_path)),
        )
    for expected in (
        "'net_revenue': 200.0",
        "despite cost_above_price",
        "despite stray_reason",
    ):
        assert expected in caplog.text


def test_logs_unparseable_values_and_rejects_out_of_range_numbers(
    spark, tmp_path, caplog
):
    # Synthetic test data with deliberately invalid values.
    extremes = [
        {"quantity": "1e17"},
        {"quantity": "-1e30"},
        {"unit_cost": "1e999"},
        {"unit_cost": "1e99", "quantity": 0},
    ]
    unknown_flags = [
        {"order_id": "A", "returned": "yes"},
        {"order_id": "A", "returned": "Y"},
    ]
    raw_df = export(spark, *extremes, *unknown_flags, {"quantity": "1e12"})
    layout = OutputLayout(str(tmp_path))
    assert sorted(
        row.net_profit for row in process_export(raw_df, layout).collect()
    ) == [40, 4e13]
    counters = read_cleaning_report(spark, layout.cleaning_report)
    assert (
        len(counters),
        counters["rows_in"],
        counters["rows_dropped_unrecoverable"],
    ) == (12, 7, 4)
    assert (
        get_rejected_rows(raw_df).filter("reject_reason = 'unrecoverable'").count() == 4
    )
    warnings = [
        message for message in caplog.messages if message.endswith("unreadable")
    ]
    assert warnings == [
        "1 values of unit_cost are unreadable",
        "2 values of returned are unreadable",
    ]


def test_stage_cleans_up_staging_files(spark, awkward, tmp_path):
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    paths_before = set(scratch_dir.glob("marginlens-*"))
    run_stages(
        spark,
        Run(OutputLayout(str(tmp_path)), f"{awkward}/raw_orders.parquet"),
        ["process"],
    )
    assert set(scratch_dir.glob("marginlens-*")) == paths_before


def test_rerun_overwrites_outputs_unless_validation_fails(spark, tmp_path):
    layout = OutputLayout(str(tmp_path))
    process_export(export(spark, {}, {"order_date": "2024-02-01"}), layout)
    process_export(export(spark, {"order_date": "2024-03-01"}), layout)
    with pytest.raises(DataQualityError):
        process_export(
            export(spark, {"customer_region": None}, {"customer_region": None}), layout
        )
    assert [
        row.order_year_month for row in read_facts(spark, layout.fact_table).collect()
    ] == ["2024-03"]
    assert read_cleaning_report(spark, layout.cleaning_report)["rows_in"] == 1


def test_failure_before_report_write_leaves_no_stale_report(
    spark, tmp_path, monkeypatch
):
    def write_then_fail(facts_df, path):
        write_facts(facts_df, path)
        raise ConnectionError("cluster lost")

    layout = OutputLayout(str(tmp_path))
    process_export(export(spark, {}, {}), layout)
    monkeypatch.setattr("marginlens.plans.process.write_facts", write_then_fail)
    with pytest.raises(ConnectionError):
        process_export(export(spark, {}), layout)
    assert not read_cleaning_report(spark, layout.cleaning_report)


def test_invalid_fact_table_error_names_stage_to_run(spark, finished, tmp_path, caplog):
    facts_df = read_facts(spark, finished.fact_table).limit(1)
    path = str(tmp_path / "facts")
    with pytest.raises(MissingInputError, match="no fact table.*'process'"):
        read_facts(spark, path)
    write_facts(facts_df.limit(0), path)
    with pytest.raises(SchemaError, match="no rows.*'process'"):
        read_facts(spark, path)
    write_facts(facts_df.drop("cogs"), path)
    assert "lacking ['cogs']" in caplog.text
    with pytest.raises(SchemaError, match="cogs.*'process'"):
        read_facts(spark, path)
    (tmp_path / "unfinished" / "_temporary").mkdir(parents=True)
    with pytest.raises(MissingInputError, match="half written.*'process'"):
        read_facts(spark, str(tmp_path / "unfinished"))


@pytest.mark.parametrize("content", [b'{"rows_in": 1', b"[1]", b"\xff\xfe"])
def test_corrupt_cleaning_report_is_ignored(spark, tmp_path, content):
    # Synthetic reports with deliberately corrupt content.
    (tmp_path / "report.json").write_bytes(content)
    assert read_cleaning_report(spark, str(tmp_path / "report.json")) is None


def test_stages_follow_pipeline_order_and_failures_set_exit_code(spark, tmp_path):
    assert select_stages(["charts", "process"]) == ["process", "charts"]
    assert main(["--out", str(tmp_path), "--stages", "polish"]) == 1
    assert main(["--out", str(tmp_path), "--stages", "analyze,charts"]) == 1
    assert main(["--out", str(tmp_path), "--export", str(tmp_path / "absent.csv")]) == 1
    assert not list(tmp_path.iterdir())


def test_dry_run_returns_plan_without_writing(spark, awkward, tmp_path):
    run = Run(OutputLayout(str(tmp_path)), f"{awkward}/raw_orders.parquet")
    plan = run_stages(spark, run, ["charts", "process"], dry_run=True)
    assert plan == {"process": "ready", "charts": "follows process"}
    assert run_stages(spark, run, ["analyze"], dry_run=True)["analyze"].startswith(
        "blocked"
    )
    assert not list(tmp_path.iterdir())


def test_write_charts_isolates_failures_and_writes_empty_charts(spark, tmp_path):
    ledger = Ledger.of(orders(spark, {}))
    layout = OutputLayout(str(tmp_path))
    failing_charts = {
        "broken": Chart(
            lambda ledger, _: ledger.entries.select("no_such_column"), "label", ()
        )
    }
    assert list(write_charts(ledger, layout, charts=failing_charts | CHARTS)) == list(
        CHARTS
    )
    assert spark.read.parquet(layout.chart_table("03_return_pareto")).count() == 0
    with pytest.raises(MarginLensError, match="every chart failed"):
        write_charts(ledger, layout, charts=failing_charts)


def test_charts_reflect_facts_and_view_and_failure_leaves_no_stale_table(
    spark, tmp_path, monkeypatch
):
    def read_revenue(chart_name):
        return [
            row.net_revenue
            for row in spark.read.parquet(layout.chart_table(chart_name)).collect()
        ]

    layout = OutputLayout(str(tmp_path))
    process_export(
        export(spark, {}, {"customer_region": "South"}, {"order_date": "2024-03-01"}),
        layout,
    )
    view_args = [
        "--start",
        "2024-01-01",
        "--end",
        "2024-01-31",
        "--region",
        "North",
        "--category",
        "Kitchen",
    ]
    assert main(["--out", str(tmp_path), "--stages", "analyze,charts", *view_args]) == 0
    assert (
        read_revenue("01_revenue_trend") == [100]
        and "| Orders | 1 |" in Path(layout.memo).read_text()
    )
    assert run_stages(spark, Run(layout), ["charts"]) == {
        "charts": "done"
    } and read_revenue("05_customer_segments") == [300]

    process_export(export(spark, {"unit_price": 7}), layout)
    failing_chart = Chart(
        lambda ledger, _: ledger.entries.select("no_such_column"), "label", ()
    )
    monkeypatch.setitem(CHARTS, "01_revenue_trend", failing_chart)
    assert run_stages(spark, Run(layout), ["charts"]) == {
        "charts": "done, but failed: 01_revenue_trend"
    }
    assert read_revenue("05_customer_segments") == [7]
    assert spark.read.parquet(layout.chart_table("01_revenue_trend")).columns == [
        "error"
    ]


def test_memo_lists_every_category_and_region(spark, tmp_path):
    rows = [
        {
            "category": f"Kind {i}",
            "customer_region": f"Land {i % 30}",
            "returned": i == 39,
        }
        for i in range(40)
    ]
    orders(spark, *rows).write.parquet(str(tmp_path / "booked_orders.parquet"))
    sections = {
        row.heading: row.markdown
        for row in executive_memo(spark, str(tmp_path)).collect()
    }
    assert (
        sections["Categories"].count("| Kind "),
        sections["Regions"].count("| Land "),
    ) == (40, 30)
    assert (
        sections["Categories"]
        .splitlines()[-1]
        .startswith("| Kind 39 | $0 | 0.0% | — | 100.0% ⚠ |")
    )


def test_memo_includes_ranked_insights(spark, shop, tmp_path):
    sections = {
        row.heading: row.markdown
        for row in executive_memo(spark, shop, str(tmp_path)).collect()
    }
    memo = (tmp_path / "executive_memo.md").read_text()
    assert len(sections) == 8 and all(
        f"## {heading}\n\n{text}" in memo for heading, text in sections.items()
    )
    for row in run_sql(load_definition("insight_headlines"), shop):
        assert f"{row['insight_rank']}. **{row['title']}.**" in sections["Priorities"]
    for row in run_sql(load_definition("top_return_drivers"), shop):
        assert (
            f"| {row['driver_rank']} | {row['product_id']} |"
            in sections["Product watchlist"]
        )
    assert (
        f"| Orders | {read_table(spark, shop, 'booked_orders').count():,} |"
        in sections["At a glance"]
    )


def test_memo_shows_placeholders_when_there_are_no_insights(spark, tmp_path):
    orders(spark, {"category": "Pots | pans\nand lids"}).write.parquet(
        str(tmp_path / "booked_orders.parquet")
    )
    actions_df = spark.sql("SELECT 'Late' AS return_reason, 'Hurry' AS action_text")
    actions_df.write.parquet(str(tmp_path / "reason_actions.parquet"))
    sections = {
        row.heading: row.markdown
        for row in executive_memo(spark, str(tmp_path)).collect()
    }
    assert sections["Priorities"].startswith("No finding")
    assert sections["Product watchlist"].startswith("No product")
    assert "| Pots \\| pans and lids | $100 |" in sections["Categories"]
