"""Tests for CSV and JSON handling, using Python's parsers as a reference and exact round trips."""

import csv
import io
import random
from collections import Counter
from datetime import datetime

import pytest

from marginlens.errors import MissingInputError, SchemaError, SettingsError
from marginlens.operators.audits import reconcile_reports
from marginlens.operators.cleaning import Cleaning
from marginlens.operators.coercion import cast_orders
from marginlens.operators.deliveries import (
    VALIDATION_COLUMNS,
    explode_delivery_records,
    parse_deliveries,
)
from marginlens.operators.faults import (
    to_shuffled_export,
    compute_fault_counts,
    inject_faults,
)
from marginlens.plans.layout import OutputLayout
from marginlens.plans.stages import Run, run_stages
from marginlens.queries import exchange, jobs
from marginlens.schema import ORDER_COLUMNS
from marginlens.sources.exports import to_csv_records, read_export, write_export
from marginlens.sources.fact_table import read_cleaning_report, read_facts
from marginlens.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.rows import collect_by_key, orders, table

HEADER = ",".join(ORDER_COLUMNS)


def make_csv_record(
    order_id,
    product_name="Kettle",
    price="12.50",
    return_reason="",
    day="2024-01-05",
    quantity="1",
):
    return f"{order_id},{day},C1,North,P1,{product_name},Kitchen,{quantity},{price},6,0,False,{return_reason}"


def with_small_splits(spark):
    """Return a new session that reads files in 1,000-byte input splits."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    return session


def parse_in_python(text):
    """Parse a delivered file with the standard library's CSV reader and return its validation result and records."""
    if text is None:
        return ("absent", None, None, None), []
    lines = io.StringIO(text.removeprefix("\ufeff") + "\nEND", newline="").readlines()
    reader, records, lines_read = csv.reader(lines), [], 0
    for fields in reader:
        if "".join(lines[lines_read : reader.line_num]).strip(" \r\n"):
            records.append(fields)
        lines_read = reader.line_num
    if records.pop() != ["END"] or any(
        len(fields) > len(records[0]) for fields in records
    ):
        return ("malformed", None, None, None), []
    if len(records) < 2:
        return ("empty", None, None, None), []
    header, *records = records
    missing_columns = ",".join(name for name in ORDER_COLUMNS if name not in header)
    details = (
        len(records),
        missing_columns,
        ",".join(sorted(set(header) - set(ORDER_COLUMNS))),
    )
    if missing_columns:
        return ("missing_columns", *details), []
    padded = [fields + [None] * len(header) for fields in records]
    return ("ok", *details), [
        tuple(fields[header.index(name)] for name in ORDER_COLUMNS) for fields in padded
    ]


def assert_parsed_as_in_python(files_df):
    expected = {
        file_id: parse_in_python(text)
        for file_id, text in collect_by_key(files_df, "file_id", "csv_text").items()
    }
    parsed_df = parse_deliveries(files_df)
    assert collect_by_key(parsed_df, "file_id", *VALIDATION_COLUMNS) == {
        file_id: result[0] for file_id, result in expected.items()
    }
    records_df = (
        explode_delivery_records(parsed_df)
        .filter("status = 'ok'")
        .select("file_id", "record_no", *ORDER_COLUMNS)
    )
    assert Counter(map(tuple, records_df.collect())) == Counter(
        (file_id, record_no, *fields)
        for file_id, result in expected.items()
        for record_no, fields in enumerate(result[1], 1)
    )


def test_delivered_files_match_python_csv_parser(spark, shop):
    assert_parsed_as_in_python(read_table(spark, shop, "export_files"))


def test_corrupted_files_match_python_csv_parser(spark):
    # Synthetic, deliberately corrupted files.
    rng = random.Random(5)
    fragments = [
        "a",
        "é😞",
        " ",
        ",",
        ",",
        '"',
        '""',
        '"x,y"',
        '"x\r\ny"',
        "\n",
        "\n",
        "\r\n",
        "\t",
        "\\",
    ]
    headers = [
        HEADER,
        f"\ufeff{HEADER}",
        f'  \n"note",{HEADER},order_id,',
        HEADER.title(),
    ]
    headers += [HEADER.replace(",", ";"), ""]
    texts = [
        f"{rng.choice(headers)}\n{''.join(rng.choices(fragments, k=rng.randrange(14)))}"
        for _ in range(1500)
    ]
    texts += [None, "", HEADER, f'{HEADER}\n"' + 'long ""field""\n' * 5000 + '"']
    assert_parsed_as_in_python(
        table(spark, list(enumerate(texts)), "file_id long, csv_text string")
    )


def test_ingest_loads_valid_files_and_quarantines_invalid_files(
    spark, shop, tmp_path, caplog
):
    loaded_df = exchange.ingest_export_files(spark, shop, str(tmp_path))
    validation_df = exchange.validate_export_files(spark, shop)
    counts = collect_by_key(
        validation_df.filter("status = 'ok'"), "file_id", "record_count"
    )
    assert (
        collect_by_key(loaded_df.groupBy("file_id").count(), "file_id", "count")
        == counts
    )
    assert dict(loaded_df.dtypes)["order_date"] == "date"
    texts = collect_by_key(
        read_table(spark, shop, "export_files"), "file_id", "csv_text"
    )
    rejected_df = spark.read.parquet(str(tmp_path / "deliveries")).filter(
        "status != 'ok'"
    )
    assert collect_by_key(rejected_df, "file_id", "rejected.csv_text") == {
        key: texts[key] for key in texts.keys() - counts.keys()
    }
    assert "extra columns" in caplog.text


def test_report_must_be_a_single_valid_json_object(spark):
    # Synthetic, deliberately corrupted reports.
    unreadable = [
        '{"rows_in": 1} x',
        "{}{}",
        '{}, "seal": "x"',
        "{'rows_in': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    unreadable += ["{},{}", "{}]", "[{}]", "5", '""', "[" * 5000]
    readable = {
        ' {"rows_in": 2, "rows_in": 5}\n': 5,
        '{"rows_in": -3, "more": {"rows_in": [1]}}': -3,
        **{
            f'{{"rows_in": {value}}}': 0
            for value in ("1.0", "1e2", '"7"', "true", "null", "[1]")
        },
        '{"Rows_In": 4}': 0,
    }
    texts = [*unreadable, *readable]
    result_df = reconcile_reports(
        table(spark, list(enumerate(texts)), "run_id long, report_json string")
    )
    assert {
        texts[run_id]: outcome
        for run_id, outcome in collect_by_key(
            result_df, "run_id", "status", "rows_in"
        ).items()
    } == {
        text: ("ok", readable[text]) if text in readable else ("unreadable", None)
        for text in texts
    }


def test_export_overwrites_previous_output_and_round_trips(spark, tmp_path):
    names = [
        "#1",
        " padded ",
        "a,b",
        '"quoted"',
        "cr\rhere",
        "two\r\nlines\n",
        "back\\slash\\",
        "雪",
        "nul\0",
    ]
    orders_df = orders(
        spark,
        *({"order_id": name, "product_name": name, "category": ""} for name in names),
    )
    write_export(orders(spark, {"order_id": "from an earlier run"}), str(tmp_path))
    write_export(orders_df.coalesce(1), str(tmp_path))
    records = to_csv_records(orders_df).collect()
    (path,) = tmp_path.glob("*.csv")
    assert path.read_bytes().decode() == "".join(
        f"{line}\n" for line in [HEADER, *(row.csv_record for row in records)]
    )
    assert (
        records[0].csv_record
        == "#1,2024-01-05,C1,North,P1,#1,,1,100.00,60.00,0.00,False,"
    )
    actual = collect_by_key(
        read_export(spark, str(tmp_path)), "order_id", "product_name", "category"
    )
    assert actual == {name: (name, None) for name in names}


def test_lines_are_numbered_by_file_name_and_position(spark, tmp_path):
    row_counts = {"a é%.csv": 3, "b.csv": 400, "c.csv": 40}
    ids_per_file = [
        [f"{name}-{i}" for i in range(count)] for name, count in row_counts.items()
    ]
    for name, order_ids in zip(row_counts, ids_per_file):
        (tmp_path / name).write_text("\n".join([HEADER, *order_ids]), encoding="utf-8")
    session = with_small_splits(spark)
    export_df = read_export(session, str(tmp_path))
    actual = collect_by_key(export_df, "line_no", "order_id")
    assert [actual[line_no] for line_no in sorted(actual)] == sum(ids_per_file, [])
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    assert collect_by_key(export_df, "line_no", "order_id") == actual


def test_reads_spreadsheet_export_with_bom_and_crlf(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(
        f'\ufeff{HEADER}\r\nA,,,,,,,,,,,,"two\nlines"\r\n\r\nB\r\n'.encode()
    )
    assert collect_by_key(
        read_export(spark, str(tmp_path)), "order_id", "return_reason"
    ) == {"A": "two\nlines", "B": None}


def test_large_file_is_split_across_tasks_and_matches_python_csv_parser(
    spark, tmp_path
):
    # Synthetic records covering quoting and newline edge cases.
    rng = random.Random(6)
    fields = [
        "a",
        "",
        '12" pan',
        '"x,y"',
        '"x\r\ny"',
        '"\n\n"',
        '"""\n"""',
        '"a\n,"',
        '"a"b',
    ]
    fields.append('"' + "long\n" * 600 + '"')
    records = [
        ",".join(["id", *rng.choices(fields, [9] * 9 + [0.2], k=rng.randrange(12))])
        for _ in range(400)
    ]
    text = "".join(
        line + rng.choice(["\n", "\r\n", "\n  \n"]) for line in [HEADER, *records]
    )
    (tmp_path / "export.csv").write_bytes(text.encode())
    export_df = read_export(with_small_splits(spark), str(tmp_path))
    expected = [
        tuple(value or None for value in values) for values in parse_in_python(text)[1]
    ]
    assert (
        list(map(tuple, export_df.orderBy("line_no").select(*ORDER_COLUMNS).collect()))
        == expected
    )
    assert len(expected) == 400 and len(export_df.inputFiles()) > 10


# Synthetic, deliberately corrupted exports: `faults` maps a position to the record that replaces the valid one.
@pytest.mark.parametrize(
    ("faults", "message"),
    [
        (
            {10: make_csv_record("X", '"Kettle')},
            "line 12 of .*export.csv opens a quote that never closes",
        ),
        (
            {10: make_csv_record("X", '"Kettle'), 900: make_csv_record("Y", '12" pan')},
            "line 12 .* swallows other orders",
        ),
        (
            {10: make_csv_record("X", '"Kettle'), 11: make_csv_record("Y", 'Pan 12"')},
            "line 12 .* swallows other orders",
        ),
        (
            {500: make_csv_record("X", price="12,50")},
            "line 502 .* more than the header's 13 fields",
        ),
        (
            {7: make_csv_record("X", '"two\nlines"', price="12,50")},
            "line 9 .* more than the header's 13 fields",
        ),
    ],
)
def test_malformed_export_fails_stage_and_preserves_existing_outputs(
    spark, tmp_path, faults, message
):
    layout = OutputLayout(str(tmp_path / "out"))
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "cleaning_report.json").write_text('{"rows_in": 7}')
    (tmp_path / "export.csv").write_text(
        "\n".join([HEADER, *(faults.get(i, make_csv_record(i)) for i in range(1000))])
    )
    with pytest.raises(SchemaError, match=message):
        run_stages(spark, Run(layout, str(tmp_path / "export.csv")), ["process"])
    assert read_cleaning_report(spark, layout.cleaning_report) == {"rows_in": 7}
    assert len(list((tmp_path / "out").iterdir())) == 1


def test_headers_must_match_and_include_required_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER},,order_id\n{make_csv_record('A')},x,y")
    assert read_export(spark, str(tmp_path)).select(
        "order_id", "_14", "order_id_15"
    ).collect() == [("A", "x", "y")]
    (tmp_path / "b.csv").write_text(
        f"\n{HEADER.replace('unit_cost', 'cost')}\n{make_csv_record('B')}"
    )
    with pytest.raises(SchemaError, match="line 2 of .*b.csv is not the header"):
        read_export(spark, str(tmp_path))
    with pytest.raises(SchemaError, match="lacks required columns: unit_cost"):
        read_export(spark, str(tmp_path / "b.csv"))


def test_deliveries_are_cleaned_as_one_batch_and_record_counts_reconcile(
    spark, tmp_path, caplog
):
    # Synthetic, deliberately corrupted files.
    dirty_csv = [
        make_csv_record("A", price="10"),
        make_csv_record("A", price="99"),
        make_csv_record("B", price="$5"),
        make_csv_record("C", quantity="two"),
    ]
    dirty_csv = "\n".join([HEADER, *dirty_csv, make_csv_record("D", day="soon")])
    deliveries = {
        1: (9, dirty_csv),
        2: (8, dirty_csv),
        3: (9, f"{HEADER}\n{make_csv_record('E', price='20')}"),
    }
    deliveries |= {4: (1, f'{HEADER}\n"F'), 5: (1, None)}
    rows = [
        (file_id, f"shop{file_id}.csv", datetime(2024, 2, day), text)
        for file_id, (day, text) in deliveries.items()
    ]
    files_df = table(
        spark,
        rows,
        "file_id long, file_name string, received_at timestamp_ntz, csv_text string",
    )
    files_df.write.parquet(f"{tmp_path}/export_files.parquet")

    file_stats_df = jobs.process_export_files(spark, str(tmp_path), f"{tmp_path}/out")
    assert collect_by_key(file_stats_df, *file_stats_df.columns) == {
        1: ("ok", 5, 1, 1, 3, 0, 0, 1, 1, 0, 0, 1, 0, 0),
        2: ("ok", 5, 1, 1, 1, 1, 2, 1, 1, 0, 0, 1, 0, 25),
        3: ("ok", 1, 0, 0, 0, 0, 1, 0, 0, 0, 0, 0, 0, 20),
        4: ("malformed", *[None] * 13),
        5: ("absent", *[None] * 13),
    }
    layout = OutputLayout(f"{tmp_path}/out")
    assert collect_by_key(
        read_facts(spark, layout.fact_table), "order_id", "unit_price"
    ) == {"A": 10, "B": 15, "E": 20}
    assert read_cleaning_report(spark, layout.cleaning_report)["rows_in"] == 11
    assert (
        "Refused file 4 (shop4.csv): malformed" in caplog.text
        and "2 values of quantity" in caplog.text
    )


def test_missing_and_empty_exports_are_rejected(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_export(spark, str(tmp_path / "nothing.csv"))
    with pytest.raises(SchemaError):
        read_export(spark, str(tmp_path))
    for text in ("", HEADER):
        (tmp_path / "export.csv").write_text(text)
        with pytest.raises(SchemaError):
            read_export(spark, str(tmp_path))


def test_fault_counts_are_allocated_exactly():
    assert list(compute_fault_counts(1000, 0.1).values()) == [30, 25, 15, 10, 10, 10]
    assert list(compute_fault_counts(1000, 0.0185).values()) == [10, 4, 2, 1, 1, 1]
    with pytest.raises(SettingsError):
        compute_fault_counts(1000, 1.5)


def test_each_injected_fault_changes_only_its_target_column(spark, shop, tmp_path):
    columns = ("order_date", "customer_region", "quantity", "unit_price", "copies")
    booked_df = read_table(spark, shop, "booked_orders").selectExpr(
        "order_id",
        "string(order_date)",
        "customer_region",
        "quantity",
        "double(unit_price)",
        "1 AS copies",
    )
    before = collect_by_key(booked_df, "order_id", *columns)
    after = collect_by_key(
        exchange.inject_data_issues(spark, shop, str(tmp_path)),
        "order_id",
        "issue",
        *columns,
    )
    fault_counts = compute_fault_counts(len(before), 0.032)
    assert Counter(row[0] for row in after.values()) == {
        **fault_counts,
        "none": len(before) - sum(fault_counts.values()),
    }
    changes = {
        (issue, column)
        for order_id, (issue, *values) in after.items()
        for column, old, new in zip(columns, before[order_id], values)
        if old != new
    }
    target_columns = (
        "unit_price",
        "customer_region",
        "quantity",
        "unit_price",
        "order_date",
        "copies",
    )
    assert changes == set(zip(fault_counts, target_columns))
    price_counts = Counter(
        row[4] for row in after.values() if row[0] == "out_of_range_price"
    )
    assert (
        price_counts.keys() == {0, 999999.99}
        and price_counts[0] == price_counts.total() // 2
    )
    orders_per_month = Counter(day[:7] for day, *_ in before.values())
    faults_per_month = Counter(
        before[order_id][0][:7]
        for order_id, (issue, *_) in after.items()
        if issue != "none"
    )
    assert all(
        abs(faults_per_month[month] - 0.032 * count) <= count**0.5 + 5
        for month, count in orders_per_month.items()
    )


def test_cleaning_counters_match_injected_faults(spark, tmp_path):
    write_export(
        to_shuffled_export(inject_faults(orders(spark, *[{}] * 1000), 0.1)),
        str(tmp_path),
    )
    counters = Cleaning(cast_orders(read_export(spark, str(tmp_path)))).counters()
    assert {name: count for name, count in counters.items() if count} == {
        "rows_in": 1010,
        "rows_dropped_bad_dates": 10,
        "duplicates_removed": 10,
        "negative_quantities_fixed": 15,
        "prices_out_of_range_reset": 10,
        "prices_imputed": 40,
        "regions_filled_by_customer_mode": 25,
        "rows_out": 990,
    }


def test_fault_injection_ignores_row_order_and_is_noop_at_zero_rate(spark, as_if_large):
    orders_df = orders(spark, *[{}] * 100)
    assert_same_rows(
        inject_faults(orders_df, 0.5),
        inject_faults(orders_df.repartition(3, "order_id"), 0.5),
    )
    assert_same_rows(
        inject_faults(orders_df, 0).drop("issue", "copies", "order_date"),
        orders_df.drop("order_date"),
    )
