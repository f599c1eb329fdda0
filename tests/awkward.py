"""Synthetic shop tables covering edge cases: ties, half cents, empty months, nulls, invalid values and hot keys."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.comparing import data_folder
from tests.rows import export_row, notice_row, order_row

REGIONS = ["North", "North", "north", "South", "Süd", "", "\U0001f3d4", "Ｎ"]
CATEGORIES = ["Kitchen", "Kitchen", "Kitchen ", "all", "Toys", "a::b", "", None]
REASONS = ["Broken", "Changed mind", "Unknown", 'said "no",\r\ntwice', "", None]
PRICES = ["0.01", "0.05", "10.05", "10.05", "33.54", "33.57", "999.60", "100000.00"]

# Deliberately corrupted field values.
INVALID_VALUES = {
    "order_id": [None, "", "N/A", " "],
    "order_date": [
        None,
        "2025-2-30",
        "2025-1-5",
        "2025-01-05 ",
        "0000-01-01",
        "25-01-05",
        "NaN",
    ],
    "customer_id": [None, "NULL", "lonely"],
    "customer_region": [None, None, "", "n/a"],
    "category": ["None", "Priceless"],
    "quantity": [None, "-2.7", "-0.5", "0", " 3\t", "2d", "1e1", "+1.", "٣"],
    "unit_price": [
        None,
        "0",
        "100000.01",
        "10.5555",
        "4185e-2",
        ".5",
        "inf",
        "12,50",
        "-1",
    ],
    "unit_cost": [None, "0", "-3", "1.145", "4,20"],
    "discount_pct": [None, "-7.5", "120", "100", "12.5", "10%"],
    "returned": [None, "TRUE", "1", "yes", " True", "0"],
    "sales_channel": [None, "unknown", "app", "Web"],
}


def write_edge_case_tables(
    output_dir: Path, seed: int = 7, num_orders: int = 900
) -> str:
    rng = random.Random(seed)
    booked_orders = [order_row(i, **_random_order(rng)) for i in range(num_orders)]
    tables = {
        "booked_orders": booked_orders,
        "raw_orders": [
            _random_export_row(rng, 3 * i, num_orders)
            for i in rng.sample(range(num_orders), num_orders)
        ],
        "return_notices": _notices(rng, booked_orders),
        "product_catalog": [_random_product(rng, i) for i in range(1, 40)],
        "customer_master": [_random_customer(rng, i) for i in range(1, 150)],
        "audit_reports": _make_audit_reports(),
        "saved_filters": _make_saved_filters(),
        "reason_actions": [
            {"return_reason": reason, "action_text": f"Mend {reason}"}
            for reason in REASONS[:2]
        ],
    }
    for name, rows in tables.items():
        schema = pq.ParquetDataset(f"{data_folder('sf0.001')}/{name}.parquet").schema
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _random_skewed_key(rng: random.Random, num_keys: int) -> int:
    return 0 if rng.random() < 1 / 3 else rng.randrange(num_keys)


def _random_order(rng: random.Random) -> dict:
    month = rng.choice(
        [
            (2023, 12),
            (2024, 1),
            (2024, 2),
            (2024, 6),
            (2024, 7),
            (2024, 11),
            (2025, 9),
            (2025, 10),
        ]
    )
    product_key = _random_skewed_key(rng, 8)
    returned = rng.random() < 0.2
    return {
        "order_date": date(*month, 1) + timedelta(rng.choice([-1, 0, 1, 14])),
        "customer_id": f"C{_random_skewed_key(rng, 200)}",
        "customer_region": rng.choice(REGIONS),
        "product_id": f"P{product_key}",
        "product_name": rng.choice(
            [f'Thing, {product_key}"', f"#{product_key} "] * 8 + [None]
        ),
        "category": (
            CATEGORIES[product_key] if rng.random() < 0.9 else rng.choice(CATEGORIES)
        ),
        "quantity": rng.choice([0, 1, 1, 3]),
        "unit_price": rng.choice(PRICES[:-1] * 20 + PRICES),
        "unit_cost": rng.choice(["0.00", "5.03", "10.05", "40.00"]),
        "discount_pct": rng.choice(["0", "10", "20", "25", "33.33", "50", "100"]),
        "returned": returned,
        "return_reason": (
            rng.choice(REASONS) if returned or rng.random() < 0.1 else None
        ),
    }


def _random_export_row(rng: random.Random, line_no: int, num_orders: int) -> dict:
    received_at = datetime(2025, 10, 1) + timedelta(
        hours=3 * rng.randrange(num_orders), microseconds=rng.choice([0, 0, 1])
    )
    values = {
        **_random_order(rng),
        "order_id": f"O{_random_skewed_key(rng, 2 * num_orders):04}",
        "received_at": str(received_at),
    }
    values |= {
        column: rng.choice(invalid)
        for column, invalid in INVALID_VALUES.items()
        if rng.random() < 0.12
    }
    return export_row(
        line_no,
        **values | ({"unit_price": None} if values["category"] == "Priceless" else {}),
    )


def _notices(rng: random.Random, booked_orders: list[dict]) -> list[dict]:
    rows = []
    for notice_id in range(300):
        order = booked_orders[_random_skewed_key(rng, len(booked_orders))]
        notice_date = order["order_date"] + timedelta(rng.choice([-1, 0, 0, 5, 30, 31]))
        timestamp = rng.choice(
            [f"{notice_date} 00:00", f"{notice_date} 23:59:59.999999"] * 5 + [None]
        )
        order_id = rng.choice([order["order_id"]] * 10 + [None, "unheard of"])
        rows += [
            notice_row(notice_id, order_id, timestamp, rng.choice(REASONS))
        ] * rng.choice([1, 1, 3])
    return rows


def _random_product(rng: random.Random, product_key: int) -> dict:
    return {
        "product_id": f"P{product_key}",
        "product_name": rng.choice(["Thing", None]),
        "category": rng.choice(CATEGORIES),
        "unit_price": rng.choice([Decimal("10.05"), None]),
        "unit_cost": rng.choice([Decimal("5.03"), None]),
        "base_return_rate": rng.choice([0.01, 0.3, float("nan"), None, None]),
        "popularity": rng.choice([0.0, 2.0, 2.0, float("nan"), None]),
    }


def _random_customer(rng: random.Random, customer_key: int) -> dict:
    weight = (
        "9000.00"
        if customer_key == 9
        else rng.choice(["0.01", "0.07", "0.07", "3.00", "0.00", "-1.00", None])
    )
    region = rng.choice([*REGIONS, None])
    return {
        "customer_id": f"C{customer_key}",
        "home_region": region,
        "activity_weight": weight and Decimal(weight),
    }


def _make_audit_reports() -> list[dict]:
    valid_json = json.dumps(
        {"rows_in": 10, "duplicates_removed": 3, "rows_out": 7}, indent=2
    )
    texts = [
        valid_json,
        valid_json[:-2],
        valid_json + " x",
        None,
        "",
        "[]",
        "null",
        "{}",
        '{"rows_in": "10", "rows_out": 1.0}',
    ]
    return [
        {"run_id": i, "written_at": datetime(2025, 1, 1), "report_json": text}
        for i, text in enumerate(texts)
    ]


def _make_saved_filters() -> list[dict]:
    filters = [
        (None, None, None, None),
        (date(2024, 12, 31), date(2024, 1, 1), [], []),
        (date(2024, 1, 1), date(2024, 12, 31), None, []),
        (None, date(2024, 1, 31), [], None),
        (
            date(1900, 1, 1),
            date(2999, 1, 1),
            ["North", None, "North"],
            ["Kitchen", "all"],
        ),
        (None, None, [None], []),
        (date(2024, 3, 1), date(2024, 4, 30), [], []),
        (date(2030, 1, 1), None, [], []),
    ]
    columns = ("start_date", "end_date", "regions", "categories")
    return [
        {"filter_id": i, **dict(zip(columns, values))}
        for i, values in enumerate(filters, 1)
    ]
