"""Test each cleaning rule, its counter, and the downstream data quality checks."""

import pytest

from marginlens.errors import DataQualityError, SchemaError
from marginlens.operators.cleaning import Cleaning, compare_strategies
from marginlens.operators.coercion import cast_orders
from marginlens.operators.quality import assert_quality, check_quality
from marginlens.operators.screening import get_rejected_rows
from marginlens.schema import check_export
from marginlens.settings import CleaningSettings
from tests.rows import export, collect_by_key


def clean(spark, rows, **settings):
    return Cleaning(cast_orders(export(spark, *rows)), CleaningSettings(**settings))


def get_nonzero_counters(cleaning):
    """Return the cleaning counters with nonzero values."""
    return {name: count for name, count in cleaning.counters().items() if count}


def test_check_export_rejects_empty_input_and_missing_columns(spark):
    with pytest.raises(SchemaError, match="no rows"):
        check_export(export(spark))
    with pytest.raises(SchemaError, match="category, returned"):
        check_export(export(spark, {}).drop("returned", "category"))


def test_extra_columns_are_kept_with_a_warning(spark, caplog):
    extra_columns = [
        "gift.wrap?",
        "copies",
        "reject_reason",
        "price_source",
        "original",
    ]
    raw_df = export(spark, {}).selectExpr(
        "*", *(f"'yes' AS `{name}`" for name in extra_columns)
    )
    cleaned_row = Cleaning(cast_orders(check_export(raw_df))).orders.first()
    assert [cleaned_row[name] for name in extra_columns] == ["yes"] * len(extra_columns)
    assert "gift.wrap?" in caplog.text


def test_deduplication_keeps_first_valid_row_per_order(spark):
    rows = [
        {"order_id": "A", "line_no": 9, "quantity": 3},
        {"order_id": "A", "line_no": 5, "quantity": 2},
        {"order_id": "A", "line_no": 2, "order_date": "soon"},
        {"order_id": "A", "line_no": 1, "order_date": "soon", "unit_cost": None},
    ]
    cleaning = clean(spark, rows)
    assert collect_by_key(cleaning.orders, "line_no", "quantity") == {5: 2}
    assert get_nonzero_counters(cleaning) == {
        "rows_in": 4,
        "rows_dropped_unrecoverable": 1,
        "rows_dropped_bad_dates": 1,
        "duplicates_removed": 1,
        "rows_out": 1,
    }
    assert collect_by_key(
        get_rejected_rows(export(spark, *rows)),
        "line_no",
        "reject_reason",
        "kept_line_no",
        "order_date",
    ) == {
        1: ("unrecoverable", None, "soon"),
        2: ("bad_date", None, "soon"),
        9: ("duplicate", 5, "2024-01-05"),
    }


@pytest.mark.parametrize(("fix", "first"), [(True, 2), (False, -2)])
def test_negative_quantities_are_flagged_whether_or_not_they_are_fixed(
    spark, fix, first
):
    cleaning = clean(
        spark,
        [{"quantity": value} for value in (-2.7, -0.5, 3)],
        fix_negative_quantities=fix,
    )
    actual = collect_by_key(cleaning.orders, "line_no", "quantity", "quantity_adjusted")
    assert actual == {1: (first, True), 2: (0, True), 3: (3, False)}
    assert cleaning.counters()["negative_quantities_fixed"] == 2
    assert_quality(cleaning.orders, cleaning.settings)


def test_missing_and_out_of_range_prices_are_imputed_with_median(spark):
    cleaning = clean(
        spark,
        [
            {"unit_price": price}
            for price in (0.01, 33.54, 33.56, 100000, None, 0, 999999.99)
        ],
    )
    assert collect_by_key(
        cleaning.orders.filter("unit_price_imputed"), "line_no", "unit_price"
    ) == {5: 33.55, 6: 33.55, 7: 33.55}
    assert get_nonzero_counters(cleaning) == {
        "rows_in": 7,
        "prices_out_of_range_reset": 2,
        "prices_imputed": 3,
        "rows_out": 7,
    }


def test_global_median_is_computed_after_category_imputation(spark):
    prices = {
        "Toys": (10, 20, None, None),
        "Audio": (100, 300, None),
        "Rare": (None,),
        None: (None,),
    }
    rows = [
        {"category": category, "unit_price": price}
        for category in prices
        for price in prices[category]
    ]
    imputed_df = clean(
        spark, rows, missing_price_strategy="category_median"
    ).orders.filter("unit_price_imputed")
    assert collect_by_key(imputed_df, "category", "unit_price") == {
        "Toys": 15,
        "Audio": 200,
        "Rare": 20,
        None: 20,
    }


def test_missing_regions_are_imputed_with_customer_mode_then_global_mode(spark):
    regions = {
        "mover": ("West", "South", None, None, None),
        "local": ("North",) * 3,
        "stranger": (None,),
    }
    rows = [
        {"customer_id": customer, "customer_region": region}
        for customer in regions
        for region in regions[customer]
    ]
    cleaning = clean(spark, rows)
    actual = collect_by_key(cleaning.orders, "line_no", "customer_region")
    assert (actual[1], actual[3], actual[9]) == ("West", "South", "South")
    assert cleaning.counters()["regions_filled_by_customer_mode"] == 3
    assert cleaning.counters()["regions_filled_by_global_mode"] == 1


def test_dropped_rows_are_counted_under_first_matching_rule(spark):
    rows = [
        {},
        {"unit_price": 0, "customer_region": None, "quantity": -1},
        {"customer_region": "", "discount_pct": 120},
    ]
    cleaning = clean(
        spark, rows, missing_price_strategy="drop", missing_region_strategy="drop"
    )
    assert collect_by_key(cleaning.orders, "line_no", "unit_price_imputed") == {
        1: False
    }
    assert get_nonzero_counters(cleaning) == {
        "rows_in": 3,
        "negative_quantities_fixed": 1,
        "prices_out_of_range_reset": 1,
        "rows_dropped_missing_price": 1,
        "rows_dropped_missing_region": 1,
        "rows_out": 1,
    }


def test_fills_missing_return_reasons_and_fills_or_clips_discounts(spark):
    rows = [
        {"discount_pct": None},
        {"discount_pct": 150, "returned": "TRUE", "return_reason": "Late"},
        {"discount_pct": -5, "returned": "1"},
        {"discount_pct": 100, "returned": "maybe", "return_reason": "Stray"},
    ]
    cleaning = clean(spark, rows)
    actual = collect_by_key(
        cleaning.orders, "line_no", "discount_pct", "returned", "return_reason"
    )
    assert actual == {
        1: (0, False, None),
        2: (100, True, "Late"),
        3: (0, True, "Unknown"),
        4: (100, False, "Stray"),
    }
    assert cleaning.counters()["discounts_filled_or_clipped"] == 3
    assert cleaning.counters()["return_reasons_filled_unknown"] == 1


def test_nulls_remain_without_values_to_impute_from(spark):
    cleaned_df = clean(spark, [{"unit_price": None, "customer_region": None}]).orders
    assert collect_by_key(cleaned_df, "line_no", "unit_price", "customer_region") == {
        1: (None, None)
    }
    with pytest.raises(
        DataQualityError, match=r"missing_price \(1\), missing_region \(1\)"
    ):
        assert_quality(cleaned_df)


def test_quality_check_reports_all_violations(spark):
    rows = [
        {"order_id": None, "order_date": None},
        {"order_id": None, "quantity": -1, "unit_price": 0, "returned": 1},
    ]
    with pytest.raises(DataQualityError) as exc_info:
        assert_quality(cast_orders(export(spark, *rows)))
    for check in (
        "invalid_date",
        "duplicate_order_id",
        "negative_quantity",
        "price_out_of_range",
        "without_reason",
    ):
        assert f"{check} (1)" in str(exc_info.value)


def test_quality_check_requires_boolean_returned_column(spark):
    orders_df = cast_orders(export(spark, {})).selectExpr(
        "* EXCEPT (returned)", "'no' AS returned"
    )
    assert collect_by_key(
        check_quality(orders_df).filter("NOT passed"), "check_name", "violations"
    ) == {"returned_not_boolean": 1}


def test_handles_export_with_no_valid_rows(spark):
    cleaning = clean(spark, [{"order_id": None}])
    assert collect_by_key(
        check_quality(cleaning.orders).filter("NOT passed"), "check_name", "violations"
    ) == {"no_rows": 1}
    assert len(cleaning.counters()) == 12
    strategy_results = compare_strategies(
        cast_orders(export(spark, {"order_id": None}))
    ).collect()
    assert [tuple(row[2:]) for row in strategy_results] == [(0, 0, 0, 0.0)] * 6
