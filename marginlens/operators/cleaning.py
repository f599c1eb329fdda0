"""Apply the cleaning rules in a fixed order and report audit metrics."""

from functools import cached_property
from itertools import product

from pyspark.sql import DataFrame

from marginlens.functions.money import to_dollars
from marginlens.operators.coercion import PARSE_ERROR_COLUMNS
from marginlens.operators.features import with_amounts
from marginlens.operators.frames import aggregate, join_summary, with_columns
from marginlens.operators.imputation import PriceFill, RegionFill, valid_price
from marginlens.operators.screening import (
    ID_COLUMNS,
    validate_and_deduplicate,
    validate_and_deduplicate_staged,
    filter_valid_orders,
)
from marginlens.schema import ORDER_COLUMNS
from marginlens.session import run_concurrently
from marginlens.settings import PRICE_STRATEGIES, REGION_STRATEGIES, CleaningSettings
from marginlens.sources.scratch import checkpointed, stage_as_parquet

# Default for returned orders with no return reason.
UNKNOWN_REASON = "Unknown"


def select_rule_columns(typed: DataFrame) -> DataFrame:
    """Select only the columns the rules use, for runs that do not need the long product names."""
    return typed.selectExpr(
        "line_no", *(name for name in ORDER_COLUMNS if name != "product_name")
    )


def apply_row_repairs(
    orders: DataFrame, settings: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Apply row-level repairs to quantities, out-of-range prices, return reasons and discounts."""
    return with_columns(
        orders,
        quantity=f"bigint({'abs(quantity)' if settings.fix_negative_quantities else 'quantity'})",
        quantity_adjusted="quantity < 0",
        unit_price=valid_price(settings),
        return_reason=f"if(returned, coalesce(return_reason, '{UNKNOWN_REASON}'), return_reason)",
        discount_pct="least(greatest(coalesce(discount_pct, 0D), 0D), 100D)",
    )


class Cleaning:
    """A single cleaning run over typed rows.

    The export is parsed once into a staging table. One scan of that table computes price frequencies
    and all audit counters; another counts each customer's regions. Both scans run lazily.
    """

    def __init__(
        self, typed: DataFrame, settings: CleaningSettings = CleaningSettings()
    ) -> None:
        self.settings = settings
        self._unreadable = [
            name for name in PARSE_ERROR_COLUMNS.values() if name in typed.columns
        ]
        self._screened = validate_and_deduplicate_staged(
            typed, settings, self._unreadable
        )
        self._fills_prices = settings.missing_price_strategy != "drop"
        self._fills_regions = settings.missing_region_strategy != "drop"

    @cached_property
    def orders(self) -> DataFrame:
        """The cleaned orders, with repairs flagged in ``quantity_adjusted`` and ``unit_price_imputed``."""
        price_fill, region_fill = run_concurrently(
            self._mended.sparkSession, lambda: self._prices, lambda: self._regions
        )
        orders = (
            region_fill.apply(self._mended)
            if region_fill
            else self._mended.filter("customer_region IS NOT NULL")
        )
        orders = with_columns(orders, unit_price_imputed="unit_price IS NULL")
        return price_fill.apply(orders).drop("_price_source") if price_fill else orders

    @cached_property
    def report(self) -> DataFrame:
        """Rows dropped or repaired by each rule as ``(metric, n)``, excluding rows dropped by earlier rules."""
        totals = self._totals(
            self._tally.drop("category", "unit_price", "n", *self._unreadable)
        )
        region_counters = {
            "regions_filled_by_customer_mode": "sum(unplaced) FILTER (WHERE usual_region IS NOT NULL)",
            "regions_filled_by_global_mode": "sum(unplaced) FILTER (WHERE usual_region IS NULL)",
        }
        if self._regions:
            totals = join_summary(
                totals, aggregate(self._regions.customers, **region_counters)
            )
        else:
            totals = with_columns(totals, **dict.fromkeys(region_counters, "0L"))
        return checkpointed(totals.unpivot([], None, "metric", "n").fillna(0))

    def counters(self) -> dict[str, int]:
        """Return the report as a dictionary."""
        return dict(self.report.collect())

    def unreadable(self) -> dict[str, int]:
        """Return parse error counts per column over all input rows. Requires ``with_parse_error_counts``."""
        return dict(
            zip(
                PARSE_ERROR_COLUMNS,
                self._totals(self._tally.select(*PARSE_ERROR_COLUMNS.values())).first(),
                strict=True,
            )
        )

    @staticmethod
    def _totals(counts: DataFrame) -> DataFrame:
        return aggregate(
            counts, **{name: f"coalesce(sum({name}), 0)" for name in counts.columns}
        )

    @cached_property
    def _tally(self) -> DataFrame:
        """Audit counters and order count ``n``, grouped by valid price and, for category medians, by category."""
        price_missing = f"{valid_price(self.settings)} IS NULL"
        is_valid = "_rejected IS NULL"
        price_filter = (
            is_valid if self._fills_prices else f"{is_valid} AND NOT {price_missing}"
        )
        output_filter = (
            price_filter
            if self._fills_regions
            else f"{price_filter} AND customer_region IS NOT NULL"
        )
        counters = {
            "n": f"count_if({is_valid})",
            "rows_in": "sum(_copies)",
            "rows_dropped_unrecoverable": "sum(_copies) FILTER (WHERE _rejected = 'unrecoverable')",
            "rows_dropped_bad_dates": "sum(_copies) FILTER (WHERE _rejected = 'bad_date')",
            "duplicates_removed": f"sum(_copies - 1) FILTER (WHERE {is_valid})",
            "negative_quantities_fixed": f"count_if({is_valid} AND quantity < 0)",
            "prices_out_of_range_reset": f"count_if({is_valid} AND unit_price IS NOT NULL AND {price_missing})",
            "return_reasons_filled_unknown": f"count_if({output_filter} AND returned AND return_reason IS NULL)",
            "discounts_filled_or_clipped": f"count_if({output_filter} AND (discount_pct BETWEEN 0 AND 100) IS NOT TRUE)",
            "rows_out": f"count_if({output_filter})",
            **{name: f"sum({name})" for name in self._unreadable},
        }
        price_counter = (
            "prices_imputed" if self._fills_prices else "rows_dropped_missing_price"
        )
        counters[price_counter] = f"count_if({is_valid} AND {price_missing})"
        if not self._fills_regions:
            counters["rows_dropped_missing_region"] = (
                f"count_if({price_filter} AND customer_region IS NULL)"
            )
        keys = (
            ["category", "_price"]
            if self.settings.missing_price_strategy == "category_median"
            else ["_price"]
        )
        counts = aggregate(
            with_columns(self._screened, _price=valid_price(self.settings)),
            keys,
            **counters,
        )
        return checkpointed(counts.withColumnRenamed("_price", "unit_price"))

    @cached_property
    def _mended(self) -> DataFrame:
        orders = apply_row_repairs(
            filter_valid_orders(self._screened).drop(*self._unreadable), self.settings
        )
        return orders if self._fills_prices else orders.filter("unit_price IS NOT NULL")

    @cached_property
    def _prices(self) -> PriceFill | None:
        if self.settings.missing_price_strategy == "category_median":
            return PriceFill.category_medians(self._tally.filter("n > 0"), "n")
        return (
            PriceFill.overall_median(self._tally.filter("n > 0"), "n")
            if self._fills_prices
            else None
        )

    @cached_property
    def _regions(self) -> RegionFill | None:
        return RegionFill.learn(self._mended) if self._fills_regions else None


def compare_strategies(
    typed: DataFrame, settings: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Compare row counts and net revenue for all six price/region strategy pairs without rerunning the cleaning."""
    orders = stage_as_parquet(
        apply_row_repairs(
            filter_valid_orders(
                validate_and_deduplicate(select_rule_columns(typed), settings)
            ),
            settings,
        ).drop(*ID_COLUMNS)
    )
    overall_fill, category_fill = run_concurrently(
        orders.sparkSession,
        lambda: PriceFill.overall_median(orders),
        lambda: PriceFill.category_medians(orders),
    )
    imputed = overall_fill.apply(with_columns(orders, given="unit_price"))
    imputed = category_fill.apply(
        with_columns(imputed, median="unit_price", unit_price="given")
    )
    variants = imputed.selectExpr(
        "* EXCEPT (unit_price)",
        "stack(3, 'median', median, 'category_median', unit_price, 'drop', given) AS (strategy, unit_price)",
    ).filter("strategy != 'drop' OR given IS NOT NULL")

    def summary_expr(price_strategy: str, region_strategy: str) -> str:
        output_filter = f"strategy = '{price_strategy}'" + (
            " AND customer_region IS NOT NULL" if region_strategy == "drop" else ""
        )
        return f"""struct(
            '{price_strategy}' AS price_strategy,
            '{region_strategy}' AS region_strategy,
            count_if({output_filter}) AS rows_out,
            count_if({output_filter} AND given IS NULL) AS imputed_orders,
            count_if({output_filter} AND unit_cost > unit_price) AS cost_above_price,
            {to_dollars(f"coalesce(sum(if({output_filter} AND NOT returned, gross_cents, 0)), 0)")} AS net_revenue)"""

    summaries = ", ".join(
        summary_expr(*pair) for pair in product(PRICE_STRATEGIES, REGION_STRATEGIES)
    )
    return with_amounts(variants, "gross_cents").selectExpr(
        f"inline(array({summaries}))"
    )
