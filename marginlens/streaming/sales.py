"""Revenue, return alerts and customer profiles over a stream of typed orders."""

from pyspark.sql import DataFrame

from marginlens.operators.frames import with_columns
from marginlens.operators.ledger import Ledger, metric_select_exprs, roll_up
from marginlens.operators.metrics import has_high_returns
from marginlens.operators.running import top
from marginlens.operators.segments import select_profile_columns, assign_segments
from marginlens.settings import AnalysisSettings, SegmentSettings
from marginlens.sources.change_log import ChangeLog
from marginlens.streaming.runner import RunningTotals, StreamJob

WINDOW_WEEKS = 4


class DailyRevenue(RunningTotals):
    """Aggregates revenue, profit and returns by order date and region."""

    def __init__(self, orders: DataFrame, folder: str) -> None:
        keys = ("order_date", "customer_region")
        daily_totals = (
            Ledger.of(orders)
            .totals(*keys)
            .selectExpr(
                *metric_select_exprs(
                    *keys,
                    "orders",
                    "returned_orders",
                    "gross_revenue",
                    "net_revenue",
                    "net_profit",
                    "returns_cost",
                )
            )
        )
        super().__init__(daily_totals, folder, keys, "year(order_date)")


class ReturnAlerts(RunningTotals):
    """Computes each category's return rate and alert flag over four-week sliding windows that start every Monday."""

    def __init__(
        self,
        orders: DataFrame,
        folder: str,
        settings: AnalysisSettings = AnalysisSettings(),
    ) -> None:
        keys = ("window_start", "category")
        window_starts = ", ".join(
            f"trunc(order_date, 'week') - {7 * weeks}" for weeks in range(WINDOW_WEEKS)
        )
        entries = Ledger.of(orders.filter("category IS NOT NULL")).entries
        window_totals = roll_up(
            with_columns(entries, window_start=f"explode(array({window_starts}))"),
            *keys,
        ).selectExpr(
            *metric_select_exprs(
                *keys, "orders", "returned_orders", "return_rate_pct", "returns_cost"
            ),
            f"orders >= {settings.min_category_volume} AND {has_high_returns(settings)} AS alert",
        )
        super().__init__(window_totals, folder, keys, "year(window_start)")


class CustomerProfiles(StreamJob):
    """Tracks each customer's first and last order, order count and value. Each batch writes only changed profiles.

    Segments are assigned at read time, so an inactive customer can change segment without any update to their rows.
    """

    output_mode = "update"

    def __init__(
        self,
        orders: DataFrame,
        folder: str,
        settings: SegmentSettings = SegmentSettings(),
    ) -> None:
        profiles = Ledger.of(orders).totals("customer_id")
        super().__init__(
            profiles.select(
                "customer_id", "first_order", "last_order", "orders", "net_cents"
            ),
            folder,
        )
        self.table = ChangeLog(
            self.spark,
            f"{folder}/table",
            self.stream.schema,
            "customer_id",
            _get_latest_profiles,
        )
        self.settings = settings

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        profiles = self.table.read()
        return select_profile_columns(
            assign_segments(profiles, profiles, self.settings)
        )


def _get_latest_profiles(versions: DataFrame) -> DataFrame:
    """Return each customer's latest profile. Orders are append-only, so it is the one with the highest order count."""
    return top(versions, ["-orders"], 1, "place", ["customer_id"]).drop("place")
