"""Match return notices to orders, regardless of which arrives first."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from marginlens.functions.money import to_dollars
from marginlens.operators.features import with_amounts
from marginlens.operators.frames import union_by_name
from marginlens.operators.lookup import lookup
from marginlens.session import run_concurrently
from marginlens.sources.change_log import ChangeLog
from marginlens.sources.scratch import releasing_staged, stage_as_parquet
from marginlens.streaming.runner import StreamJob

_MATCH_SCHEMA = """
    notice_id bigint, order_id string, product_id string, days_to_return int, already_booked boolean,
    return_reason string, refund double"""


class ReturnMatcher(StreamJob):
    """Stores each notice that falls within its order's return period exactly once, with the refund amount.

    A stream-stream join without a watermark would keep every order in executor state indefinitely, and send
    all notices for a hot order to one task. Instead, both sides are persisted in tables, and a match is written
    by the micro-batch in which its second side arrives. Stored rows are filtered to the batch's IDs before any shuffle.
    """

    def __init__(
        self, orders: DataFrame, notices: DataFrame, folder: str, return_days: int = 30
    ) -> None:
        sale_events = with_amounts(orders, "gross_cents").selectExpr(
            f"struct(order_id, order_date, product_id, returned, {to_dollars('gross_cents')} AS refund) AS sale"
        )
        notice_events = notices.filter(
            "order_id IS NOT NULL AND returned_at IS NOT NULL"
        ).selectExpr(
            "struct(notice_id, order_id, date(returned_at) AS returned_on, return_reason) AS notice"
        )
        super().__init__(
            sale_events.unionByName(notice_events, allowMissingColumns=True), folder
        )
        self.return_days = return_days
        self._orders = ChangeLog(
            self.spark,
            f"{folder}/orders",
            sale_events.schema["sale"].dataType,
            "order_date",
        )
        self._notices = ChangeLog(
            self.spark,
            f"{folder}/notices",
            notice_events.schema["notice"].dataType,
            "returned_on",
        )
        self._matches = ChangeLog(
            self.spark,
            f"{folder}/matches",
            StructType.fromDDL(_MATCH_SCHEMA),
            "notice_id",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with releasing_staged(self.spark):
            orders, notices = run_concurrently(
                self.spark,
                lambda: stage_as_parquet(
                    batch_df.filter("sale IS NOT NULL").select("sale.*")
                ),
                lambda: self._unseen(
                    stage_as_parquet(
                        batch_df.filter("notice IS NOT NULL")
                        .select("notice.*")
                        .distinct()
                    ),
                    batch_id,
                ),
            )
            cross_batch_matches = (
                self._match_with_earlier(notices, orders, batch_id)
                if batch_id > 0
                else []
            )
            run_concurrently(
                self.spark,
                lambda: self._orders.add(orders, batch_id),
                lambda: self._notices.add(notices, batch_id),
                lambda: self._matches.add(
                    union_by_name([self._match(notices, orders), *cross_batch_matches]),
                    batch_id,
                ),
            )

    def result(self) -> DataFrame:
        return self._matches.read()

    def _unseen(self, notices: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate notices against earlier batches. Duplicates share a date, which enables Parquet data skipping."""
        if batch_id == 0:
            return notices
        stored_notices = self._notices.read(batch_id).filter(
            col("returned_on").between(*_get_date_bounds(notices, "returned_on"))
        )
        duplicate_ids = lookup(
            stored_notices.select("notice_id"),
            notices.select("notice_id"),
            "notice_id",
            "left_semi",
            "notice_id",
        )
        return stage_as_parquet(notices.join(duplicate_ids, "notice_id", "left_anti"))

    def _match_with_earlier(
        self, notices: DataFrame, orders: DataFrame, batch_id: int
    ) -> list[DataFrame]:
        """Match new rows against those from earlier batches. The date filters let Parquet skip most of the history."""
        min_order_date, max_order_date = _get_date_bounds(orders, "order_date")
        min_return_date, max_return_date = _get_date_bounds(notices, "returned_on")
        candidate_notices = self._notices.read(batch_id).filter(
            col("returned_on").between(
                min_order_date, max_order_date + self.return_days
            )
        )
        candidate_orders = self._orders.read(batch_id).filter(
            col("order_date").between(
                min_return_date - self.return_days, max_return_date
            )
        )
        matched_orders = stage_as_parquet(
            lookup(
                candidate_orders,
                notices.select("order_id").distinct(),
                "order_id",
                "left_semi",
            )
        )
        return [
            self._match(candidate_notices, orders),
            self._match(notices, matched_orders),
        ]

    def _match(self, notices: DataFrame, orders: DataFrame) -> DataFrame:
        joined_df = lookup(
            notices, orders, "order_id", "inner", spread_by="notice_id"
        ).selectExpr(
            "notice_id",
            "order_id",
            "product_id",
            "datediff(returned_on, order_date) AS days_to_return",
            "returned AS already_booked",
            "return_reason",
            "refund",
        )
        return joined_df.filter(f"days_to_return BETWEEN 0 AND {self.return_days}")


def _get_date_bounds(df: DataFrame, date_column: str) -> list[Column]:
    return [
        lit(bound).cast("date")
        for bound in df.select(F.min(date_column), F.max(date_column)).first()
    ]
