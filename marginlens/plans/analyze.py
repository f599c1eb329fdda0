"""The analysis stage: builds KPIs, scorecards, ranked findings and the memo from stored orders."""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from marginlens.operators import metrics
from marginlens.operators.findings import monthly_drops
from marginlens.operators.ledger import CELL_KEYS, SUMMARY_KEYS, Ledger
from marginlens.operators.segments import compute_segment_mix
from marginlens.operators.views import View, slice_by_saved_views
from marginlens.operators.wording import explained_insights
from marginlens.plans.layout import OutputLayout
from marginlens.schema import ANALYSIS_COLUMNS, ORDER_COLUMNS, require_table
from marginlens.session import run_concurrently
from marginlens.settings import Settings
from marginlens.sources import files
from marginlens.sources.fact_table import read_cleaning_report
from marginlens.sources.scratch import in_one_partition_if_small
from marginlens.sources.tables import store

log = logging.getLogger(__name__)

ANALYSIS_TABLES = (
    "insights",
    "kpis",
    "monthly",
    "drops",
    "categories",
    "regions",
    "return_drivers",
    "segments",
)


@dataclass(frozen=True)
class Analysis:
    """The output tables of an analysis, all derived from one summarised ledger so that they are consistent."""

    ledger: Ledger
    settings: Settings = Settings()
    remedies: DataFrame | None = None

    @property
    def insights(self) -> DataFrame:
        return explained_insights(self.ledger, self.settings, self.remedies)

    @property
    def kpis(self) -> DataFrame:
        return metrics.kpis(self.ledger).filter("orders > 0")

    @property
    def monthly(self) -> DataFrame:
        return metrics.monthly_scorecard(self.ledger)

    @property
    def drops(self) -> DataFrame:
        return monthly_drops(self.ledger, self.settings.analysis)

    @property
    def categories(self) -> DataFrame:
        return metrics.category_scorecard(self.ledger, self.settings.analysis)

    @property
    def regions(self) -> DataFrame:
        return metrics.region_scorecard(self.ledger)

    @property
    def return_drivers(self) -> DataFrame:
        return metrics.watchlist(self.ledger, self.settings.analysis)

    @property
    def segments(self) -> DataFrame:
        return compute_segment_mix(self.ledger, self.settings.segmentation)

    def write(self, layout: OutputLayout) -> dict[str, DataFrame]:
        """Overwrite all tables and return the stored DataFrames by name. All are empty if there are no orders.

        Also writes a JSON metadata file with the settings and, if readable, the run's cleaning report.
        """
        spark = self.ledger.entries.sparkSession

        def write_table(name: str) -> DataFrame:
            return store(getattr(self, name), layout.analysis_table(name))

        jobs = (partial(write_table, name) for name in ANALYSIS_TABLES)
        tables = dict(zip(ANALYSIS_TABLES, run_concurrently(spark, *jobs)))
        report = read_cleaning_report(spark, layout.cleaning_report)
        files.write_json(
            spark,
            layout.analysis_note,
            {"settings": asdict(self.settings), "cleaning_report": report},
        )
        return tables


def build_validated_ledger(orders: DataFrame, view: View = View()) -> Ledger:
    """Build a ledger for ``view`` from typed orders or a fact table. Fails if empty or missing required columns."""
    required_columns = (
        ANALYSIS_COLUMNS if "gross_revenue" in orders.columns else ORDER_COLUMNS
    )
    ledger = Ledger.of(require_table(orders, required_columns, "the order table"))
    if view != View():
        ledger = view.cut(ledger)
        require_table(ledger.entries, (), str(view))
    return ledger


def analyze(
    orders: DataFrame,
    settings: Settings = Settings(),
    remedies: DataFrame | None = None,
    view: View = View(),
) -> Analysis:
    """Analyse all orders, or only those in ``view``. Fails if the view matches no orders."""
    return Analysis(
        build_validated_ledger(orders, view).summarised(), settings, remedies
    )


def materialise_summaries(
    facts: DataFrame, layout: OutputLayout, view: View = View(), reuse: bool = False
) -> Ledger:
    """Write a stored fact table's summaries to the analysis directory and return a ledger backed by them.

    With ``reuse``, the summaries are not recomputed if they were built from the same input files and view.
    """
    spark = facts.sparkSession
    marker_path = layout.summary("source")
    fingerprint = hashlib.sha256(
        repr((sorted(facts.inputFiles()), view)).encode()
    ).hexdigest()
    ledger = build_validated_ledger(facts, view)
    totals_by_path = {
        layout.summary(name): ledger.totals(*keys)
        for name, keys in SUMMARY_KEYS.items()
    }
    if not (
        reuse
        and files.exists(spark, marker_path)
        and files.read_text(spark, marker_path) == fingerprint
    ):
        files.write_text(spark, marker_path, "")
        run_concurrently(
            spark, *(partial(store, df, path) for path, df in totals_by_path.items())
        )
        files.write_text(spark, marker_path, fingerprint)
    summaries = (
        spark.read.schema(df.schema).parquet(path)
        for path, df in totals_by_path.items()
    )
    return replace(ledger, summaries=tuple(map(in_one_partition_if_small, summaries)))


def build_saved_view_ledger(
    orders: DataFrame,
    saved_views: DataFrame,
    extra_groupings: Sequence[tuple[str, ...]] = (),
) -> Ledger:
    """Build a ledger sliced by saved view and summarised by cell and ``extra_groupings``. Logs empty views."""
    ledger = slice_by_saved_views(
        build_validated_ledger(orders), saved_views
    ).summarised([CELL_KEYS, *extra_groupings])
    empty_views = saved_views.select("filter_id").subtract(
        ledger.having().select("filter_id")
    )
    for view in empty_views.toLocalIterator():
        log.warning("Saved view %s has no orders", view.filter_id)
    return ledger
