"""Orchestration of the process, analyze and charts stages, which exchange data only through stored files.

Any subset of stages can be run, so an interrupted run can resume from the stage where it stopped.
"""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from marginlens.errors import MarginLensError, SettingsError
from marginlens.operators.views import View
from marginlens.plans.analyze import ANALYSIS_TABLES, Analysis, materialise_summaries
from marginlens.plans.charts import CHARTS, write_charts
from marginlens.plans.layout import OutputLayout
from marginlens.plans.memo import write_memo
from marginlens.plans.process import process_export
from marginlens.settings import Settings
from marginlens.sources import files
from marginlens.sources.exports import read_export
from marginlens.sources.fact_table import read_facts
from marginlens.sources.scratch import releasing_staged

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """The paths and settings of a run.

    ``remedies`` is the path to a Parquet table of actions per return reason. ``view`` filters the analysis and charts.
    """

    layout: OutputLayout
    export: str | None = None
    remedies: str | None = None
    settings: Settings = Settings()
    view: View = View()


class StageResult(NamedTuple):
    """A stage's status and the output files used to verify that it completed."""

    outputs: list[str]
    status: str = "done"


class Stage(NamedTuple):
    """A pipeline stage: ``read`` returns its validated input, and ``write`` computes and writes its outputs."""

    read: Callable[[SparkSession, Run], DataFrame]
    write: Callable[[DataFrame, Run], StageResult]


def _read_export_input(spark: SparkSession, run: Run) -> DataFrame:
    if run.export is None:
        raise SettingsError("the 'process' stage needs the path of an order export")
    return read_export(spark, run.export)


def _read_facts_input(spark: SparkSession, run: Run) -> DataFrame:
    return read_facts(spark, run.layout.fact_table)


def _run_process_stage(export: DataFrame, run: Run) -> StageResult:
    process_export(export, run.layout, run.settings)
    return StageResult(
        [f"{run.layout.fact_table}/_SUCCESS", run.layout.cleaning_report]
    )


def _run_analyze_stage(facts: DataFrame, run: Run) -> StageResult:
    remedies = facts.sparkSession.read.parquet(run.remedies) if run.remedies else None
    tables = Analysis(
        materialise_summaries(facts, run.layout, run.view), run.settings, remedies
    ).write(run.layout)
    write_memo(tables, run.layout, run.settings.analysis)
    return StageResult(
        [
            *(
                f"{run.layout.analysis_table(name)}/_SUCCESS"
                for name in ANALYSIS_TABLES
            ),
            run.layout.memo,
        ]
    )


def _run_charts_stage(facts: DataFrame, run: Run) -> StageResult:
    written = write_charts(
        materialise_summaries(facts, run.layout, run.view, reuse=True),
        run.layout,
        run.settings,
    )
    failed = ", ".join(name for name in CHARTS if name not in written)
    outputs = [f"{run.layout.chart_table(name)}/_SUCCESS" for name in written]
    return StageResult(outputs, f"done, but failed: {failed}" if failed else "done")


STAGES = {
    "process": Stage(_read_export_input, _run_process_stage),
    "analyze": Stage(_read_facts_input, _run_analyze_stage),
    "charts": Stage(_read_facts_input, _run_charts_stage),
}


def select_stages(names: Iterable[str]) -> list[str]:
    """Validate the stage names and return them in execution order."""
    requested = set(names)
    if not requested or not requested <= STAGES.keys():
        raise SettingsError(
            f"stages must be among {', '.join(STAGES)}, not {sorted(requested - STAGES.keys())}"
        )
    return [name for name in STAGES if name in requested]


def run_stages(
    spark: SparkSession, run: Run, stages: Iterable[str] = STAGES, dry_run: bool = False
) -> dict[str, str]:
    """Run stages, stopping at the first failure, and return each one's status.

    A dry run writes nothing and reports whether each stage is ready to start.
    """
    selected = select_stages(stages)
    if dry_run:
        return {name: _check_readiness(spark, run, name, selected) for name in selected}
    return {name: _run_stage(spark, run, name) for name in selected}


def _run_stage(spark: SparkSession, run: Run, name: str) -> str:
    log.info("Starting stage %s", name)
    with releasing_staged(spark):
        result = STAGES[name].write(STAGES[name].read(spark, run), run)
    if missing_outputs := [
        path for path in result.outputs if not files.exists(spark, path)
    ]:
        raise MarginLensError(
            f"stage '{name}' ended without writing {', '.join(missing_outputs)}"
        )
    return result.status


def _check_readiness(
    spark: SparkSession, run: Run, name: str, selected: list[str]
) -> str:
    if name != "process" and "process" in selected:
        return "follows process"
    try:
        STAGES[name].read(spark, run)
    except MarginLensError as error:
        return f"blocked: {error}"
    return "ready"
