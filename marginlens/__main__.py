"""CLI entry point: ``python -m marginlens --export EXPORT --out FOLDER``."""

import argparse
import sys
from collections.abc import Sequence
from datetime import date

from marginlens.console import run_command
from marginlens.operators.views import View
from marginlens.plans.layout import OutputLayout
from marginlens.plans.stages import STAGES, Run, run_stages, select_stages
from marginlens.session import build_session
from marginlens.settings import Settings


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected stages. Return exit code 0 only if all of them complete."""
    parser = argparse.ArgumentParser(
        prog="marginlens", description="From a raw order export to ranked actions."
    )
    parser.add_argument(
        "--out",
        required=True,
        help="folder for the fact table, analysis, memo and chart tables",
    )
    parser.add_argument(
        "--export",
        help="CSV file, folder or glob, or a *.parquet copy; needed by 'process'",
    )
    parser.add_argument(
        "--remedies", help="Parquet table with an action_text for each return_reason"
    )
    parser.add_argument(
        "--settings",
        help="TOML file with [cleaning], [segmentation] and [analysis] tables",
    )
    parser.add_argument(
        "--stages",
        default=",".join(STAGES),
        help="comma-separated subset of: %(default)s",
    )
    parser.add_argument(
        "--dry-run", action="store_true", help="report the plan and write nothing"
    )
    view_group = parser.add_argument_group(
        "view", "limit the analysis and the charts to some of the stored orders"
    )
    view_group.add_argument(
        "--start", type=date.fromisoformat, help="first day, as 2024-01-31"
    )
    view_group.add_argument(
        "--end", type=date.fromisoformat, help="last day; one date alone means that day"
    )
    view_group.add_argument(
        "--region", action="append", default=[], help="may be given several times"
    )
    view_group.add_argument(
        "--category", action="append", default=[], help="may be given several times"
    )
    return run_command(_run, parser.parse_args(argv))


def _run(arguments: argparse.Namespace) -> None:
    stages = select_stages(arguments.stages.replace(",", " ").split())
    settings = (
        Settings.from_toml(arguments.settings) if arguments.settings else Settings()
    )
    view = View(
        arguments.start,
        arguments.end,
        tuple(arguments.region),
        tuple(arguments.category),
    )
    run = Run(
        OutputLayout(arguments.out),
        arguments.export,
        arguments.remedies,
        settings,
        view,
    )
    for stage, status in run_stages(
        build_session(), run, stages, arguments.dry_run
    ).items():
        print(f"{stage}: {status}")


if __name__ == "__main__":
    sys.exit(main())
