"""Command-line entry point: ``python -m marginlens.queries NAME --data FOLDER``."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from marginlens.console import run_command
from marginlens.queries.catalog import QUERIES
from marginlens.session import build_session
from marginlens.sources.tables import store


def main(argv: Sequence[str] | None = None) -> int:
    """Run one query and either write its result or show the first rows."""
    parser = argparse.ArgumentParser(
        prog="marginlens.queries", description="Run a query over the shop's tables."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder that holds the tables"
        )
        subparser.add_argument(
            "--out", help="folder for the result and whatever else the query stores"
        )
    return run_command(_run, parser.parse_args(argv))


def _run(arguments: argparse.Namespace) -> None:
    query = QUERIES[arguments.name]
    options = (
        {"out_dir": arguments.out}
        if "out_dir" in inspect.signature(query).parameters
        else {}
    )
    result = query(build_session(), arguments.data, **options)
    if arguments.out:
        store(result, f"{arguments.out}/results/{arguments.name}")
    else:
        result.show()


if __name__ == "__main__":
    sys.exit(main())
