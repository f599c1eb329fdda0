"""Shared helpers for the CLI entry points."""

import logging
from argparse import Namespace
from collections.abc import Callable

from marginlens.errors import MarginLensError

log = logging.getLogger("marginlens")


def run_command(command: Callable[[Namespace], None], args: Namespace) -> int:
    """Run a command with progress logging and return its exit code. Expected errors are logged as one line."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        command(args)
    except MarginLensError as error:
        log.error("%s", error)
        return 1
    return 0
