"""Expose jobs as CLI subcommands. Each job takes a SparkSession, input paths and ``output_dir``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from creditloom.session import build_session

logger = logging.getLogger(__name__)


class Commands:
    """Command-line interface with one subcommand per job."""

    def __init__(self, program: str, description: str) -> None:
        self._parser = argparse.ArgumentParser(prog=program, description=description)
        self._commands = self._parser.add_subparsers(required=True, metavar="COMMAND")

    def add(self, name: str, job: Callable, *path_args: str) -> argparse.ArgumentParser:
        """Register a subcommand and return its parser so callers can add options."""
        # Suppress unspecified options so the job's own defaults apply.
        subparser = self._commands.add_parser(
            name,
            help=job.__doc__.splitlines()[0],
            description=job.__doc__,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        for arg_name in (*path_args, "output_dir"):
            subparser.add_argument(arg_name)
        return subparser

    def run(self, argv: Sequence[str] | None = None) -> int:
        """Run the selected job, preview its result and return the exit code."""
        options = vars(self._parser.parse_args(argv))
        job = options.pop("job")
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("creditloom").setLevel(logging.INFO)
        try:
            result = job(build_session(), **options)
            if isinstance(result, DataFrame):
                result.show(truncate=60)
        except Exception:
            logger.exception("the job failed")
            return 1
        return 0
