"""CLI entry point. Run ``python -m trawlwatch <command> --help`` for each job's usage."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from trawlwatch.cli.arguments import parse_arguments
from trawlwatch.plans.daily_run import RunFailed
from trawlwatch.runtime import create_spark_session

log = logging.getLogger("trawlwatch")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status, which is 1 if any process date failed."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(
            spark or create_spark_session(f"trawlwatch-{args.command.__name__}"), args
        )
    except RunFailed as error:
        log.error("%s", error)
        return 1
    return 0
