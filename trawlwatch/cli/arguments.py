"""The arguments of each command, read and checked before any Spark session is opened."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from inspect import getdoc

from trawlwatch.cli import commands
from trawlwatch.config import load_config
from trawlwatch.dates import requested_dates
from trawlwatch.models.catalogue import MODELS
from trawlwatch.queries.catalogue import QUERIES
from trawlwatch.streaming.catalogue import STREAM_JOBS

_HELP = {
    "--warehouse": "the folder of the stored layers",
    "--logs": "text log files, or a table of lines whose path ends in .parquet",
    "--hostnames": "reverse lookups, as CSV with a header or as .parquet",
    "--reviews": "a Parquet table of analysts' verdicts on sessions",
    "--process-date": "one date, as YYYY-MM-DD",
    "--start-date": "the first date of a range",
    "--end-date": "the last date of a range",
    "--config": "a TOML file of settings; later files override earlier ones",
    "--include-benign": "also list benign sessions",
    "--session-id": "one session, instead of all high-risk ones",
    "--model": "the folder of the saved model",
    "--data": "the folder of input tables",
    "--output": "a new Parquet folder for the whole result, instead of a preview",
    "--feeds": "the folder with a sub-folder of arriving files per input table",
    "--folder": "the folder for a streaming job's tables and checkpoints",
    "--every": "keep running at this interval, such as '1 minute'",
}
_ACTIONS = {"--config": "append", "--include-benign": "store_true"}
_DATE_OPTIONS = ["--process-date", "--start-date", "--end-date"]


def parse_arguments(argv: Sequence[str] | None) -> Namespace:
    """The arguments, with the process ``dates`` (``None`` for all) and the loaded ``settings``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    given = vars(args)
    dates = [given.get(name) for name in ("process_date", "start_date", "end_date")]
    needs_dates = args.command in (
        commands.run,
        commands.stage,
        commands.settle,
        commands.cases,
    )
    try:
        args.dates = requested_dates(*dates) if needs_dates or any(dates) else None
        args.settings = load_config(*given.get("config") or [])
    except (ValueError, OSError) as error:
        parser.error(str(error))
    if args.command is commands.stage and args.name == "enrich" and not args.hostnames:
        parser.error("the enrich stage needs --hostnames")
    if (
        args.command is commands.train
        and MODELS[args.name].needs_labels
        and not args.reviews
    ):
        parser.error(f"the {args.name} model needs --reviews")
    if args.command is commands.lineage and args.session_id and not args.process_date:
        parser.error("a session id needs its --process-date")
    return args


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="trawlwatch", description="Find scrapers in web access logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable,
        required: list[str],
        optional: list[str],
        names: Sequence[str] = (),
    ) -> ArgumentParser:
        about = getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__, help=about, description=about
        )
        subparser.set_defaults(command=command)
        if names:
            subparser.add_argument(
                "name", choices=names, metavar="name", help="%(choices)s"
            )
        for flag in required + optional:
            action = _ACTIONS.get(flag, "store")
            subparser.add_argument(
                flag, action=action, required=flag in required, help=_HELP[flag]
            )
        return subparser

    add(commands.ingest, ["--warehouse", "--logs"], [])
    add(commands.run, ["--warehouse", "--hostnames"], [*_DATE_OPTIONS, "--config"])
    add(
        commands.stage,
        ["--warehouse"],
        [*_DATE_OPTIONS, "--config", "--hostnames"],
        commands.STAGES,
    )
    add(commands.repair, ["--warehouse", "--hostnames", "--logs"], ["--config"])
    add(commands.compact, ["--warehouse"], [*_DATE_OPTIONS, "--config", "--output"])
    add(commands.settle, ["--warehouse", "--folder"], _DATE_OPTIONS)
    add(commands.cases, ["--warehouse", "--data"], _DATE_OPTIONS)
    add(commands.lineage, ["--warehouse"], [*_DATE_OPTIONS, "--session-id", "--output"])
    add(commands.inspect, ["--warehouse"], [*_DATE_OPTIONS, "--include-benign"])
    add(
        commands.report,
        ["--warehouse"],
        [*_DATE_OPTIONS, "--output"],
        list(commands.REPORTS),
    )
    add(commands.trace, ["--warehouse"], [*_DATE_OPTIONS, "--session-id", "--output"])
    add(commands.sql, ["--warehouse"], ["--output"]).add_argument(
        "statement", help="the SQL text"
    )
    add(
        commands.train,
        ["--warehouse", "--model"],
        [*_DATE_OPTIONS, "--reviews"],
        list(MODELS),
    )
    add(
        commands.predict,
        ["--warehouse", "--model"],
        [*_DATE_OPTIONS, "--output"],
        list(MODELS),
    )
    add(commands.query, ["--data"], ["--output"], sorted(QUERIES))
    add(commands.stream, ["--feeds", "--folder"], ["--every"], list(STREAM_JOBS))
    return parser
