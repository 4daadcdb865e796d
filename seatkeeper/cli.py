"""The command line: ``python -m seatkeeper COMMAND --data FOLDER [options]``."""

import json
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import UTC, datetime
from inspect import signature
from pathlib import Path

from seatkeeper import commands, session
from seatkeeper.jobs.logs import DEFAULT_DATASET, DEFAULT_VIEW
from seatkeeper.plans import QUERIES
from seatkeeper.run import Run
from seatkeeper.settings import DEFAULTS, Service, Settings
from seatkeeper.sources.report_archive import CSV_WRITE_OPTIONS
from seatkeeper.sources.subscriptions import parse_subscriptions
from seatkeeper.streaming import STREAMS


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Returns 2 if settings or inputs were refused, 1 if no listing was read."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{_get_docstring_summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s seatkeeper: %(message)s")
    logging.getLogger("seatkeeper").setLevel(logging.INFO)
    try:
        settings = _build_settings(options)
        answer = options.action(
            Run(session.build_session(), options.data, settings), options
        )
    except (ValueError, FileNotFoundError) as error:
        print(f"seatkeeper: {error}", file=sys.stderr)
        return 2
    if answer.rows is not None and options.save:
        extra = CSV_WRITE_OPTIONS if options.format == "csv" else {}
        answer.rows.write.save(options.save, options.format, "errorifexists", **extra)
    elif answer.rows is not None and options.show:
        answer.rows.show(options.show, truncate=60)
    if answer.report:
        print(json.dumps(answer.report))
    return 1 if answer.report.get("listing_failed") else 0


def _build_settings(options: Namespace) -> Settings:
    """The options that were given, over the defaults of the library or of the chosen query."""
    defaults = DEFAULTS
    if options.command == "query":
        defaults = signature(QUERIES[options.name]).parameters["settings"].default
    given = {field.name: getattr(options, field.name) for field in fields(Settings)}
    given["locations"] = dict(options.locations)
    if options.subscriptions is not None:
        given["subscriptions"] = tuple(parse_subscriptions(options.subscriptions))
    given["as_of"] = options.as_of or datetime.now(UTC).replace(microsecond=0)
    return replace(
        defaults, **{name: value for name, value in given.items() if value is not None}
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "seatkeeper", description="Licence governance and usage auditing."
    )
    choices = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    choices.add_parser("list", help="List the named queries.")

    def command(action: Callable, writes: bool = False) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        summary = _get_docstring_summary(action)
        chosen = choices.add_parser(name, help=summary, description=summary)
        chosen.set_defaults(action=action)
        _add_common_options(chosen, writes)
        return chosen

    for job in (
        commands.daily_run,
        commands.govern,
        commands.revocation_cycle,
        commands.push_revocations,
        commands.export_audit,
        commands.refresh_licenses,
        commands.expire_log,
        commands.dormancy_risk,
        commands.forecast_seats,
    ):
        command(job, writes=True)
    command(commands.usage_audit)
    command(commands.restore, writes=True).add_argument("undone_run", metavar="RUN_ID")
    command(commands.revoke, writes=True).add_argument(
        "emails", nargs="*", metavar="EMAIL"
    )
    command(commands.status).add_argument("emails", nargs="*", metavar="EMAIL")
    command(commands.query).add_argument("name", choices=QUERIES, metavar="NAME")

    add = command(commands.last_activity).add_argument
    add("emails", nargs="*", metavar="EMAIL")
    add(
        "--stored",
        action="store_true",
        help="answer from the last_activity stream's table",
    )

    add = command(commands.roster).add_argument
    add(
        "--listings",
        metavar="FOLDER",
        help="read FOLDER/<subscription> for each of them",
    )

    add = command(commands.register_log, writes=True).add_argument
    add("--dataset", default=DEFAULT_DATASET)
    add("--view", default=DEFAULT_VIEW)

    add = command(commands.stream, writes=True).add_argument
    add("name", choices=STREAMS)
    add(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes' or so",
    )
    add("--files-per-batch", type=int, metavar="N")
    return parser


def _add_common_options(parser: ArgumentParser, writes: bool) -> None:
    add = parser.add_argument_group("tables").add_argument
    add(
        "--data",
        required=True,
        metavar="FOLDER",
        help="the folder of <table>.parquet inputs",
    )
    add(
        "--output",
        dest="output_dir",
        required=writes,
        metavar="FOLDER",
        help="where jobs write",
    )
    add(
        "--table",
        dest="locations",
        action="append",
        default=[],
        type=_table_location,
        metavar="NAME=LOCATION",
        help="read one input from another path, or from catalog:dataset.table",
    )

    add = parser.add_argument_group("settings").add_argument
    add(
        "--as-of",
        type=_instant,
        metavar="TIME",
        help="ISO 8601, UTC if no zone; default now",
    )
    add(
        "--inactivity-days",
        type=int,
        metavar="N",
        help=f"default {DEFAULTS.inactivity_days}",
    )
    add("--hours-back", type=int, metavar="N", help=f"default {DEFAULTS.hours_back}")
    add("--days-back", type=int, metavar="N", help=f"default {DEFAULTS.days_back}")
    add(
        "--retention-days",
        type=int,
        metavar="N",
        help=f"default {DEFAULTS.retention_days}",
    )
    add(
        "--report-hour",
        type=int,
        metavar="H",
        help=f"UTC; default {DEFAULTS.report_hour}",
    )
    add("--subscriptions", metavar="A,B", help="projects or parent resources, in order")
    add(
        "--table-buckets",
        type=int,
        metavar="N",
        help=f"default {DEFAULTS.table_buckets}",
    )
    add("--dry-run", action="store_true", help="decide and log, but change no licence")
    add(
        "--faithful-redeliveries",
        action="store_true",
        help="seek repeats on their own day only",
    )
    add("--run-id", help="repeat it to finish a run that stopped")
    add(
        "--service",
        type=_service,
        metavar="FILE",
        help="JSON with the fields of Service",
    )

    add = parser.add_argument_group("result rows").add_argument
    add(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="how many to print; default 20",
    )
    add("--save", metavar="PATH", help="write all of them to a new folder instead")
    add("--format", choices=("parquet", "csv", "json", "orc"), default="parquet")


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _table_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if not location:
        raise ArgumentTypeError("expected NAME=LOCATION")
    return name, location


def _service(path: str) -> Service:
    try:
        service = Service(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error
    return replace(service, query_methods=tuple(service.query_methods))
