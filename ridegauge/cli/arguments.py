"""Argument parser for the CLI subcommands and their options."""

from argparse import ArgumentParser
from datetime import UTC, datetime

from ridegauge.cli import commands
from ridegauge.network.planning import Preferences
from ridegauge.operators.drift import WINDOW_MINUTES
from ridegauge.operators.staging import RAW_COLUMNS
from ridegauge.operators.stored_windows import RETENTION_HOURS
from ridegauge.queries.catalog import get_all_queries
from ridegauge.storage.warehouse import STOP_WINDOWS

DESCRIPTION = "Reliability analytics for public transport: run a job on a warehouse, or a query on input tables."


def build_parser() -> ArgumentParser:
    parser = ArgumentParser("ridegauge", description=DESCRIPTION)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not name one"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for add_commands in (
        _timetable_commands,
        _streaming_commands,
        _serving_commands,
        _inspection_commands,
    ):
        add_commands(subparsers)
    return parser


def _timetable_commands(menu) -> None:
    refresh = _add_command(menu, commands.refresh_schedule)
    refresh.add_argument(
        "--archives", required=True, metavar="FOLDER", help="one zip file per feed"
    )
    refresh.add_argument(
        "--run-id",
        default=f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}",
        help="to keep the archives under",
    )

    merge = _add_command(menu, commands.merge_feeds)
    merge.add_argument(
        "--archives",
        required=True,
        metavar="FOLDER",
        help="zip files in run_id=<id> folders",
    )
    merge.add_argument("--table", choices=RAW_COLUMNS, default="trips")

    build = _add_command(menu, commands.build_marts)
    source_group = build.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--tables", metavar="FOLDER", help="raw timetable tables in Parquet"
    )
    source_group.add_argument(
        "--feeds", metavar="FOLDER", help="one folder of CSV files per feed"
    )
    build.add_argument(
        "--strict", action="store_true", help="quarantine rows with unreadable numbers"
    )


def _streaming_commands(menu) -> None:
    live = _add_command(menu, commands.live)
    land = _add_command(menu, commands.land)
    for subparser in (live, land):
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--folder", help="where Parquet files of payloads land"
        )
        source_group.add_argument("--kafka", metavar="SERVERS")
        subparser.add_argument("--topic", default="trip-updates")
        subparser.add_argument("--group-id")
    live.add_argument("--window-minutes", type=int, default=WINDOW_MINUTES)

    stream = _add_command(menu, commands.stream)
    stream.add_argument("job", choices=commands.STREAM_JOBS)
    stream.add_argument(
        "--folder",
        required=True,
        help="where Parquet files of messages or requests land",
    )

    for subparser in (live, stream):
        subparser.add_argument(
            "--memory-hours",
            type=float,
            help="forget predictions and windows older than this",
        )
    for subparser in (live, land, stream):
        subparser.add_argument("--checkpoint", required=True, metavar="FOLDER")
        subparser.add_argument(
            "--every",
            type=int,
            default=60,
            metavar="SECONDS",
            help="time between micro-batches",
        )
        subparser.add_argument(
            "--once",
            action="store_true",
            help="stop when all that has arrived is processed",
        )

    backfill = _add_command(menu, commands.backfill)
    backfill.add_argument("--messages", required=True, metavar="PATH")
    backfill.add_argument("--window-minutes", type=int, default=WINDOW_MINUTES)


def _serving_commands(menu) -> None:
    clean_up = _add_command(menu, commands.clean_up)
    clean_up.add_argument(
        "--now",
        type=commands.moment,
        default=datetime.now(UTC),
        help="ISO time, by default in UTC",
    )
    clean_up.add_argument("--retention-hours", type=float, default=RETENTION_HOURS)

    _add_command(menu, commands.compact).add_argument(
        "table", nargs="?", default=STOP_WINDOWS
    )
    _add_command(menu, commands.publish_scores)

    rank = _add_command(menu, commands.rank)
    rank.add_argument("--requests", required=True, metavar="PATH")
    rank.add_argument("--format", choices=("parquet", "json"), default="parquet")
    rank.add_argument(
        "--plan-from",
        metavar="FOLDER",
        help="find the itineraries in these timetable tables",
    )
    rank.add_argument(
        "--max-changes", type=int, help="in a planned itinerary; by default any number"
    )
    rank.add_argument(
        "--horizon-days",
        type=int,
        default=Preferences.horizon_days,
        help="how far to plan ahead",
    )

    _add_command(menu, commands.sync).add_argument(
        "--url", required=True, help="JDBC address"
    )


def _inspection_commands(menu) -> None:
    _add_command(menu, commands.status)
    _add_command(menu, commands.show).add_argument(
        "table", help="such as marts/route_reliability"
    )
    _add_command(menu, commands.obsolete).add_argument(
        "table", help="such as serving/stop_windows"
    )

    menu.add_parser("list", help="List the queries.")
    describe = menu.add_parser(
        "describe", help="Say what one query returns and what it is for."
    )
    query = _add_command(menu, commands.query, folder="tables")
    for subparser in (describe, query):
        subparser.add_argument("name", choices=get_all_queries(), metavar="NAME")
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
        help="see describe",
    )
    query.add_argument(
        "--output", metavar="FOLDER", help="write the whole result to this new folder"
    )


def _add_command(
    menu, handler: commands.Command, folder: str = "warehouse"
) -> ArgumentParser:
    """Register a subcommand using the name and docstring of ``handler``, with a required ``--<folder>`` option."""
    subparser = menu.add_parser(
        handler.__name__.replace("_", "-"),
        help=handler.__doc__,
        description=handler.__doc__,
    )
    subparser.add_argument(f"--{folder}", required=True, metavar="FOLDER")
    subparser.set_defaults(run=handler)
    return subparser
