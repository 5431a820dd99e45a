"""Command-line entry point for the batch and streaming jobs."""

from __future__ import annotations

import argparse
import json
import logging
import re
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame

from beaconry.functions.time import (
    MIN_TIMESTAMP,
    DAY,
    MAX_TIMESTAMP,
    HOUR,
    MINUTE,
    Span,
    utc,
)
from beaconry.plans import catalog, jobs, late_rows, schedule, sql_access, uploads
from beaconry.plans.json_downloads import import_json_downloads
from beaconry.plans.tables import Rollup
from beaconry.plans.warehouse import Warehouse
from beaconry.session import open_session
from beaconry.sources.aprs import follow_archives
from beaconry.sources.inputs import read_input_stream, read_input
from beaconry.streaming import alerts, ingest, rollups
from beaconry.streaming.changes import follow_changes, follow_changes_in_any_order
from beaconry.streaming.health import FeedHealth
from beaconry.streaming.logbook import follow_logbook
from beaconry.streaming.uploads import follow_uploads

_ROLLUPS = {
    name: table for name, table in catalog.TABLES.items() if isinstance(table, Rollup)
}
_DOWNSTREAM_JOBS = [
    rollups.build_downstream_rollup(catalog.STATISTICS_RECEIVER_15M),
    rollups.build_downstream_rollup(catalog.STATISTICS_SENDER_15M),
    rollups.records(),
]
# Maps each stream name to its input name and the function that starts the query.
_STREAMS = {
    "rollups": (
        "positions",
        partial(rollups.follow_positions, followers=_DOWNSTREAM_JOBS),
    ),
    "availability": ("statuses", rollups.follow_availability),
    "logbook": ("positions", follow_logbook),
    "views": ("access_log", rollups.follow_access_log),
    **{
        log.name + suffix: (log.inputs[0].name, partial(start_stream, log=log))
        for suffix, start_stream in {
            "": follow_changes,
            "_any_order": follow_changes_in_any_order,
        }.items()
        for log in jobs.CHANGE_LOGS
    },
}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``10m``, ``6h`` or ``7d``."""
    match = re.fullmatch(r"([1-9][0-9]*)([mhd])", text)
    if not match:
        raise ValueError(text)
    return int(match[1]) * {"m": MINUTE, "h": HOUR, "d": DAY}[match[2]]


def _span_from_options(args: argparse.Namespace) -> Span:
    return Span(args.as_of - args.last if args.last else args.start, args.end)


def _stream_raw_lines(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    if args.folder:
        return follow_archives(warehouse.spark, args.folder)
    return read_input_stream(warehouse.spark, warehouse.data_dir, "beacon_log")


def _run_replay(warehouse: Warehouse, args: argparse.Namespace) -> None:
    tables = ingest.RECORD_TABLES if args.records else ()
    ingest.ingest_archives(
        warehouse, _stream_raw_lines(warehouse, args), keeping_current=tables
    ).awaitTermination()


def _run_repair(warehouse: Warehouse, args: argparse.Namespace) -> None:
    feed_dfs = (
        read_input(warehouse.spark, args.folder, feed.name) for feed in ingest.FEEDS
    )
    late_rows.repair(warehouse, args.delivery, *feed_dfs).groupBy(
        "table_name"
    ).sum().show(truncate=False)


def _run_downloads(warehouse: Warehouse, args: argparse.Namespace) -> None:
    import_json_downloads(warehouse, args.devices, args.boundaries).groupBy(
        "source", "is_loaded"
    ).count().show()


def _run_alerts(warehouse: Warehouse, args: argparse.Namespace) -> None:
    if args.until:
        alerts.get_alert_clock(warehouse).advance(args.until)
    feed_dfs = (
        read_input_stream(warehouse.spark, warehouse.data_dir, name)
        for name in alerts.INPUTS
    )
    alerts.start_alert_stream(warehouse, *feed_dfs, every=args.every).awaitTermination()


def _run_health(warehouse: Warehouse, args: argparse.Namespace) -> None:
    health = FeedHealth(warehouse)
    query = health.follow(_stream_raw_lines(warehouse, args), args.every)
    while not query.awaitTermination(HOUR.total_seconds()):
        health.backfill()
    if args.ended:
        health.end_input()
        health.follow(_stream_raw_lines(warehouse, args)).awaitTermination()
    health.backfill()


def _run_page(warehouse: Warehouse, args: argparse.Namespace) -> None:
    listing, cursor = catalog.LISTINGS[args.listing], args.after
    if cursor is not None:
        cursor = [
            utc(key) if name == "ts" else key
            for name, key in zip(listing.order, cursor, strict=True)
        ]
    listing.page(warehouse, args.rows, cursor).show(args.rows, truncate=False)


def _run_stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    source, job = _STREAMS[args.name]
    job(
        warehouse,
        read_input_stream(warehouse.spark, warehouse.data_dir, source),
        every=args.every,
    ).awaitTermination()


def _run_uploads(warehouse: Warehouse, args: argparse.Namespace) -> None:
    if args.folder:
        follow_uploads(warehouse, args.folder, args.every).awaitTermination()
    else:
        uploads.take_in_uploads(warehouse, warehouse.read(catalog.UPLOADS))


def _run_show(warehouse: Warehouse, args: argparse.Namespace) -> None:
    warehouse.read(catalog.TABLES[args.name], _span_from_options(args)).show(
        truncate=False
    )


def _run_sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    sql_access.register_functions(warehouse.spark)
    sql_access.register_views(warehouse)
    warehouse.spark.sql(args.statement).show(args.rows, truncate=False)


def _run_compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    for feed in ingest.FEEDS:
        warehouse.stored(feed).compact(_span_from_options(args))


def _run_obsolete(warehouse: Warehouse, args: argparse.Namespace) -> None:
    table_paths = [
        path
        for name in warehouse.table_names()
        for path in warehouse.table(name).obsolete_paths()
    ]
    for path in table_paths + [
        path for feed in ingest.FEEDS for path in feed.obsolete_paths(warehouse)
    ]:
        print(path)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="beaconry",
        description="Monitor a radio network of aircraft and stations.",
        epilog="Times are ISO 8601, and UTC unless they name an offset.",
    )
    parser.add_argument("--data", required=True, help="folder with the raw inputs")
    parser.add_argument("--store", required=True, help="folder for the derived tables")
    parser.add_argument("--as-of", type=utc, help="time of the run (default: now)")
    parser.add_argument("--master", help="Spark master (default: as configured)")
    parser.add_argument(
        "--hourly",
        action="append",
        default=[],
        metavar="TABLE",
        help="load a new table by hour",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, summary: str, handler: Callable, has_range: bool = False
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.set_defaults(run=handler)
        if has_range:
            start_group = sub.add_mutually_exclusive_group()
            start_group.add_argument(
                "--start", type=utc, default=MIN_TIMESTAMP, help="first instant"
            )
            start_group.add_argument(
                "--last",
                type=duration,
                help="start this long before the run, such as 1h",
            )
            sub.add_argument(
                "--end", type=utc, default=MAX_TIMESTAMP, help="first instant left out"
            )
        return sub

    trigger_kwargs = {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    }
    archive_kwargs = {
        "nargs": "?",
        "help": "text archives (default: beacon_log in the data folder)",
    }
    step_kwargs = {
        "type": duration,
        "default": DAY,
        "help": "such as 10m, 6h or 7d (default: 1d)",
    }

    add_command(
        "static",
        "load borders, airports, lookup files and terrain",
        lambda wh, args: jobs.load_static_data(wh),
    )
    add_command(
        "registries",
        "reload the aircraft registries",
        lambda wh, args: jobs.reload_registries(wh),
    )
    sub = add_command(
        "ingest",
        "validate and store new beacons",
        lambda wh, args: ingest.ingest_feeds(wh, args.every),
    )
    sub.add_argument("--every", **trigger_kwargs)
    sub = add_command("replay", "parse and store archives of raw messages", _run_replay)
    sub.add_argument("folder", **archive_kwargs)
    sub.add_argument(
        "--records",
        action="store_true",
        help="also keep the daily receptions and records current",
    )
    sub = add_command(
        "repair",
        "take in rows that were missed, and correct the histories",
        _run_repair,
    )
    sub.add_argument(
        "folder", help="a data folder with the missed positions and statuses"
    )
    sub.add_argument(
        "--delivery",
        type=int,
        required=True,
        help="a number above all former ones; repeat it to resume",
    )
    sub = add_command(
        "uploads", "judge new uploads and store the accepted files", _run_uploads
    )
    sub.add_argument(
        "folder",
        nargs="?",
        help="uploaded files to watch (default: uploads in the data folder)",
    )
    sub.add_argument("--every", **trigger_kwargs)
    sub = add_command(
        "downloads",
        "load the two downloads that are large JSON documents",
        _run_downloads,
    )
    sub.add_argument("devices", help="the flight platform's device array")
    sub.add_argument(
        "boundaries", help="a GeoJSON collection of countries and time zones"
    )

    sub = add_command(
        "refresh",
        "bring job groups up to date",
        lambda wh, args: schedule.refresh_groups(wh, *args.groups),
    )
    cadences = ", ".join(
        f"{name} (every {group.every // MINUTE} min)"
        for name, group in schedule.GROUPS.items()
    )
    sub.add_argument(
        "groups",
        nargs="*",
        choices=schedule.GROUPS,
        metavar="GROUP",
        help=f"default: all of {cadences}",
    )
    sub = add_command(
        "table",
        "refresh one table",
        lambda wh, args: wh.refresh(
            catalog.TABLES[args.name], span=_span_from_options(args)
        ),
        True,
    )
    sub.add_argument("name", choices=catalog.TABLES)
    add_command(
        "ranking",
        "from beacons to the league table",
        lambda wh, args: jobs.update_ranking(wh, _span_from_options(args)),
        True,
    )
    add_command(
        "logbook",
        "from beacons to the logbook",
        lambda wh, args: jobs.update_logbook(wh, _span_from_options(args)),
        True,
    )
    add_command(
        "senders",
        "refresh the sender overview",
        lambda wh, args: jobs.update_senders(wh),
    )
    add_command(
        "receivers",
        "refresh the station overview",
        lambda wh, args: jobs.update_receivers(wh),
    )
    sub = add_command(
        "events",
        "detect the next interval's changes",
        lambda wh, args: jobs.advance_change_logs(wh, args.interval),
    )
    sub.add_argument("--interval", **step_kwargs)
    sub = add_command(
        "rollups",
        "recompute the last buckets of rollups",
        lambda wh, args: jobs.refresh_rollups(
            wh, [_ROLLUPS[name] for name in args.rollups]
        ),
    )
    sub.add_argument("rollups", nargs="+", choices=_ROLLUPS)
    sub = add_command(
        "backfill",
        "recompute rollups for a past range",
        lambda wh, args: jobs.backfill(
            wh,
            [_ROLLUPS[name] for name in args.rollups],
            _span_from_options(args),
            args.step,
        ),
        True,
    )
    sub.add_argument("rollups", nargs="+", choices=_ROLLUPS)
    sub.add_argument("--step", **step_kwargs)
    sub = add_command(
        "elevations",
        "fill in terrain heights",
        lambda wh, args: jobs.fill_elevations(wh, _span_from_options(args), args.step),
        True,
    )
    sub.add_argument("--step", **step_kwargs)
    sub = add_command("stream", "keep tables current from arriving files", _run_stream)
    sub.add_argument("name", choices=_STREAMS)
    sub.add_argument("--every", **trigger_kwargs)
    sub = add_command(
        "alerts", "report stations that fall silent or recover", _run_alerts
    )
    sub.add_argument(
        "--until", type=utc, help="a time up to which both feeds are complete"
    )
    sub.add_argument("--every", **trigger_kwargs)
    sub = add_command(
        "health",
        "publish the raw feed's volume and delay, and backfill late lines",
        _run_health,
    )
    sub.add_argument("folder", **archive_kwargs)
    sub.add_argument(
        "--ended",
        action="store_true",
        help="no more lines are expected, so close all buckets",
    )
    sub.add_argument("--every", **trigger_kwargs)

    sub = add_command("page", "print a page of a sorted overview", _run_page)
    sub.add_argument("listing", choices=catalog.LISTINGS)
    sub.add_argument(
        "--after", type=json.loads, help="the last sort key seen, as a JSON array"
    )
    sub.add_argument("--rows", type=int, default=100, help="the size of the page")
    add_command("show", "print some rows of a table", _run_show, True).add_argument(
        "name", choices=catalog.TABLES
    )
    sub = add_command("sql", "run a statement on the stored tables", _run_sql)
    sub.add_argument("statement")
    sub.add_argument("--rows", type=int, default=20, help="how many rows to print")
    add_command(
        "compact", "merge the small files of the stored feeds", _run_compact, True
    )
    add_command(
        "obsolete",
        "list the files and folders that no table uses any more",
        _run_obsolete,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("beaconry").setLevel(logging.INFO)
    periods = dict.fromkeys(args.hourly, HOUR)
    warehouse = Warehouse(
        open_session(args.master), args.data, args.store, args.as_of, periods
    )
    args.as_of = warehouse.as_of
    args.run(warehouse, args)
