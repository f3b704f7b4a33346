"""Run the jobs on your own sources and tables. A log is a Parquet folder or kafka://host:port/topic."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from changetide.analytics.activity import daily_activity
from changetide.maintenance import archive as archive_jobs
from changetide.maintenance import history as history_jobs
from changetide.maintenance.warehouse import Warehouse
from changetide.operators.counts import SLIDE_SECONDS, WINDOW_SECONDS, SlidingWindows
from changetide.plans.catalog import PLANS
from changetide.schemas import CHANGE_EVENT, TABLES
from changetide.session import build_session
from changetide.sinks.jdbc import Database
from changetide.sinks.results import Store
from changetide.sinks.streams import (
    AVAILABLE_NOW,
    Trigger,
    processing_time_trigger,
    await_queries,
)
from changetide.sinks.tables import replace_partitions, write_table
from changetide.sources.files import stream_captures
from changetide.sources.log import log_location, read_log, read_retained
from changetide.sources.tables import stream_parquet
from changetide.streaming import (
    batches,
    consumers,
    entities,
    incidents,
    spikes,
    users,
    windows,
)
from changetide.streaming.evolving import EvolvingTable
from changetide.streaming.feeder import run_feeder
from changetide.streaming.live import LiveTable
from changetide.streaming.rolling_counts import COUNT_JOBS
from changetide.streaming.system import JOBS, System

Command = Callable[[SparkSession, Namespace], None]

_LOG_TABLES = {
    "batch-counts": batches.BatchTypeCounts,
    "inferred-counts": batches.InferredBatchCounts,
    "ingest-progress": batches.IngestProgress,
    "event-time-counts": windows.EventTimeCounts,
    "trending-pages": windows.TrendingPages,
    "distinct-editors": windows.DistinctEditors,
    "deduplicated-feed": partial(
        entities.DeduplicatedFeed, fields=tuple(CHANGE_EVENT.names)
    ),
    "page-followups": entities.NewPageFollowups,
    "burst-alerts": users.EditBurstAlerts,
    "rate-spikes": spikes.RateSpikes,
    "structure-incidents": incidents.StructureIncidents,
}
_HISTORY_TABLES = {"sessions": users.EditorSessions, "peak-rates": users.UserPeakRates}


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name.strip(), value


def _read_settings_file(path: str) -> dict[str, str]:
    lines = Path(path).read_text(encoding="utf-8").splitlines()
    return dict(
        _parse_setting(line)
        for line in lines
        if line.strip() and not line.startswith("#")
    )


_SETTING_ARG_SPEC = {
    "type": _parse_setting,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_OPTIONS = {
    "name": {
        "choices": PLANS,
        "metavar": "NAME",
        "help": "one of the names that `list` shows",
    },
    "view": {"choices": _LOG_TABLES},
    "user_view": {"choices": _HISTORY_TABLES},
    "--data": {"help": "folder with the tables, each named <table>.parquet"},
    "--output": {"help": "Parquet folder to write"},
    "--captures": {"help": "folder of feed captures"},
    "--capture-format": {"choices": ["parquet", "text"], "default": "parquet"},
    "--log": {"type": log_location, "help": "the message log"},
    "--target": {"type": log_location, "help": "the log to publish to"},
    "--log-option": _SETTING_ARG_SPEC
    | {"help": "option for the log's connector, such as a rate limit"},
    "--start": {
        "choices": ["earliest", "latest"],
        "default": "earliest",
        "help": "where a first run begins",
    },
    "--checkpoint": {
        "help": "shared folder in which the job keeps its position and state"
    },
    "--folder": {"help": "shared folder for the job's tables and checkpoints"},
    "--once": {"action": "store_true", "help": "process what is there and stop"},
    "--format": {
        "default": "parquet",
        "help": "table format; delta needs its connector",
    },
    "--store": {"help": "JDBC URL of the database for the result table, or a folder"},
    "--jdbc-properties": {
        "type": _read_settings_file,
        "default": {},
        "help": "file of NAME=VALUE lines, for credentials",
    },
    "--mode": {"choices": COUNT_JOBS, "default": "append"},
    "--length": {
        "type": int,
        "default": WINDOW_SECONDS,
        "help": "window length in seconds",
    },
    "--slide": {
        "type": int,
        "default": SLIDE_SECONDS,
        "help": "seconds between windows",
    },
    "--jobs": {"nargs": "+", "choices": JOBS, "default": JOBS},
    "--archive": {"help": "Parquet table of archived log records"},
    "--history": {"help": "Parquet table of typed changes"},
    "--sites": {"help": "Parquet table of wiki sites"},
    "--side-table": {"help": "Parquet folder for changes without an event id"},
    "--run": {"type": int, "help": "number of this load; repeating it changes nothing"},
    "--master": {"help": "Spark master, unless spark-submit sets it"},
    "--conf": _SETTING_ARG_SPEC | {"help": "Spark setting"},
}
_STREAMING_OPTIONS = "--start --log-option --once"
_COMMANDS: dict[str, tuple[Command, list[str], list[str]]] = {}


def _register_command(
    name: str, required: str, optional: str = ""
) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, required.split(), optional.split()
        return handler

    return register


def _build_trigger(args: Namespace, interval_seconds: int | None = None) -> Trigger:
    if args.once:
        return AVAILABLE_NOW
    return processing_time_trigger(interval_seconds) if interval_seconds else None


def _read_log_stream(
    spark: SparkSession, args: Namespace, checkpoint: str | None
) -> DataFrame:
    return read_log(spark, args.log, args.start, checkpoint, **dict(args.log_option))


def _read_retained_log(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_retained(spark, args.log, **dict(args.log_option))


def _resolve_store(args: Namespace) -> Store:
    return (
        Database(args.store, args.jdbc_properties)
        if args.store.startswith("jdbc:")
        else args.store
    )


def _read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLES[table_name]).parquet(path)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        write_table(result, args.output)
    else:
        result.show()


@_register_command(
    "feed", "--captures --log --checkpoint", "--capture-format --log-option --once"
)
def _run_feed(spark: SparkSession, args: Namespace) -> None:
    """Publish captured server-sent events to the log."""
    captures = stream_captures(spark, args.captures, args.capture_format)
    run_feeder(
        captures,
        args.log,
        args.checkpoint,
        _build_trigger(args),
        **dict(args.log_option),
    )


@_register_command(
    "counts",
    "--log --store --checkpoint",
    f"--jdbc-properties --mode --length --slide {_STREAMING_OPTIONS}",
)
def _run_counts(spark: SparkSession, args: Namespace) -> None:
    """Write rolling counts of non-bot changes per type to the table types_count."""
    job = COUNT_JOBS[args.mode](
        spark,
        args.checkpoint,
        _resolve_store(args),
        SlidingWindows(args.length, args.slide),
    )
    log = _read_log_stream(spark, args, args.checkpoint)
    if args.once:
        job.catch_up(log)
    else:
        await_queries(job.start(log, processing_time_trigger(args.slide)))


@_register_command("parse", "--log", f"--checkpoint --output {_STREAMING_OPTIONS}")
def _run_parse(spark: SparkSession, args: Namespace) -> None:
    """Show the log's payloads as typed columns, and optionally store them."""
    await_queries(
        consumers.parsed_feed(
            _read_log_stream(spark, args, args.checkpoint),
            args.output,
            args.checkpoint,
            _build_trigger(args),
        )
    )


@_register_command(
    "archive", "--log --output --checkpoint", f"--format {_STREAMING_OPTIONS}"
)
def _run_archive(spark: SparkSession, args: Namespace) -> None:
    """Append raw log records to a table."""
    log = _read_log_stream(spark, args, args.checkpoint)
    await_queries(
        consumers.archive(
            log,
            args.output,
            args.checkpoint,
            trigger=_build_trigger(args),
            format=args.format,
        )
    )


@_register_command(
    "system",
    "--captures --log --folder --store",
    f"--jobs --jdbc-properties --capture-format --mode {_STREAMING_OPTIONS}",
)
def _run_system(spark: SparkSession, args: Namespace) -> None:
    """Run any or all of the feeder, archive, parsed feed and counts jobs. The counts job uses --start and --mode."""
    locations = args.captures, args.log, args.folder, _resolve_store(args)
    System(
        spark,
        *locations,
        args.capture_format,
        dict(args.log_option),
        args.start,
        args.mode,
    ).run(args.jobs, args.once)


@_register_command("curate", "--log --output --checkpoint", _STREAMING_OPTIONS)
def _run_curate(spark: SparkSession, args: Namespace) -> None:
    """Append flattened, typed changes to a table partitioned by date."""
    log = _read_log_stream(spark, args, args.checkpoint)
    await_queries(
        consumers.archive_curated(
            log, args.output, args.checkpoint, _build_trigger(args)
        )
    )


@_register_command("validate", "--log --output --checkpoint", _STREAMING_OPTIONS)
def _run_validate(spark: SparkSession, args: Namespace) -> None:
    """Validate records, writing accepted changes and quarantining the rest."""
    await_queries(
        consumers.validate(
            _read_log_stream(spark, args, args.checkpoint),
            args.output,
            args.checkpoint,
            _build_trigger(args),
        )
    )


@_register_command("republish", "--log --target --checkpoint", _STREAMING_OPTIONS)
def _run_republish(spark: SparkSession, args: Namespace) -> None:
    """Republish non-bot changes to a second log."""
    log = _read_log_stream(spark, args, args.checkpoint)
    options = dict(args.log_option)
    await_queries(
        consumers.republish_human_changes(
            log, args.target, args.checkpoint, _build_trigger(args), **options
        )
    )


@_register_command("evolve", "--log --folder", _STREAMING_OPTIONS)
def _run_evolve(spark: SparkSession, args: Namespace) -> None:
    """Append payloads to a table with automatic schema evolution."""
    await_queries(
        EvolvingTable(spark, args.folder).start(
            _read_log_stream(spark, args, args.folder),
            _build_trigger(args, SLIDE_SECONDS),
        )
    )


def _maintain_live_table(table: LiveTable, stream: DataFrame, args: Namespace) -> None:
    await_queries(table.start(stream, _build_trigger(args, SLIDE_SECONDS)))
    _write_or_show(table.read(), args)


@_register_command("live", "view --log --folder", f"--output {_STREAMING_OPTIONS}")
def _run_live(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a live table from the log. With --once, show the result or write it to --output."""
    _maintain_live_table(
        _LOG_TABLES[args.view](spark, args.folder),
        _read_log_stream(spark, args, args.folder),
        args,
    )


@_register_command("live-users", "user_view --history --folder", "--output --once")
def _run_live_users(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update user sessions or peak rates by streaming from a table of typed changes."""
    changes = stream_parquet(spark, args.history, TABLES["change_history"])
    _maintain_live_table(
        _HISTORY_TABLES[args.user_view](spark, args.folder), changes, args
    )


@_register_command(
    "bot-share", "--log --sites --folder", f"--output {_STREAMING_OPTIONS}"
)
def _run_bot_share(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the rolling share of bot changes per site family."""
    table = windows.SiteBotShare(
        spark, args.folder, _read_table(spark, args.sites, "wiki_sites")
    )
    _maintain_live_table(table, _read_log_stream(spark, args, args.folder), args)


@_register_command(
    "page-state", "--log --history --folder", f"--output {_STREAMING_OPTIONS}"
)
def _run_page_state(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap each page's latest revision from the history, then apply updates from the log."""
    table = entities.PageState(
        spark, args.folder, _read_table(spark, args.history, "change_history")
    )
    _maintain_live_table(table, _read_log_stream(spark, args, args.folder), args)


@_register_command("backfill", "--archive --log --output", "--log-option")
def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Merge an archive and the retained log into one deduplicated table."""
    archive_jobs.backfill(
        _read_table(spark, args.archive, "log_archive"),
        _read_retained_log(spark, args),
        args.output,
    )


@_register_command("replay", "--archive --output")
def _run_replay(spark: SparkSession, args: Namespace) -> None:
    """Replay an archive to a new log folder in its original order, without duplicates."""
    archive_jobs.replay(_read_table(spark, args.archive, "log_archive"), args.output)


@_register_command("load-warehouse", "--history --sites --folder --run")
def _run_load_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Load a table of typed changes into the reporting warehouse."""
    changes = _read_table(spark, args.history, "change_history")
    sites = _read_table(spark, args.sites, "wiki_sites")
    Warehouse(spark, args.folder).load(changes, sites, args.run)


@_register_command("compact", "--archive --output")
def _run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact an archive by date and hour, overwriting the matching output partitions."""
    archive_jobs.compact(
        _read_table(spark, args.archive, "log_archive"), args.output
    ).show()


@_register_command(
    "rebuild-counts", "--archive --log --store", "--jdbc-properties --log-option"
)
def _run_rebuild_counts(spark: SparkSession, args: Namespace) -> None:
    """Recompute the rolling counts after downtime, replacing that period in types_count."""
    archive_jobs.rebuild_counts(
        _read_table(spark, args.archive, "log_archive"),
        _read_retained_log(spark, args),
        _resolve_store(args),
    )


@_register_command(
    "merge-history", "--history --log --output --side-table", "--log-option"
)
def _run_merge_history(spark: SparkSession, args: Namespace) -> None:
    """Merge the history and the logged changes into one table of deduplicated events."""
    history = _read_table(spark, args.history, "change_history")
    history_jobs.merge_history(
        history, _read_retained_log(spark, args), args.output, args.side_table
    )


@_register_command("daily-activity", "--history --output")
def _run_daily_activity(spark: SparkSession, args: Namespace) -> None:
    """Write activity per wiki and day, overwriting the day partitions that the history covers."""
    replace_partitions(
        daily_activity(_read_table(spark, args.history, "change_history")),
        args.output,
        ["day"],
    )


@_register_command("query", "name --data", "--output")
def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data folder, and show the first rows or write the full result."""
    _write_or_show(PLANS[args.name](spark, args.data), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="changetide", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in [*required, *optional, "--master", "--conf"]:
            required_kwargs = (
                {"required": True}
                if option in required and option.startswith("--")
                else {}
            )
            subparser.add_argument(option, **_OPTIONS[option], **required_kwargs)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command in `argv`, creating a Spark session if `spark` is not provided."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, plan in PLANS.items():
            print(f"{name}: {plan.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("changetide").setLevel(logging.INFO)
    handler, _, _ = _COMMANDS[args.command]
    handler(spark or build_session(args.master, dict(args.conf)), args)
