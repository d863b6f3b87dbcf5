"""Load, validate, merge and analyse market price bars."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from candlemill.analytics.feed import compute_fetch_counts
from candlemill.jobs import loads
from candlemill.jobs.database import load_into_database
from candlemill.jobs.store import BarStore
from candlemill.operators.validation import require_bar_columns, require_unique_keys
from candlemill.plans.catalog import discover_queries
from candlemill.schemas import BAR_COLUMNS
from candlemill.session import build_session
from candlemill.sources.csv_export import write_bars_csv
from candlemill.sources.database import (
    DEFAULT_METRICS_TABLE,
    DEFAULT_TABLE,
    DatabaseTable,
)
from candlemill.sources.inputs import Inputs
from candlemill.sources.responses import parse_response_bars
from candlemill.sources.scratch import staged, staging_scope
from candlemill.streaming import monitors
from candlemill.streaming.loads import (
    stream_batches,
    stream_responses,
    watch_csv_folder,
)
from candlemill.streaming.runner import INTERVAL_UNITS, Schedule

Command = Callable[[SparkSession, argparse.Namespace], int | None]

_MONITORS = {
    "health": ("api_responses", monitors.monitor_health),
    "outages": ("api_responses", monitors.monitor_outages),
    "latest-bars": ("batch_bars", monitors.monitor_latest_bars),
    "distinct-bars": ("batch_bars", monitors.monitor_distinct_bars),
    "volatility": ("stored_bars", monitors.monitor_volatility),
}
_OPTIONS = {
    "--inputs": {"required": True, "help": "folder of the input tables"},
    "--store": {"required": True, "help": "folder of the written tables"},
    "--seed": {
        "help": "Parquet path or JDBC URL of the bars that the history starts from while there is none"
    },
    "--seed-table": {
        "default": DEFAULT_TABLE,
        "help": "table behind a JDBC seed (default: %(default)s)",
    },
    "--folder": {"required": True, "help": "folder of CSV files"},
    "--time-format": {
        "help": "Spark datetime pattern of times that are not ISO, such as dd.MM.yyyy"
    },
    "--exponents": {
        "action": "store_true",
        "help": "also take prices with an exponent, such as 1e-05",
    },
    "--output": {
        "help": "new folder for the result as Parquet; without it the first rows are shown"
    },
    "--strict": {
        "action": "store_true",
        "help": "keep the old metrics and fail if a return divides by a zero close",
    },
    "--quarantine": {
        "action": "store_true",
        "help": "set faulty rows aside instead of rejecting their batch",
    },
    "--every": {
        "type": int,
        "default": Schedule.every,
        "help": "length of the interval (default: %(default)s)",
    },
    "--unit": {
        "default": Schedule.unit,
        "help": f"one of {', '.join(INTERVAL_UNITS)} (default: %(default)s)",
    },
    "--once": {
        "action": "store_true",
        "help": "take what has landed since the last run, then stop",
    },
    "--url": {"required": True, "help": "JDBC URL"},
    "--table": {"required": True, "help": "name of the table to write"},
    "--metrics-table": {
        "default": DEFAULT_METRICS_TABLE,
        "help": "name of the metrics table (default: %(default)s)",
    },
    "--metrics": {
        "action": "store_true",
        "help": "export the metrics instead of the bars",
    },
    "--properties": {
        "type": argparse.FileType(),
        "help": "file of key=value JDBC options, such as user and password",
    },
    "subject": {"choices": _MONITORS, "help": "what to watch"},
    "name": {
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
}
_STORE_OPTIONS = ("--store", "--seed", "--seed-table", "--properties")
_CSV_OPTIONS = ("--folder", "--time-format", "--exponents")
_SCHEDULE_OPTIONS = ("--every", "--unit", "--once")


def ingest_api(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the landed API responses, then rebuild the metrics."""
    store = _store(spark, args)
    loads.load_responses(store, *Inputs(spark, args.inputs).feed())
    return _rebuild_store(store, args)


def ingest_csv(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load a folder of CSV files, oldest first, then rebuild the metrics."""
    store = _store(spark, args)
    loads.load_csv_folder(
        store, args.folder, time_format=args.time_format, exponents=args.exponents
    )
    return _rebuild_store(store, args)


def ingest_batches(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the typed batches, then rebuild the metrics."""
    store = _store(spark, args)
    load_fn = loads.load_with_quarantine if args.quarantine else loads.load_batches
    load_fn(store, Inputs(spark, args.inputs).read_as_found("batch_bars"))
    return _rebuild_store(store, args)


def ingest_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the typed batches into a database table, then replace the database's metrics table."""
    bars_table = DatabaseTable(args.url, args.table, args.properties)
    batch_log = BarStore(spark, args.store).table("batch_log")
    seed_df = None if bars_table.exists(spark) else _read_seed(spark, args)
    batches_df = Inputs(spark, args.inputs).read_as_found("batch_bars")
    load_into_database(
        bars_table,
        bars_table.beside(args.metrics_table),
        batches_df,
        batch_log,
        seed_df,
    )


def replace_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a store table with all typed batches and a sequential row index, without validation."""
    loads.replace_load(
        BarStore(spark, args.store),
        Inputs(spark, args.inputs).read_as_found("batch_bars"),
        args.table,
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill missing bars from the landed API responses, then refresh the affected metrics."""
    store = _store(spark, args)
    loads.backfill(store, parse_response_bars(*Inputs(spark, args.inputs).feed()))
    store.refresh_metrics()


def rebuild_metrics(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild the metrics without loading new bars."""
    return _rebuild_store(_open_nonempty_store(spark, args), args)


def count_fetches(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse the landed API responses and show their record counts without writing anything."""
    counts_df = compute_fetch_counts(*Inputs(spark, args.inputs).feed())
    total_exprs = (
        f"sum({name}) AS {name}"
        for name in ("response_count", "skipped_count", "record_count")
    )
    counts_df.selectExpr(
        "count(*) AS delivery_count", "count_if(is_empty) AS empty_count", *total_exprs
    ).show()


def watch_api(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update bars and metrics as API responses arrive: once at startup, then on a schedule."""
    stream_responses(
        _store(spark, args), Inputs(spark, args.inputs), args.schedule
    ).awaitTermination()


def watch_batches(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update bars and metrics as typed batches arrive."""
    batches_df = Inputs(spark, args.inputs).stream("batch_bars")
    stream_batches(_store(spark, args), batches_df, args.schedule).awaitTermination()


def watch_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update bars and metrics as CSV files arrive in a folder."""
    store = _store(spark, args)
    watch_csv_folder(
        store, args.folder, args.schedule, args.time_format, args.exponents
    ).awaitTermination()


def monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming query that maintains one of the feed monitoring tables."""
    table_name, start_monitor = _MONITORS[args.subject]
    start_monitor(
        Inputs(spark, args.inputs).stream(table_name), args.store, args.schedule
    ).query.awaitTermination()


def export_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the history to a new folder of CSV files."""
    write_bars_csv(_open_nonempty_store(spark, args).history(), args.folder)


def export_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create or replace a database table with the history or its metrics."""
    store = _open_nonempty_store(spark, args)
    target = DatabaseTable(args.url, args.table, args.properties)
    target.replace(store.metrics.read() if args.metrics else store.history())


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query."""
    result_df = discover_queries()[args.name](spark, args.inputs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


COMMANDS: dict[Command, tuple[str, ...]] = {
    ingest_api: ("--inputs", *_STORE_OPTIONS, "--strict"),
    ingest_csv: (*_CSV_OPTIONS, *_STORE_OPTIONS, "--strict"),
    ingest_batches: ("--inputs", *_STORE_OPTIONS, "--quarantine", "--strict"),
    ingest_database: (
        "--inputs",
        "--url",
        "--table",
        "--metrics-table",
        *_STORE_OPTIONS,
    ),
    replace_table: ("--inputs", "--store", "--table"),
    backfill: ("--inputs", *_STORE_OPTIONS),
    rebuild_metrics: (*_STORE_OPTIONS, "--strict"),
    count_fetches: ("--inputs",),
    watch_api: ("--inputs", *_STORE_OPTIONS, *_SCHEDULE_OPTIONS),
    watch_batches: ("--inputs", *_STORE_OPTIONS, *_SCHEDULE_OPTIONS),
    watch_csv: (*_CSV_OPTIONS, *_STORE_OPTIONS, *_SCHEDULE_OPTIONS),
    monitor: ("subject", "--inputs", "--store", *_SCHEDULE_OPTIONS),
    export_csv: ("--folder", *_STORE_OPTIONS),
    export_database: ("--url", "--table", "--metrics", *_STORE_OPTIONS),
    query: ("name", "--inputs", "--output"),
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse and validate the command-line arguments before Spark starts."""
    parser = argparse.ArgumentParser(prog="candlemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    if "properties" in args:
        args.properties = dict(
            line.rstrip("\n").split("=", 1)
            for line in args.properties or ()
            if "=" in line
        )
    if "every" in args:
        try:
            schedule = Schedule(args.every, args.unit)
        except ValueError as error:
            parser.error(str(error))
        args.schedule = None if args.once else schedule
    return args


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("candlemill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with staging_scope(spark):
        return args.command(spark, args) or 0


def _store(spark: SparkSession, args: argparse.Namespace) -> BarStore:
    store = BarStore(spark, args.store)
    return (
        store
        if store.bars.exists()
        else BarStore(spark, args.store, _read_seed(spark, args))
    )


def _read_seed(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    if not args.seed:
        return None
    if args.seed.startswith("jdbc:"):
        seed_df = staged(
            DatabaseTable(args.seed, args.seed_table, args.properties).read(spark)
        )
    else:
        seed_df = spark.read.parquet(args.seed)
    require_bar_columns(seed_df)
    require_unique_keys(seed_df)
    return seed_df.selectExpr(*BAR_COLUMNS)


def _open_nonempty_store(spark: SparkSession, args: argparse.Namespace) -> BarStore:
    """Open the store, exiting if it has no bar table or seed, so a mistyped path cannot publish an empty table."""
    store = _store(spark, args)
    if store.seed is None and not store.bars.exists():
        raise SystemExit(
            f"There is no bar table in {args.store}, and no --seed was given."
        )
    return store


def _rebuild_store(store: BarStore, args: argparse.Namespace) -> int:
    if args.strict:
        return 0 if store.rebuild_metrics_strictly().isEmpty() else 1
    store.rebuild_metrics()
    return 0
