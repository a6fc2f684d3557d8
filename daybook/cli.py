"""Command-line interface with one subcommand per job, for use with a scheduler or `spark-submit`.

The exit code is 0 on success, including when the market is closed, and 1 if any day failed.
"""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from daybook.markets import MARKETS, get_market_today
from daybook.operators.guard import DEFAULT_SAFETY_THRESHOLD
from daybook.plans import derived, imports, landing, load, master_upkeep, refresh
from daybook.plans.runs import Run
from daybook.queries import catalog
from daybook.session import build_session
from daybook.sources import provider_files
from daybook.sources.tables import read_table
from daybook.store import Store, serving
from daybook.streaming import ingest, spikes, tallies, us_market
from daybook.streaming.feed import Feed

log = logging.getLogger(__name__)

DEFAULT_BACKFILL = timedelta(days=365)
STREAMS = {
    "deliveries": ingest.start_delivery_ingest,
    "spikes": spikes.start_spike_watch,
    "failures": tallies.start_failure_tally,
    "fetch-health": tallies.start_fetch_health,
}
STREAMS_WITH_CALENDAR = {
    "krx": ingest.start_krx_ingest,
    "us": us_market.start_us_ingest,
}
STREAMS_WITH_SETTINGS = {
    "listings": ingest.start_master_upkeep,
    "us-market": us_market.start_us_market,
}
MONITORS = {"spikes": spikes.follow_spikes, "failures": tallies.follow_failures}

PROVIDER_FILES = {
    "krx-prices": ("krx_prices", provider_files.read_krx_price_file),
    "kospi": ("listings", partial(provider_files.read_krx_code_list, exchange="KOSPI")),
    "kosdaq": (
        "listings",
        partial(provider_files.read_krx_code_list, exchange="KOSDAQ"),
    ),
    "us-tickers": ("listings", provider_files.read_us_ticker_list),
}

# Argument definitions for all commands. Each entry in COMMANDS lists the ones it accepts.
OPTIONS = {
    "--store": {"required": True, "help": "the root folder of the store"},
    "--data": {"required": True, "help": "the folder of landed tables"},
    "--market": {"required": True, "choices": MARKETS},
    "--date": {
        "type": date.fromisoformat,
        "help": "default: today in the market's time zone",
    },
    "--start": {"type": date.fromisoformat},
    "--end": {"type": date.fromisoformat},
    "--dry-run": {
        "action": "store_true",
        "help": "list the sessions and write nothing",
    },
    "--safety-threshold": {"type": float, "default": DEFAULT_SAFETY_THRESHOLD},
    "--watchlist": {"nargs": "*", "default": (), "help": "the US tickers to cover"},
    "--ticker-file": {
        "help": "a CSV file with the US tickers to cover in its first column"
    },
    "--list-name": {
        "help": "the list in the watchlists table with the US tickers to cover"
    },
    "--day-files": {
        "action": "store_true",
        "help": "the data is one file per market and day",
    },
    "--ticker": {},
    "--source-id": {},
    "statement": {
        "help": "Spark SQL over bars, instruments, universe, quarantine_log, runs, ..."
    },
    "query": {
        "choices": catalog.QUERIES,
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "--param": {"action": "append", "default": [], "metavar": "NAME=VALUE"},
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--show": {
        "type": int,
        "default": 400,
        "help": "without --output, how many rows to print",
    },
    "kind": {"choices": PROVIDER_FILES},
    "run_date": {"type": date.fromisoformat},
    "file": {},
    "folder": {
        "help": "the saved replies, as JSON lines in <folder>/<market>/<run date>/"
    },
    "job": {"choices": [*STREAMS, *STREAMS_WITH_CALENDAR, *STREAMS_WITH_SETTINGS]},
    "monitor": {"choices": MONITORS},
    "--landing": {"required": True, "help": "the folder in which the files land"},
    "--interval": {"help": "keep running and poll this often, such as '5 minutes'"},
}
PATH_OPTIONS = ("--store", "--data")
BAR_FILTER_OPTIONS = ("--market", "--start", "--end", "--ticker", "--source-id")
SETTINGS_OPTIONS = ("--safety-threshold", "--watchlist", "--ticker-file", "--list-name")
LOAD_OPTIONS = (*PATH_OPTIONS, "--market", *SETTINGS_OPTIONS)
RESULT_OPTIONS = ("--output", "--show")


def _cmd_run(args: Namespace) -> list[Run]:
    """Load one trading day."""
    day = args.date or get_market_today(args.market)
    run = load.run_daily(
        args.store, args.market, day, args.data, _build_load_settings(args)
    )
    if run is None:
        log.info("%s is closed on %s", args.market, day)
    return [run] if run else []


def _cmd_backfill(args: Namespace) -> list[Run] | DataFrame:
    """Load every trading session in a date range, by default the last year."""
    end = args.end or get_market_today(args.market)
    start = args.start or end - DEFAULT_BACKFILL
    settings = _build_load_settings(args)
    result = load.run_backfill(
        args.store, args.market, start, end, args.data, settings, args.dry_run
    )
    return result.sessions.orderBy("position") if args.dry_run else result.runs


def _cmd_refresh(args: Namespace) -> list[Run]:
    """Overwrite the re-fetched market-days with their latest delivery."""
    return refresh.apply_deliveries(args.store, _table(args, "raw_bars"))


def _cmd_recover(args: Namespace) -> DataFrame:
    """Rerun the re-fetched market-days that have no successful manifest."""
    return refresh.recover_incomplete_runs(args.store, _table(args, "raw_bars"))


def _cmd_actions(args: Namespace) -> None:
    """Store dividends and splits, both from corporate action notices and derived from the bars."""
    notices = _table(args, "corporate_actions")
    derived.store_notified_dividends(args.store, notices)
    derived.store_notified_splits(args.store, notices)
    derived.store_derived_dividends(args.store, args.store.bars.read())
    derived.store_derived_splits(args.store, args.store.bars.read())


def _cmd_rebuild(args: Namespace) -> None:
    """Rebuild the instrument master using only the stored snapshots."""
    holidays = _table(args, "market_holidays")
    master_upkeep.rebuild_master(args.store, holidays, args.safety_threshold)


def _cmd_import(args: Namespace) -> None:
    """Import existing bars, instrument master, log and manifests into the store."""
    if args.day_files:
        imports.import_day_files(args.store, args.data)
    else:
        imports.import_tables(
            args.store, {name: _table(args, name) for name in args.store.exports}
        )


def _cmd_land(args: Namespace) -> None:
    """Ingest a downloaded provider file into the landing tables."""
    table, reader = PROVIDER_FILES[args.kind]
    landing.land_rows(reader(args.spark, args.file, args.run_date), args.data, table)


def _cmd_land_responses(args: Namespace) -> None:
    """Ingest a folder of saved per-ticker responses into the landing tables."""
    landing.land_replies(args.spark, args.market, args.folder, args.data)


def _cmd_stream(args: Namespace) -> None:
    """Process the files that have landed since this job last ran."""
    source = Feed(
        args.spark, args.landing, f"{args.store.root}/streams/{args.job}", args.interval
    )
    if args.job in STREAMS:
        query = STREAMS[args.job](source, args.store)
    elif args.job in STREAMS_WITH_SETTINGS:
        query = STREAMS_WITH_SETTINGS[args.job](
            source, args.store, args.data, _build_load_settings(args)
        )
    else:
        holidays = _table(args, "market_holidays")
        query = STREAMS_WITH_CALENDAR[args.job](source, args.store, holidays)
    query.awaitTermination()


def _cmd_follow(args: Namespace) -> None:
    """Update a monitor with the days that were stored or rerun since it last ran."""
    state_dir = f"{args.store.root}/streams/follow-{args.monitor}"
    source = Feed(args.spark, args.store.manifests.path, state_dir, args.interval)
    MONITORS[args.monitor](source, args.store).awaitTermination()


def _cmd_query(args: Namespace) -> DataFrame:
    """Read a market's stored bars."""
    filters = args.start, args.end, args.ticker, args.source_id
    return serving.get_bars(args.store.bars, args.market, *filters)


def _cmd_sql(args: Namespace) -> DataFrame:
    """Run a SQL statement over the stored datasets."""
    return serving.run_sql(
        args.spark, args.store.views(), args.statement, _parse_query_params(args)
    )


def _cmd_report(args: Namespace) -> DataFrame:
    """Run one of the named queries."""
    query = catalog.QUERIES[args.query]
    return query(
        args.spark,
        args.data,
        **catalog.parse_arguments(query, _parse_query_params(args)),
    )


def _parse_query_params(args: Namespace) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in args.param)


def _table(args: Namespace, name: str) -> DataFrame:
    return read_table(args.spark, args.data, name)


def _build_load_settings(args: Namespace) -> load.LoadSettings:
    ticker_options = args.watchlist, args.ticker_file, args.list_name
    return load.LoadSettings(args.safety_threshold, *ticker_options)


COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {
    "land": (_cmd_land, ("kind", "run_date", "file", "--data")),
    "land-replies": (_cmd_land_responses, ("folder", "--market", "--data")),
    "run": (_cmd_run, (*LOAD_OPTIONS, "--date")),
    "backfill": (
        _cmd_backfill,
        (*LOAD_OPTIONS, "--start", "--end", "--dry-run", *RESULT_OPTIONS),
    ),
    "refresh": (_cmd_refresh, PATH_OPTIONS),
    "recover": (_cmd_recover, (*PATH_OPTIONS, *RESULT_OPTIONS)),
    "actions": (_cmd_actions, PATH_OPTIONS),
    "rebuild-master": (_cmd_rebuild, (*PATH_OPTIONS, "--safety-threshold")),
    "import": (_cmd_import, (*PATH_OPTIONS, "--day-files")),
    "stream": (
        _cmd_stream,
        ("job", *PATH_OPTIONS, "--landing", "--interval", *SETTINGS_OPTIONS),
    ),
    "follow": (_cmd_follow, ("monitor", "--store", "--interval")),
    "query": (_cmd_query, ("--store", *BAR_FILTER_OPTIONS, *RESULT_OPTIONS)),
    "report": (_cmd_report, ("query", "--data", "--param", *RESULT_OPTIONS)),
    "sql": (_cmd_sql, ("statement", "--store", "--param", *RESULT_OPTIONS)),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="daybook", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True)
    for name, (command, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        subparser.set_defaults(command=command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)
    args.spark = build_session(f"daybook {args.name}")
    if "store" in args:
        args.store = Store(args.spark, args.store)
    result = args.command(args)
    if not isinstance(result, DataFrame):
        return int(any(run.errors for run in result or []))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0
