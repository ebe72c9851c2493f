"""Command line: ``python -m barloom <command> --help``."""

import argparse
import datetime as dt
import inspect
import typing
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from barloom.jobs import backfills, exchange, portal, reports
from barloom.operators.listings import ticker_universe
from barloom.operators.projection import union_with_label
from barloom.plans.catalog import QUERIES
from barloom.plans.outputs import OUTPUT_TABLES
from barloom.session import build_session
from barloom.sources.store import Store
from barloom.sources.tables import Tables
from barloom.streaming import monitors, signals, upserts

Arguments = argparse.Namespace

# Each stream's input table and the function that starts it.
STREAMS = {
    "prices": ("price_feed", upserts.upsert_prices),
    "flows": ("investor_trades", upserts.upsert_flows),
    "buy-power-alerts": ("investor_trades", upserts.alert_buy_power),
    "feed-health": ("price_feed", monitors.watch_health),
    "late-bars": ("price_feed", monitors.watch_late_bars),
    "sma-signals": (
        "daily_price",
        partial(signals.track, tracker=signals.MovingAverageSignals()),
    ),
    "rsi-alerts": ("daily_price", partial(signals.track, tracker=signals.RsiAlerts())),
}

# How a query parameter is read from text, by its declared type.
_PARSERS_BY_TYPE = {
    dt.date: dt.date.fromisoformat,
    int: int,
    float: float,
    str: str,
    Sequence[str]: lambda text: text.split(","),
}


def load(arguments: Arguments) -> DataFrame:
    """Load a day's companies, prices or investor flows from the exchange into the store."""
    switches = {
        name: arguments.all or getattr(arguments, name)
        for name in ("companies", "prices", "flows")
    }
    if not any(switches.values()):
        raise SystemExit("choose --companies, --prices, --flows or --all")
    store, landed = _open_store_and_inputs(arguments)
    changes = exchange.daily_load(store, landed, arguments.base_date, **switches)
    return exchange.summarize_changes(changes)


def catch_up(arguments: Arguments) -> DataFrame:
    """Fill in what daily loads missed: each ticker's prices, and flows from downloaded files."""
    store, landed = _open_store_and_inputs(arguments)
    universe = ticker_universe(landed["listings"], arguments.base_date)
    exchange.backfill_flows(store, landed["provider_files"], arguments.base_date)
    return exchange.catch_up_prices(
        store, landed["price_feed"], universe, arguments.base_date
    )


def repair(arguments: Arguments) -> DataFrame:
    """Fill the holes in the stored prices and then in the flows, and count them by source."""
    store, landed = _open_store_and_inputs(arguments)
    prices = backfills.backfill_missing_bars(store, landed).select("source")
    flows = backfills.backfill_missing_flows(store, landed, arguments.base_date).select(
        "source"
    )
    gaps = union_with_label("table_name", daily_price=prices, daily_agent=flows)
    return gaps.groupBy("table_name", "source").count()


def load_portal(arguments: Arguments) -> None:
    """Load companies, their profiles and prices from the portal into the store."""
    store, landed = _open_store_and_inputs(arguments)
    portal.reload_profiles(store, landed)
    (portal.reload_prices if arguments.reload else portal.upsert_prices)(store, landed)


def analyse(arguments: Arguments) -> DataFrame:
    """Write the correlation report, or screen the stored one. With both, the report wins."""
    if not (arguments.report or arguments.screen):
        raise SystemExit("choose --report or --screen")
    return reports.write_report_or_screen(
        *_open_store_and_inputs(arguments),
        arguments.base_date,
        arguments.report,
        arguments.screen,
    )


def evening(arguments: Arguments) -> DataFrame:
    """Load everything for a day, rebuild the report and file the screen's picks."""
    return reports.run_end_of_day(
        *_open_store_and_inputs(arguments), arguments.base_date
    ).filter("selected")


def review(arguments: Arguments) -> DataFrame:
    """Tell how the picks filed in the store have done, from each one's date through a day."""
    return reports.evaluate_picks(
        Store(build_session(), arguments.store), arguments.base_date
    )


def stream(arguments: Arguments) -> None:
    """Start or resume a stream from the data folder into the store."""
    store, landed = _open_store_and_inputs(arguments)
    table, start = STREAMS[arguments.name]
    if start is upserts.alert_buy_power:
        start = partial(start, read_market_caps=lambda: landed["market_caps"])
    rows = landed.stream(table, arguments.files_per_batch)
    start(store, rows, interval=arguments.every).awaitTermination()


def sql(arguments: Arguments) -> DataFrame:
    """Run a SQL query over the store's companies, prices and flows, and its jobs' outputs."""
    values = dict(setting.partition("=")[::2] for setting in arguments.bind)
    return Store(build_session(), arguments.store).sql(
        arguments.statement, values, OUTPUT_TABLES
    )


def query(arguments: Arguments) -> DataFrame:
    """Run a ready-made query over the data folder."""
    run = QUERIES[arguments.name]
    parameters = dict(_parse_parameter(run, setting) for setting in arguments.set)
    return run(build_session(), arguments.data, **parameters)


def list_queries(_arguments: Arguments) -> None:
    """List the ready-made queries."""
    for name, function in QUERIES.items():
        print(f"{name:28}{inspect.getdoc(function).splitlines()[0]}")


def _parse_parameter(run: Callable, setting: str) -> tuple[str, object]:
    name, _, text = setting.partition("=")
    declared = typing.get_type_hints(run).get(name)
    for kind, read in _PARSERS_BY_TYPE.items():
        if declared in (kind, kind | None):
            return name, read(text)
    raise SystemExit(
        f"{run.__name__} has no parameter {name} that can be set from here"
    )


def _open_store_and_inputs(arguments: Arguments) -> tuple[Store, Tables]:
    landed = Tables(build_session(), arguments.data)
    starts_as = landed if arguments.take_over else None
    return Store(landed.spark, arguments.store, starts_as, arguments.buckets), landed


def _parser() -> argparse.ArgumentParser:
    data, store, dated, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    data.add_argument("--data", required=True, help="folder of the input tables")
    store.add_argument("--store", required=True, help="root folder of the store")
    dated.add_argument(
        "base_date", type=dt.date.fromisoformat, help="as 20230830 or 2023-08-30"
    )
    output.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    output.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    job = argparse.ArgumentParser(add_help=False, parents=[data, store])
    job.add_argument(
        "--take-over",
        action="store_true",
        help="start tables that the store lacks as those of the data folder",
    )
    job.add_argument(
        "--buckets",
        type=int,
        help="spread each date of a new table over N files by code",
    )

    parser = argparse.ArgumentParser(prog="barloom")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        purpose = run.__doc__
        added = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        added.set_defaults(run=run)
        return added

    switches = command(load, dated, job, output)
    for flags in (
        ("-c", "--companies"),
        ("-p", "--prices"),
        ("-i", "--flows"),
        ("--all",),
    ):
        switches.add_argument(*flags, action="store_true")
    command(catch_up, dated, job, output)
    command(repair, dated, job, output)
    command(load_portal, job).add_argument(
        "--reload",
        action="store_true",
        help="delete from the latest date on instead of upserting",
    )
    choices = command(analyse, dated, job, output)
    for flags in (("-r", "--report"), ("-s", "--screen")):
        choices.add_argument(*flags, action="store_true")
    command(evening, dated, job, output)
    command(review, dated, store, output)
    streams = command(stream, job)
    streams.add_argument("name", choices=STREAMS)
    streams.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    streams.add_argument("--files-per-batch", type=int)
    statement = command(sql, store, output)
    statement.add_argument("statement")
    statement.add_argument(
        "--bind",
        action="append",
        default=[],
        metavar="NAME=TEXT",
        help="a value for :NAME",
    )
    queries = command(query, data, output)
    queries.add_argument("name", choices=QUERIES, metavar="name")
    queries.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    command(list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and write or show its result if it has one."""
    arguments = _parser().parse_args(argv)
    result = arguments.run(arguments)
    if result is None:
        return
    if not arguments.output:
        result.show(truncate=False)
    elif arguments.format == "csv":
        keep_spaces = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        result.write.csv(arguments.output, header=True, escape='"', **keep_spaces)
    else:
        result.write.parquet(arguments.output)
