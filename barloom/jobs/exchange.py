"""Jobs that load companies, daily prices and investor flows from the exchange into the store.

Each load updates one table in a single step and is idempotent, so it is safe to rerun or retry.
Tickers without usable data are omitted from the batch and never cause it to fail.
"""

import datetime as dt
import json
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import starmap

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators import feed as price_feed
from barloom.operators import investor_trades
from barloom.operators.calendars import between, filter_by_date
from barloom.operators.listings import ticker_universe
from barloom.operators.skew import fits_broadcast, salted_join
from barloom.schemas import BAR_KEY
from barloom.session import materialize
from barloom.sources import provider_files
from barloom.sources.keyed_table import Change
from barloom.sources.store import Store
from barloom.sources.tables import Tables

# Start date of the initial load into an empty store.
FIRST_DATE = dt.date(2022, 1, 1)


def high_water_mark(store: Store) -> dt.date:
    """Return the next price load's start date. That date is reloaded, as it may be incomplete."""
    return store.prices.latest_date() or FIRST_DATE


def ticker_marks(store: Store) -> DataFrame:
    """Return each ticker's last stored date and close, and its lag in trading days.

    Reads only the ``last_bars`` summary and the partition names.
    """
    dates_desc_json = json.dumps([str(day) for day in reversed(store.prices.dates())])
    position = F.array_position(
        F.from_json(F.lit(dates_desc_json), "array<date>"), F.col("last_date")
    )
    watermarks_df = store.last_bars.read().withColumnsRenamed(
        {"date": "last_date", "close": "last_close"}
    )
    return watermarks_df.withColumn("days_behind", position - 1)


def load_companies(store: Store, universe: DataFrame, load_date: dt.date) -> Change:
    """Upsert the listed companies, stamped with ``load_date``. Delisted companies are retained."""
    return store.companies.upsert(universe.withColumn("last_update", F.lit(load_date)))


def load_prices(
    store: Store, feed: DataFrame, universe: DataFrame, base_date: dt.date
) -> Change:
    """Upsert the universe's final bars from the high-water mark through ``base_date``."""
    deliveries = price_feed.exchange_deliveries(
        between(feed, high_water_mark(store), base_date)
    )
    return store.prices.upsert(price_feed.get_latest_deliveries(deliveries, universe))


def load_flows(
    store: Store, trades: DataFrame, universe: DataFrame, base_date: dt.date
) -> Change:
    """Upsert net buying on ``base_date`` for the tickers whose latest fetch is complete."""
    latest_df = investor_trades.get_latest_fetches(
        investor_trades.aggregate_fetches(filter_by_date(trades, base_date))
    )
    return store.flows.upsert(
        investor_trades.filter_complete_fetches(latest_df).join(
            universe, "code", "left_semi"
        )
    )


def daily_load(
    store: Store,
    input_tables: Tables,
    base_date: dt.date,
    companies: bool = True,
    prices: bool = True,
    flows: bool = True,
) -> dict[str, Change]:
    """Run the enabled loads for ``base_date`` and return the changes by table name.

    The loads write to different tables, so they run concurrently.
    """
    universe = materialize(ticker_universe(input_tables["listings"], base_date))
    loads = {}
    if companies:
        loads["company_info"] = load_companies, store
    if prices:
        loads["daily_price"] = load_prices, store, input_tables["price_feed"]
    if flows:
        loads["daily_agent"] = load_flows, store, input_tables["investor_trades"]
    inherit_job_context = inheritable_thread_target(store.spark)
    with ThreadPoolExecutor() as pool:
        futures = {
            table_name: pool.submit(
                inherit_job_context(load_fn), *args, universe, base_date
            )
            for table_name, (load_fn, *args) in loads.items()
        }
    changes = {table_name: future.result() for table_name, future in futures.items()}
    store.create_tables()
    return changes


def summarize_changes(changes: Mapping[str, Change]) -> DataFrame:
    """Return each table's row counts before and after, and its inserted and replaced key counts."""

    def count_rows(table_name: str, change: Change) -> DataFrame:
        return change.after.agg(F.count("*").alias("after")).withColumns(
            {
                "table_name": F.lit(table_name),
                "replaced": change.replaced.agg(F.count("*")).scalar(),
                "loaded": change.loaded.agg(F.count("*")).scalar(),
            }
        )

    inserted_count = F.col("loaded") - F.col("replaced")
    return reduce(DataFrame.union, starmap(count_rows, changes.items())).select(
        "table_name",
        (F.col("after") - inserted_count).alias("rows_before"),
        inserted_count.alias("inserted"),
        "replaced",
        F.col("after").alias("rows_after"),
    )


def catch_up_prices(
    store: Store, feed: DataFrame, universe: DataFrame, base_date: dt.date
) -> DataFrame:
    """Load each ticker from its own latest stored date, so that skipped tickers catch up.

    Returns each ticker's start date, the number of dates ``loaded`` and newly ``inserted``, and
    its latest stored bar after the load. Start dates come from the store's ``last_bars`` summary,
    so only the date partitions that receive a bar are read.
    """
    date = F.col("date")
    stored_through = F.col("stored_through")
    last_bars_df = store.last_bars.read().withColumnsRenamed(
        {"date": "stored_through", "close": "was"}
    )
    watermarks_df = materialize(
        universe.select("code")
        .join(last_bars_df, "code", "left")
        .withColumn("start_date", F.coalesce(stored_through, F.lit(FIRST_DATE)))
    )
    deliveries = price_feed.exchange_deliveries(between(feed, end=base_date))
    bars_df = price_feed.get_latest_deliveries(
        _filter_pending_deliveries(deliveries, watermarks_df, high_water_mark(store))
    )
    change = store.prices.upsert(
        bars_df.join(watermarks_df, "code").filter(date >= F.col("start_date"))
    )
    return (
        watermarks_df.join(change.loaded, "code", "left")
        .groupBy(*watermarks_df.columns)
        .agg(
            F.count(date).alias("loaded"),
            F.count(F.when(~date.eqNullSafe(stored_through), date)).alias("inserted"),
            F.coalesce(F.max(date), stored_through).alias("last_date"),
            F.nvl2(F.max(date), F.max_by("close", date), "was").alias("last_close"),
        )
        .drop("stored_through", "was")
    )


def _filter_pending_deliveries(
    deliveries: DataFrame, watermarks_df: DataFrame, default_start: dt.date
) -> DataFrame:
    """Return a superset of the deliveries from each ticker's ``start_date`` on, without a shuffle.

    Most tickers start at ``default_start``, so only lagging tickers need a lookup. If there are
    too many to broadcast, the feed is filtered only by the earliest start date.
    """
    lagging_df = watermarks_df.filter(F.col("start_date") < default_start).select(
        "code", "start_date"
    )
    lagging_count, earliest_start = lagging_df.agg(
        F.count("*"), F.min("start_date")
    ).first()
    deliveries = between(deliveries, earliest_start or default_start)
    if not lagging_count or not fits_broadcast(lagging_count):
        return deliveries
    is_pending = F.col("date") >= F.coalesce("start_date", F.lit(default_start))
    return (
        deliveries.join(F.broadcast(lagging_df), "code", "left")
        .filter(is_pending)
        .drop("start_date")
    )


def append_bars(store: Store, feed: DataFrame) -> DataFrame:
    """Insert the first complete delivery of each new bar, without overwriting stored bars.

    Returns each delivery's ``outcome``: ``inserted``, ``already_stored`` or ``duplicate_in_batch``.
    """
    deliveries = price_feed.exchange_deliveries(feed)
    change = store.prices.insert(price_feed.get_earliest_deliveries(deliveries))
    inserted_df = change.loaded.select(*BAR_KEY, F.col("feed_id").alias("inserted_id"))
    candidates_df = deliveries.select("feed_id", *BAR_KEY).distinct()
    outcome = (
        F.when(F.col("inserted_id").isNull(), "already_stored")
        .when(F.col("inserted_id") == F.col("feed_id"), "inserted")
        .otherwise("duplicate_in_batch")
    )
    joined_df = salted_join(candidates_df, inserted_df, BAR_KEY, "feed_id", "left")
    return joined_df.select(*candidates_df.columns, outcome.alias("outcome"))


def backfill_flows(
    store: Store, files_df: DataFrame, base_date: dt.date, start: dt.date = FIRST_DATE
) -> Change:
    """Upsert net buying for ``start`` through ``base_date`` from downloaded flow files."""
    return store.flows.upsert(
        between(provider_files.daily_flows(files_df), start, base_date)
    )
