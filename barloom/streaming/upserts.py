"""Streaming upserts into keyed tables.

Results are unaffected by arrival order, duplicates or replays, and late data is always accepted.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barloom.operators import investor_trades
from barloom.operators.calendars import collect_distinct_dates, is_in_dates
from barloom.operators.feed import exchange_deliveries, get_latest_deliveries
from barloom.operators.flows import MARKET_MIN_BUY_POWER, with_daily_buy_power
from barloom.operators.skew import join_lookup_table
from barloom.schemas import BAR_KEY, DATE, DOUBLE, LONG, TEXT, schema_of
from barloom.session import materialize
from barloom.sources.keyed_table import TableSpec
from barloom.sources.store import Store
from barloom.streaming import runs

BUY_POWER_ALERTS = TableSpec(
    "buy_power_alerts",
    schema_of(
        code=TEXT,
        date=DATE,
        fetch_id=LONG,
        major_net=LONG,
        market_cap=LONG,
        buy_power=DOUBLE,
    ),
    keys=BAR_KEY,
    dated_by="date",
)
LIVE_FETCHES = TableSpec(
    "live_fetches",
    schema_of(
        code=TEXT,
        date=DATE,
        fetch_id=LONG,
        **dict.fromkeys(investor_trades.LABEL_COLUMNS.values(), LONG),
    ),
    keys=(*BAR_KEY, "fetch_id"),
    dated_by="date",
)


def upsert_prices(
    store: Store, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert exchange deliveries into the price table as they arrive.

    Each stored bar records its source delivery, so an older delivery never overwrites it and the
    query itself is stateless.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.prices.upsert(get_latest_deliveries(batch_df), newer_only=True)

    writer = exchange_deliveries(feed).writeStream.foreachBatch(upsert_batch)
    return runs.start(store, "prices", writer, interval)


def upsert_flows(
    store: Store, trades: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Group investor rows by fetch and upsert the latest complete fetch for each ticker-day.

    ``live_fetches`` retains that fetch, since rows with an alternate label spelling may still add
    to it, along with any later fetches. Earlier fetches are superseded and dropped.
    """
    live_fetches = store.table(LIVE_FETCHES)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        incoming_df = materialize(investor_trades.merge_by_fetch(batch_df))
        dates = collect_distinct_dates(incoming_df)
        combined_df = incoming_df.withColumn("touched", F.lit(True)).unionByName(
            live_fetches.read_dates(dates), allowMissingColumns=True
        )
        fetches_df = investor_trades.merge_by_fetch(combined_df)
        complete_df = investor_trades.filter_complete_fetches(
            investor_trades.sum_labels_by_class(fetches_df)
        )
        latest_df = materialize(investor_trades.get_latest_fetches(complete_df))
        store.flows.upsert(latest_df.filter("touched"), newer_only=True)

        latest_ids_df = latest_df.select(*BAR_KEY, F.col("fetch_id").alias("winner"))
        joined_df = join_lookup_table(fetches_df, latest_ids_df, BAR_KEY, "fetch_id")
        live_fetches.replace_dates(
            joined_df.filter("winner IS NULL OR fetch_id >= winner"), dates
        )

    writer = investor_trades.pivot_net_buying_by_label(trades).writeStream.foreachBatch(
        upsert_batch
    )
    return runs.start(store, "fetches", writer, interval)


def alert_buy_power(
    store: Store,
    trades: DataFrame,
    read_market_caps: Callable[[], DataFrame],
    min_buy_power: float = MARKET_MIN_BUY_POWER,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``buy_power_alerts`` with the ticker-days above ``min_buy_power``.

    Later rows can retract an alert. The state is one row per ticker-day, however often it is
    fetched. Market caps are reloaded for each micro-batch so a long-running stream sees updates.
    """
    alerts = store.table(BUY_POWER_ALERTS)
    should_retract = F.col("buy_power").isNull() | (F.col("buy_power") <= min_buy_power)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df = materialize(batch_df)
        market_caps_df = read_market_caps().filter(
            is_in_dates(collect_distinct_dates(batch_df))
        )
        alerts.upsert(
            with_daily_buy_power(batch_df, market_caps_df), delete_where=should_retract
        )

    writer = investor_trades.major_net_buying(trades).writeStream.outputMode("update")
    return runs.start(
        store, "buy_power_alerts", writer.foreachBatch(upsert_batch), interval
    )
