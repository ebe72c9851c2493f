"""Streaming queries that process all available input and return their stored output.

Rerunning a query with the same ``root`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.sources.store import Store, take_over
from barloom.sources.tables import Tables
from barloom.streaming import monitors, signals, upserts


def stream_price_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the feed into the price table; late corrections overwrite older bars."""
    store, tables = take_over(spark, data_dir, root)
    upserts.upsert_prices(store, tables.stream("price_feed")).awaitTermination()
    return store.prices.read()


def stream_agent_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert investor trades into the flow table as each fetch completes."""
    store, tables = take_over(spark, data_dir, root)
    upserts.upsert_flows(store, tables.stream("investor_trades")).awaitTermination()
    return store.flows.read()


def stream_buy_power_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain alerts for ticker-days on which major investors bought over 0.1% of market cap."""
    store = Store(spark, root)
    tables = Tables(spark, data_dir)
    trades = tables.stream("investor_trades")
    upserts.alert_buy_power(
        store, trades, lambda: tables["market_caps"]
    ).awaitTermination()
    return store.table(upserts.BUY_POWER_ALERTS).read()


def _read_on_time_signals(
    store: Store, tables: Tables, tracker: signals.Tracker
) -> DataFrame:
    signals.track(store, tables.stream("daily_price"), tracker).awaitTermination()
    return (
        signals.read_tracker_output(store, tracker).filter(~F.col("late")).drop("late")
    )


def stream_sma_signals(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the 15-bar moving average, regime and buy or sell signal for each on-time bar."""
    return _read_on_time_signals(
        Store(spark, root), Tables(spark, data_dir), signals.MovingAverageSignals()
    )


def stream_rsi_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Emit an alert for each bar on which a ticker's RSI enters the oversold or overbought zone."""
    return _read_on_time_signals(
        Store(spark, root), Tables(spark, data_dir), signals.RsiAlerts()
    )


def stream_late_bars(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each ticker's new, resent and late bar counts and the date to recompute from.

    A late bar invalidates every indicator value after its date.
    """
    store = Store(spark, root)
    tables = Tables(spark, data_dir)
    monitors.watch_late_bars(store, tables.stream("price_feed")).awaitTermination()
    return store.table(monitors.ARRIVALS).read().drop("last_feed_id")


def stream_feed_monitor(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count feed records, incomplete bars and bars for past dates per provider and hour."""
    store = Store(spark, root)
    tables = Tables(spark, data_dir)
    monitors.watch_health(store, tables.stream("price_feed")).awaitTermination()
    return store.table(monitors.FEED_HEALTH).read()
