"""Tests that streams match their batch definitions across micro-batches, failures and restarts."""

import os
import random
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barloom.plans.catalog import QUERIES
from barloom.schemas import DAILY_PRICE, INPUT_TABLES, INVESTOR_LABELS
from barloom.sources.tables import Tables
from barloom.streaming import monitors, signals, upserts
from tests.builders import make_arrow_table, day, make_df, collect_sorted
from tests.comparison import assert_matches_definition
from tests.failures import FAILURE_MODES

NUM_BATCHES = 3


class LandingZone:
    """A streaming source directory that receives a table one file at a time."""

    def __init__(self, spark, landing_dir, source):
        self.tables = Tables(spark, str(landing_dir))
        self.folder = landing_dir
        self.source = source

    def add(self, table_name: str, batch: pa.Table):
        """Write the batch as a new Parquet file and return the table as a streaming DataFrame."""
        table_dir = self.folder / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        pq.write_table(batch, table_dir / f".{file_index}")
        if file_index == 2:
            # Simulate a file moved from an archive, which keeps its old modification time.
            os.utime(table_dir / f".{file_index}", (1e9, 1e9))
        (table_dir / f".{file_index}").rename(table_dir / f"{file_index}.parquet")
        return self.tables.stream(table_name)

    def in_pieces(self, table_name: str, ordered_by: str | None = None) -> Iterator:
        """Write the source table in slightly overlapping batches, each in random row order."""
        rng = random.Random(2)
        table = pq.read_table(f"{self.source}/{table_name}.parquet")
        table = table.sort_by(ordered_by) if ordered_by else table
        batch_size = len(table) // NUM_BATCHES + 1
        for start in range(0, len(table), batch_size):
            indices = range(max(0, start - 9), min(start + batch_size, len(table)))
            yield self.add(table_name, table.take(rng.sample(indices, len(indices))))


@pytest.fixture
def landing(spark, tmp_path, awkward) -> LandingZone:
    return LandingZone(spark, tmp_path / "landing", awkward)


def run_with_failures(streams: Iterator, start_query, failing_table: str) -> None:
    for batch_index, stream_df in enumerate(streams):
        if batch_index in (1, 2):
            with FAILURE_MODES[batch_index - 1](failing_table):
                start_query(stream_df).awaitTermination()
        start_query(stream_df).awaitTermination()


def test_upsert_flows_handles_fetches_split_across_batches(store, landing, awkward):
    streams = landing.in_pieces("investor_trades")
    run_with_failures(
        streams, lambda df: upserts.upsert_flows(store, df), "daily_agent"
    )
    assert_matches_definition(store.flows.read(), "stream_agent_upsert", awkward)


def test_buy_power_alerts_handle_out_of_order_rows(store, landing, landed, awkward):
    run_with_failures(
        landing.in_pieces("investor_trades"),
        lambda df: upserts.alert_buy_power(store, df, lambda: landed["market_caps"]),
        "buy_power_alerts",
    )
    alerts_df = store.table(upserts.BUY_POWER_ALERTS).read()
    assert_matches_definition(alerts_df, "stream_buy_power_alerts", awkward)


def test_newer_fetch_retracts_alert_and_stale_fetch_does_not_restore_it(
    spark, store, landing
):
    market_caps_df = make_df(spark, [("A", day(1), 1_000)], INPUT_TABLES["market_caps"])
    for fetch_id, label, expected in (
        (2, "투신", [(50,)]),
        (3, "개인", []),
        (2, "사모", []),
    ):
        row = fetch_id, "A", day(1), label, 0, 50, 50
        trades_df = landing.add(
            "investor_trades", make_arrow_table([row], INPUT_TABLES["investor_trades"])
        )
        upserts.alert_buy_power(
            store, trades_df, lambda: market_caps_df
        ).awaitTermination()
        assert (
            collect_sorted(store.table(upserts.BUY_POWER_ALERTS).read(), "major_net")
            == expected
        )


def test_upsert_flows_evicts_superseded_fetches_and_accepts_late_rows(store, landing):
    labels = [aliases[0] for aliases in INVESTOR_LABELS.values()]

    def make_fetch(fetch_id: int, day_num: int, fetch_labels: list[str]) -> list[tuple]:
        return [
            (fetch_id, "A", day(day_num), label, 0, 0, fetch_id)
            for label in fetch_labels
        ]

    batches = [
        make_fetch(1, 1, labels)
        + make_fetch(2, 1, labels[:5])
        + make_fetch(3, 1, labels[:11]),
        make_fetch(9, 900, labels) + make_fetch(4, 1, labels[:1]),
        make_fetch(3, 1, labels[10:]),
        make_fetch(2, 1, labels[5:]) + make_fetch(1, 1, labels),
        make_fetch(3, 1, [INVESTOR_LABELS["yk"][1]]) + make_fetch(5, 2, labels),
    ]
    schema = INPUT_TABLES["investor_trades"]
    streams = (
        landing.add("investor_trades", make_arrow_table(rows, schema))
        for rows in batches
    )
    run_with_failures(
        streams, lambda df: upserts.upsert_flows(store, df), "live_fetches"
    )
    actual = collect_sorted(store.flows.read().filter("code = 'A'"), "date", "kt", "yk")
    assert actual == [(day(1), 3, 6), (day(2), 5, 5), (day(900), 9, 9)]
    assert collect_sorted(store.table(upserts.LIVE_FETCHES).read(), "fetch_id") == [
        (3,),
        (4,),
        (5,),
        (9,),
    ]


def test_feed_health_counts_deduplicated_rows_by_utc_hour(
    spark, store, landing, awkward
):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        streams = landing.in_pieces("price_feed")
        run_with_failures(
            streams, lambda df: monitors.watch_health(store, df), "feed_health"
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    health_df = store.table(monitors.FEED_HEALTH).read()
    assert_matches_definition(health_df, "stream_feed_monitor", awkward)


def test_late_bars_are_counted_and_written_exactly_once(store, landing, awkward):
    streams = landing.in_pieces("price_feed", ordered_by="feed_id")
    run_with_failures(
        streams, lambda df: monitors.watch_late_bars(store, df), "arrivals"
    )
    arrivals_df = store.table(monitors.ARRIVALS).read().drop("last_feed_id")
    assert_matches_definition(arrivals_df, "stream_late_bars", awkward)
    late_bars_df = store.table(monitors.LATE_BARS).read()
    actual_df = late_bars_df.groupBy("code").agg(F.count("*"), F.min("date"))
    expected_df = arrivals_df.filter("late_rows > 0").select(
        "code", "late_rows", "recompute_from"
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


@pytest.mark.parametrize("name", ["stream_sma_signals", "stream_rsi_alerts"])
def test_signal_state_persists_across_restarts(spark, store, landing, awkward, name):
    for _ in landing.in_pieces("daily_price", ordered_by="date"):
        result_df = QUERIES[name](spark, landing.tables.folder, root=store.root)
    assert len(list(Path(store.root).glob("progress/*/commits/[0-9]"))) == NUM_BATCHES
    assert_matches_definition(result_df, name, awkward)


def test_running_stream_flags_late_bars_without_updating_state(store, landing):
    def write_bars(*bars):
        rows = [("A", day(day_num), 1, 1, 1, close, 1, None) for day_num, close in bars]
        return landing.add("daily_price", make_arrow_table(rows, DAILY_PRICE))

    tracker = signals.MovingAverageSignals(period=2, first_bar=2)
    query = signals.track(
        store, write_bars((2, 10), (3, 20), (3, 20)), tracker, interval="1 second"
    )
    try:
        query.processAllAvailable()
        write_bars((1, 999), (3, 999), (4, 18))
        query.processAllAvailable()
    finally:
        query.stop()
    columns = "late", "date", "close", "sma", "action", "holding"
    assert collect_sorted(signals.read_tracker_output(store, tracker), *columns) == [
        (False, day(2), 10, None, None, False),
        (False, day(3), 20, 15, "buy", True),
        (False, day(4), 18, 19, "sell", False),
        (True, day(1), 999, None, None, None),
        (True, day(3), 20, None, None, None),
        (True, day(3), 999, None, None, None),
    ]
