"""Tests for batch jobs on a persistent store: flags, side effects, idempotency and recovery."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barloom.jobs import backfills, exchange, reports, validation
from barloom.operators.bars import ticker_history
from barloom.operators.flows import Screen
from barloom.operators.listings import ticker_universe
from barloom.plans.definitions import render_sql
from barloom.sources.jdbc import Database
from barloom.sources.store import Store
from tests.awkward_market import august
from tests.builders import make_df, collect_sorted
from tests.comparison import assert_matches_definition, run_sql
from tests.failures import FAILURE_MODES, fail_before_publish

BASE_DATE = august(30)
PERMISSIVE_SCREEN = Screen(min_market_cap=0, min_buy_power=-100)


@pytest.fixture
def universe(landed):
    return ticker_universe(landed["listings"], BASE_DATE)


def test_daily_load_recovers_from_failure_and_is_idempotent(store, landed, awkward):
    tables = "daily_price", "daily_price", "company_info", "daily_agent"
    for inject_failure, table in zip(FAILURE_MODES * 2, tables):
        with inject_failure(table):
            exchange.daily_load(store, landed, BASE_DATE)
    exchange.daily_load(store, landed, BASE_DATE)
    rerun_summary = exchange.summarize_changes(
        exchange.daily_load(store, landed, BASE_DATE)
    )
    assert collect_sorted(rerun_summary, "inserted") == [(0,)] * 3
    for table in (store.companies, store.prices, store.flows):
        assert_matches_definition(table.read(), f"load_{table.spec.name}", awkward)


def test_daily_load_skips_disabled_tables(spark, tmp_path, landed, awkward):
    store = Store(spark, str(tmp_path))
    changes = exchange.daily_load(
        store, landed, BASE_DATE, companies=False, flows=False
    )
    assert list(changes) == ["daily_price"]
    assert_matches_definition(store.prices.read(), "bootstrap_daily_price", awkward)
    for table in (store.companies, store.flows):
        assert table.exists() and table.read().isEmpty()


def test_append_bars_is_idempotent(store, landed):
    before_df = store.prices.read()
    inserted_df = exchange.append_bars(store, landed["price_feed"]).filter(
        "outcome = 'inserted'"
    )
    rerun_df = exchange.append_bars(store, landed["price_feed"])
    assert collect_sorted(rerun_df.select("outcome").distinct()) == [
        ("already_stored",)
    ]
    added_df = store.prices.read().exceptAll(before_df)
    assert collect_sorted(added_df, "code", "date") == collect_sorted(
        inserted_df, "code", "date"
    )
    assert before_df.exceptAll(store.prices.read()).isEmpty()


def test_catch_up_prices_reports_inserted_count_and_is_idempotent(
    store, landed, universe, awkward
):
    initial_count = store.prices.read().count()
    with fail_before_publish("daily_price"):
        exchange.catch_up_prices(store, landed["price_feed"], universe, BASE_DATE)
    summary_df = exchange.catch_up_prices(
        store, landed["price_feed"], universe, BASE_DATE
    )
    assert_matches_definition(summary_df, "catch_up_prices", awkward)
    stored_rows = collect_sorted(store.prices.read())
    assert (
        len(stored_rows) == initial_count + summary_df.agg(F.sum("inserted")).first()[0]
    )
    exchange.catch_up_prices(store, landed["price_feed"], universe, BASE_DATE)
    assert collect_sorted(store.prices.read()) == stored_rows


def test_backfill_flows_is_idempotent(store, landed, awkward):
    for inject_failure in FAILURE_MODES:
        with inject_failure("daily_agent"):
            exchange.backfill_flows(store, landed["provider_files"], BASE_DATE)
    exchange.backfill_flows(store, landed["provider_files"], BASE_DATE)
    assert_matches_definition(store.flows.read(), "backfill_daily_agent", awkward)


@pytest.mark.parametrize("broadcast", [True, False])
def test_backfill_missing_flows_is_insert_only_and_recovers_from_failure(
    store, landed, awkward, monkeypatch, broadcast
):
    monkeypatch.setattr(backfills, "fits_broadcast", lambda _: broadcast)
    before_df = exchange.daily_load(store, landed, BASE_DATE)["daily_agent"].after
    with fail_before_publish("daily_agent"):
        backfills.backfill_missing_flows(store, landed, BASE_DATE)
    result = backfills.backfill_missing_flows(
        Store(store.spark, store.root), landed, BASE_DATE
    )
    assert_matches_definition(result, "repair_flow_gaps", awkward)
    expected = collect_sorted(
        before_df.unionByName(result.filter("source IS NOT NULL").drop("source"))
    )
    assert collect_sorted(store.flows.read()) == expected
    assert set(
        collect_sorted(
            backfills.backfill_missing_flows(store, landed, BASE_DATE), "source"
        )
    ) == {(None,)}
    assert collect_sorted(store.flows.read()) == expected


def test_jdbc_key_column_is_sized_to_fit_data(spark):
    database = Database.embedded(spark)
    rows = [("7" * 400,), ("한🙂",)]
    database.replace_table("codes", make_df(spark, rows, "code string"), keys=["code"])
    assert collect_sorted(database.query("SELECT * FROM codes")) == rows


def test_replace_table_leaves_no_duplicates_after_task_retry(
    spark, landed, monkeypatch
):
    database = Database.embedded(spark)
    companies = landed["company_info"]
    original_fill = Database._fill
    attempt_dfs = [companies, companies.union(companies.limit(1))]
    monkeypatch.setattr(
        Database,
        "_fill",
        lambda self, table, _, keys: original_fill(
            self, table, attempt_dfs.pop(), keys
        ),
    )
    database.replace_table("companies", companies, keys=["code"])
    assert collect_sorted(database.query("SELECT * FROM companies")) == collect_sorted(
        companies
    )


def test_every_feed_record_is_either_accepted_or_rejected(store, landed, universe):
    feed = landed["price_feed"]
    validation.validate_feed(store, feed, universe, BASE_DATE)
    accepted, rejected = (
        collect_sorted(store.table(spec).read().dropna(subset="feed_id"), "feed_id")
        for spec in (validation.FEED_ACCEPTED, validation.FEED_REJECTS)
    )
    feed_ids_df = feed.filter("provider = 'exchange'").select("feed_id").distinct()
    assert accepted and rejected
    assert sorted(accepted + rejected) == collect_sorted(feed_ids_df)


def test_screen_rerun_overwrites_only_its_base_date(store, landed):
    for base_date in (august(4), august(10)):
        reports.write_report(store, landed, base_date)
        reports.write_screen(store, landed, base_date, PERMISSIVE_SCREEN)
    screens_table = store.table(reports.SCREENS)
    picks = collect_sorted(screens_table.read())
    with pytest.raises(LookupError, match="no report of 2023-08-04"):
        reports.write_screen(store, landed, august(4))
    assert collect_sorted(screens_table.read()) == picks
    assert set(collect_sorted(screens_table.read(), "base_date")) == {
        (august(4),),
        (august(10),),
    }
    assert reports.write_screen(
        store, landed, august(10), Screen(min_buy_power=1e9)
    ).isEmpty()
    assert set(collect_sorted(screens_table.read(), "base_date")) == {(august(4),)}


def test_screen_requires_report_and_report_flag_takes_precedence(
    store, landed, awkward
):
    with pytest.raises(LookupError, match="no report"):
        reports.write_report_or_screen(store, landed, august(10), screen=True)
    reports.write_report(store, landed, august(4))
    report_df = reports.write_report_or_screen(
        store, landed, august(10), report=True, screen=True
    )
    assert_matches_definition(report_df, "flow_correlation_report", awkward)
    assert not store.table(reports.SCREENS).exists()


def test_end_of_day_job_recovers_from_failure_between_stages(store, landed, awkward):
    for inject_failure in FAILURE_MODES:
        with inject_failure("flow_report"):
            reports.run_end_of_day(store, landed, BASE_DATE)
    reports.run_end_of_day(store, landed, BASE_DATE, PERMISSIVE_SCREEN)
    expected = run_sql(render_sql("load_report_screen"), awkward).to_pylist()
    picks = [
        (row["code"],)
        for row in expected
        if row["leader"] and row["buy_power"] is not None
    ]
    assert picks
    assert collect_sorted(
        store.table(reports.SCREENS).read_dates([BASE_DATE]), "code"
    ) == sorted(picks)
    assert store.table(reports.REPORT).read().count() == len(expected)
