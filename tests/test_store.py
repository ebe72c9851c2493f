"""Tests for store reads: session catalog, pruning, bucketing, bind parameters and latest bars."""

import random
import re

import pytest
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.jobs import exchange
from barloom.operators.flows import build_flow_panel
from barloom.plans import flows, indicators, loads, lookups, markets, rules
from barloom.plans.definitions import render_sql
from barloom.schemas import DAILY_PRICE, INPUT_TABLES, INVESTOR_LABELS, OHLCV
from barloom.sources.store import TABLE_SPECS, Store
from tests.awkward_market import HOT_CODE, august
from tests.builders import day, make_df, collect_sorted
from tests.comparison import assert_matches_definition, assert_same_table, run_sql
from tests.event_log import measured
from tests.failures import FAILURE_MODES, fail_after_publish, fail_before_publish

# Dimensions of the synthetic market dataset.
TICKERS, DAYS, BUCKETS = 16_000, 12, 8


def generate_daily_prices(spark, num_tickers: int = TICKERS) -> DataFrame:
    value_cols = (
        (F.xxhash64("id", F.lit(c)) % 99).alias(c) for c in (*OHLCV, *INVESTOR_LABELS)
    )
    return spark.range(num_tickers * DAYS).select(
        F.format_string("%06d", F.col("id") % num_tickers).alias("code"),
        F.date_add(F.lit(day(1)), (F.col("id") / num_tickers).cast("int")).alias(
            "date"
        ),
        F.lit(0).alias("chg"),
        *value_cols,
    )


def make_populated_store(
    spark, root, num_tickers: int = TICKERS, num_buckets: int | None = None
) -> Store:
    store = Store(spark, str(root), buckets=num_buckets)
    df = generate_daily_prices(spark, num_tickers)
    company_exprs = "code", "code AS name", "'KOSPI' AS market", "date AS last_update"
    store.companies.replace(
        df.filter(F.col("date") == day(1)).selectExpr(*company_exprs)
    )
    store.prices.replace(df)
    store.flows.replace(df)
    return store


@pytest.fixture(scope="module")
def plain(spark, tmp_path_factory) -> Store:
    return make_populated_store(spark, tmp_path_factory.mktemp("plain"))


@pytest.fixture(scope="module")
def bucketed(spark, tmp_path_factory) -> Store:
    return make_populated_store(
        spark, tmp_path_factory.mktemp("bucketed"), 800, BUCKETS
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_bars_df(spark, *rows: tuple) -> DataFrame:
    return make_df(
        spark,
        [(code, day(n), 1, 1, 1, close, 1, 0) for code, n, close in rows],
        DAILY_PRICE,
    )


def test_snapshot_prunes_to_single_date_partition(spark, plain, awkward, tmp_path):
    snapshot_df = lookups.market_snapshot(spark, awkward, day(5), plain.root)
    assert re.search(
        r"PartitionFilters: \[[^\]]*\(date#\d+ = 2023-01-05\)",
        get_executed_plan(snapshot_df),
    )
    with measured(spark, tmp_path) as metrics:
        assert snapshot_df.toArrow().num_rows == TICKERS
    assert metrics["rows_read"] == 2 * TICKERS


def test_ticker_lookup_skips_unmatched_parquet_pages(spark, plain, tmp_path):
    with measured(spark, tmp_path) as metrics:
        actual = collect_sorted(
            lookups.read_ticker_series(spark, plain.root, "004321"), "bar_no"
        )
    assert actual == [(i + 1,) for i in range(DAYS)]
    assert metrics["rows_read"] <= TICKERS * DAYS / 10


def test_ticker_lookup_skips_pages_after_loading_small_dataset(
    spark, data_root, tmp_path
):
    root = str(tmp_path / "store")
    total_rows = loads.load_daily_price(
        spark, str(data_root / "sf0.1"), root=root
    ).count()
    with measured(spark, tmp_path) as metrics:
        assert lookups.read_ticker_series(spark, root).toArrow().num_rows > 400
    assert metrics["rows_read"] < total_rows / 10


def test_ticker_lookup_prunes_to_single_bucket(spark, bucketed, tmp_path):
    series_df = lookups.read_ticker_series(spark, bucketed.root, "000321")
    assert f"SelectedBucketsCount: 1 out of {BUCKETS}" in get_executed_plan(series_df)
    with measured(spark, tmp_path) as metrics:
        assert collect_sorted(series_df, "code") == [("000321",)] * DAYS
    assert (
        metrics["rows_read"] < 1.3 * 800 * DAYS / BUCKETS
        and not metrics["rows_shuffled"]
    )


def test_bucketing_avoids_shuffle_for_flow_panel(spark, bucketed, tmp_path):
    bucketed.prices.upsert(
        make_bars_df(spark, ("000007", 3, 1_000), ("000008", DAYS, 2_000))
    )
    with measured(spark, tmp_path) as metrics:
        panel = flows.cumulative_flow_panel(spark, bucketed.root, day(DAYS)).toArrow()
    assert (panel.num_rows, metrics["rows_shuffled"]) == (800 * DAYS, 0)
    unbucketed_dfs = (
        table.read() for table in (bucketed.prices, bucketed.flows, bucketed.companies)
    )
    assert_same_table(panel, build_flow_panel(*unbucketed_dfs, day(DAYS)).toArrow())


@pytest.mark.parametrize("query", [indicators.macd, rules.rsi_rule_summary])
def test_bucketing_avoids_shuffle_for_indicators_and_rules(spark, bucketed, query):
    assert "Exchange" not in get_executed_plan(query(spark, bucketed.root))


def test_bucket_count_is_persisted_with_table(spark, bucketed):
    reopened = Store(spark, bucketed.root)
    reopened.prices.upsert(make_bars_df(spark, ("000009", 4, 5)))
    assert (day(4), 5) in collect_sorted(
        reopened["daily_price"].filter("code = '000009'"), "date", "close"
    )
    with pytest.raises(ValueError, match=f"created with {BUCKETS} buckets"):
        Store(spark, bucketed.root, buckets=3).prices.read()


def test_create_store_copies_data_with_new_bucket_count(spark, bucketed, tmp_path):
    inventory_df = loads.create_store(
        spark, bucketed.root, str(tmp_path), buckets=2, database="copied"
    )
    assert collect_sorted(inventory_df) == collect_sorted(bucketed.inventory())
    series_df = spark.table("copied.daily_price").filter("code = '000321'")
    assert "SelectedBucketsCount: 1 out of 2" in get_executed_plan(
        series_df.groupBy("code").count()
    )
    assert collect_sorted(series_df) == collect_sorted(
        bucketed.prices.read().filter("code = '000321'")
    )


def test_catalog_tables_have_declared_schemas_before_and_after_load(
    spark, landed, awkward, tmp_path
):
    store = Store(spark, str(tmp_path / "it's a 100% store"), database="typed")
    store.create_tables()
    for name, spec in TABLE_SPECS.items():
        df = spark.table(f"typed.{name}")
        assert (df.schema, df.count()) == (spec.schema, 0)
        assert spark.catalog.getTable(f"typed.{name}_files").tableType == "EXTERNAL"
    exchange.daily_load(store, landed, august(30))
    assert spark.table("typed.daily_price").schema == DAILY_PRICE
    assert_matches_definition(
        spark.table("typed.daily_price"), "bootstrap_daily_price", awkward
    )
    assert (
        collect_sorted(spark.table("typed.company_info"))
        == collect_sorted(store.companies.read())
        != []
    )
    with pytest.raises(AnalysisException):
        spark.sql("INSERT INTO typed.daily_price SELECT * FROM typed.daily_price")
    with pytest.raises(ValueError, match="choose another database"):
        Store(spark, str(tmp_path / "other"), database="typed").create_tables()


def test_catalog_reflects_external_writes_without_deleting_files(spark, tmp_path):
    reader, writer = (
        Store(spark, str(tmp_path), database=name) for name in ("reader", "writer")
    )
    writer.prices.upsert(make_bars_df(spark, ("A", 1, 1), ("A", 2, 2), ("A", 3, 3)))
    original_df = writer.prices.read()
    assert collect_sorted(reader["daily_price"], "close") == [(1,), (2,), (3,)]
    writer.prices.upsert(make_bars_df(spark, ("A", 2, 20), ("A", 4, 4)))
    writer.prices.replace_dates(make_bars_df(spark), [day(3)])
    assert collect_sorted(reader["daily_price"], "close") == [(1,), (4,), (20,)]
    assert collect_sorted(original_df, "close") == [(1,), (2,), (3,)]


def test_catalog_detects_replaced_store_at_same_path(spark, tmp_path):
    link = tmp_path / "store"
    for close in (1, 2):
        (target := tmp_path / f"store-{close}").mkdir()
        Store(spark, str(target)).prices.upsert(make_bars_df(spark, ("A", 1, close)))
        link.unlink(missing_ok=True)
        link.symlink_to(target)
        assert collect_sorted(Store(spark, str(link))["daily_price"], "close") == [
            (close,)
        ]


def test_store_views_reflect_loaded_data(spark, awkward, tmp_path):
    root = str(tmp_path / "store")
    for inject_failure in FAILURE_MODES:
        with inject_failure("daily_price"):
            loads.load_and_view_store(spark, awkward, root=root)
    overview_df = loads.load_and_view_store(spark, awkward, root=root)
    assert_matches_definition(overview_df, "load_and_view_store", awkward)

    for name in INPUT_TABLES:
        df = (
            Store(spark, root)[name]
            if name in TABLE_SPECS
            else spark.read.parquet(f"{awkward}/{name}.parquet")
        )
        df.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    for view in (
        lookups.read_ticker_series,
        lookups.resample_ohlcv,
        markets.market_breadth,
    ):
        assert_matches_definition(view(spark, root), view.__name__, str(tmp_path))
    for view, date_map in (
        (lookups.market_snapshot, {"2023-08-08": "2023-08-30"}),
        (
            flows.cumulative_flow_panel,
            {"2023-04-10": "2023-04-30", "2023-08-10": "2023-08-30"},
        ),
    ):
        reference_sql = re.sub(
            "|".join(date_map),
            lambda match: date_map[match[0]],
            render_sql(view.__name__),
        )
        actual = view(spark, awkward, august(30), root).toArrow()
        assert august(30) in actual["date"].to_pylist()
        assert_same_table(actual, run_sql(reference_sql, str(tmp_path)))

    max_date_sql = "SELECT max(date) FROM daily_price WHERE code = ?"
    assert collect_sorted(
        lookups.custom_store_query(spark, root, max_date_sql, [HOT_CODE])
    ) == [(august(30),)]
    joined_df = lookups.custom_store_query(spark, root)
    assert (
        len(
            set(
                re.findall(
                    r"PartitionFilters: \[[^\]]*2023-04-10",
                    get_executed_plan(joined_df),
                )
            )
        )
        == 2
    )
    assert_matches_definition(joined_df, "custom_store_query", str(tmp_path))


def test_sql_returns_declared_schemas_before_first_load(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    for name, spec in TABLE_SPECS.items():
        df = store.sql(f"SELECT * FROM {name};")
        assert (df.schema, df.count()) == (spec.schema, 0)
    assert not (tmp_path / "store").exists()


def test_prices_only_store_is_readable_but_missing_path_raises(spark, tmp_path):
    root = str(tmp_path / "store")
    Store(spark, root).prices.upsert(make_bars_df(spark, ("A", 1, 1), ("A", 2, 2)))
    join_sql = "SELECT close, name FROM daily_price LEFT JOIN company_info USING (code)"
    assert collect_sorted(lookups.custom_store_query(spark, f"{root}/", join_sql)) == [
        (1, None),
        (2, None),
    ]
    assert flows.cumulative_flow_panel(spark, root, day(2)).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        lookups.read_ticker_series(spark, f"{root}-mistyped")


def test_bind_parameters_prevent_sql_injection(spark, tmp_path):
    # Synthetic SQL injection payloads.
    codes = [
        "' OR '1' = '1",
        "x'; DROP TABLE daily_price; --",
        "\\' OR 1=1 --",
        ":code",
        "?",
        "{a}",
    ]
    codes += ["${spark.master}", "/* \\", '"']
    store = Store(spark, str(tmp_path))
    store.prices.upsert(
        make_bars_df(spark, *((code, 1, close) for close, code in enumerate(codes)))
    )
    query = """WITH own AS (SELECT * FROM daily_price)
        SELECT close, '{x}' FROM own WHERE code = :code -- the end"""
    for close, code in enumerate(codes):
        assert collect_sorted(store.sql(query, {"code": code})) == [(close, "{x}")]
    assert store.sql(query, {"code": None}).isEmpty()
    with pytest.raises(ParseException):
        store.sql(f"DROP TABLE {store.database}.daily_price_files")
    sorted_rows = store.sql(
        "SELECT close FROM daily_price ORDER BY close DESC"
    ).collect()
    assert [row.close for row in sorted_rows] == list(reversed(range(len(codes))))


def test_last_bars_stay_consistent_across_random_writes_and_failures(spark, tmp_path):
    rng = random.Random(5)
    store = Store(spark, str(tmp_path))
    for step in range(12):
        keys = {(rng.choice("ABCD"), rng.randint(1, 6)) for _ in range(5)}
        batch_df = make_bars_df(
            spark, *((*key, rng.choice([None, step])) for key in keys)
        )
        if step % 4 == 0:
            store.prices.upsert(batch_df)
        elif step % 4 == 1:
            with fail_after_publish("daily_price"):
                store.prices.upsert(batch_df)
        elif step % 4 == 2:
            store.prices.replace_between(batch_df.limit(1), day(rng.randint(2, 6)))
        else:
            store.prices.upsert(batch_df, delete_where=F.col("code") < "C")
        latest_by_code = {
            code: (code, *rest)
            for code, *rest in collect_sorted(
                store.prices.read(), "code", "date", "close"
            )
        }
        if step % 3:
            assert collect_sorted(store.last_bars.read()) == list(
                latest_by_code.values()
            )


@pytest.mark.parametrize("restarted", [False, True])
def test_catch_up_does_not_scan_historical_partitions(spark, tmp_path, restarted):
    store = Store(spark, str(tmp_path / "store"))
    num_tickers = 200
    num_days = 30
    store.prices.replace(
        make_bars_df(
            spark,
            *(
                (str(n), offset + 1, 1)
                for n in range(num_tickers)
                for offset in range(num_days)
            ),
        )
    )
    if restarted:
        with fail_before_publish("last_bars"):
            store.prices.upsert(make_bars_df(spark, ("1", num_days, 7)))
    for partition_dir in (tmp_path / "store" / "daily_price").glob(
        "*/date=2023-01-[012]*"
    ):
        for file in partition_dir.glob("*.parquet"):
            file.write_bytes(b"spoiled by the test, so that reading it would fail")

    feed_row = (1, None, "exchange", "0", day(num_days + 1), 1, 1, 1, 9, 1, 1, 0.0)
    feed_df = make_df(spark, [feed_row], INPUT_TABLES["price_feed"])
    universe_df = make_df(spark, [("0",), ("1",), ("new",)], "code string")
    summary_df = exchange.catch_up_prices(
        Store(spark, store.root), feed_df, universe_df, day(num_days + 1)
    )
    assert collect_sorted(summary_df) == [
        ("0", day(num_days), 1, 1, day(num_days + 1), 9),
        ("1", day(num_days), 0, 0, day(num_days), 7 if restarted else 1),
        ("new", exchange.FIRST_DATE, 0, 0, None, None),
    ]
    lag_counts_df = exchange.ticker_marks(store).groupBy("days_behind").count()
    assert collect_sorted(lag_counts_df) == [(0, 1), (1, num_tickers - 1)]


@pytest.mark.parametrize("few_are_behind", [True, False])
def test_catch_up_shuffles_only_pending_feed_rows_when_broadcasting(
    spark, tmp_path, monkeypatch, few_are_behind
):
    monkeypatch.setattr(exchange, "fits_broadcast", lambda _: few_are_behind)
    store = Store(spark, str(tmp_path / "store"))
    num_tickers = 100
    date_col = F.col("date")
    prices_df = generate_daily_prices(spark, num_tickers).filter(date_col < day(DAYS))
    store.prices.replace(
        prices_df.filter((F.col("code") != "000007") | (date_col <= day(3)))
    )
    feed_dates = F.explode(F.sequence(F.lit(day(-300)), F.lit(day(DAYS))))
    universe_df = spark.range(num_tickers + 1).select(
        F.format_string("%06d", "id").alias("code")
    )
    value_cols = dict.fromkeys(("feed_id", *OHLCV, "traded_value", "chg"), F.lit(1))
    feed_df = universe_df.withColumns(
        {"date": feed_dates, "provider": F.lit("exchange"), **value_cols}
    )
    with measured(spark, tmp_path) as metrics:
        summary_df = exchange.catch_up_prices(store, feed_df, universe_df, day(DAYS))
    assert collect_sorted(summary_df.groupBy("loaded").count()) == [
        (2, num_tickers - 1),
        (DAYS - 2, 1),
        (313, 1),
    ]
    assert (metrics["rows_shuffled"] < feed_df.count() / 5) == few_are_behind
