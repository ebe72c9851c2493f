"""Test investor flows and screens against hand-computed values."""

import pytest

from barloom.functions.investors import buy_power, leading_side
from barloom.operators import flows, investor_trades
from barloom.schemas import INPUT_TABLES
from tests.builders import day, make_df, make_ticker_df, collect_sorted, values


def make_trades_df(spark, *rows):
    trade_rows = [
        (fetch_id, "A", day(1), label, 0, net, net) for fetch_id, label, net in rows
    ]
    return make_df(spark, trade_rows, INPUT_TABLES["investor_trades"])


def test_leading_side_must_exceed_other_side_and_threshold(spark):
    df = make_ticker_df(
        spark, inst=[0.9, 0.1, 0.9, 0.8, 0.9], foreign=[0.85, 0.81, 0.9, 0.1, None]
    )
    labelled_df = df.withColumn(
        "leader", leading_side("inst", "foreign", threshold=0.8)
    )
    assert values(labelled_df, "leader") == ["inst", "foreign", "", "", ""]


def test_buy_power_requires_positive_market_cap(spark):
    df = make_ticker_df(spark, net=[5, 5, 5, 5], cap=[1_000, 0, -1, None])
    assert values(df.withColumn("power", buy_power("net", "cap")), "power") == [
        0.5,
        *[None] * 3,
    ]


def test_screen_requires_leader_and_values_above_thresholds(spark):
    df = make_ticker_df(
        spark,
        leader=["inst", "", "inst", "inst", "inst"],
        market_cap=[2 * 10**11, 2 * 10**11, 10**11, 2 * 10**11, 2 * 10**11],
        net=[4 * 10**8 + 1, 10**9, 10**9, 4 * 10**8, None],
    ).withColumn("buy_power", buy_power("net", "market_cap"))
    screened_df = df.withColumn("selected", flows.Screen().selects())
    assert values(screened_df, "selected") == [True, False, False, False, False]


def test_uses_latest_fetch_and_sums_pension_label_variants(spark):
    older = (1, "투신", 1_000), (1, "사모", 1_000)
    newer = (
        (2, "연기금 등", 1),
        (2, "연기금 등", 1),
        (2, "연기금등", 20),
        (2, "사모", None),
    )
    trades_df = make_trades_df(spark, *older, *newer, (2, "기관합계", 300))
    assert collect_sorted(
        investor_trades.major_net_buying(trades_df), "fetch_id", "major_net"
    ) == [(2, 21)]
    latest_df = investor_trades.get_latest_fetches(
        investor_trades.aggregate_fetches(trades_df)
    )
    assert collect_sorted(latest_df, "ts", "sm", "yk") == [(None, None, 21)]
    assert collect_sorted(
        investor_trades.totals_by_investor(trades_df), "investor", "net", "days"
    ) == [
        ("기관합계", 300, 1),
        ("사모", None, 1),
        ("연기금 등", 21, 1),
    ]


def test_correlation_report_is_per_ticker_and_ignores_future_dates(spark):
    net_flows = {
        "ts": [1] * 6,
        "sm": [2] * 6,
        "yk": [0] * 6,
        "fr": [1, -1, 1, -1, 1, 99],
    }
    closes = {"A": [1, 2, 3, 4, 5, 0], "B": [8, 7, 8, 7, 8, 0], "halted": [3] * 6}
    ticker_dfs = [
        make_ticker_df(spark, code, close=close, **net_flows)
        for code, close in closes.items()
    ]
    daily_df = ticker_dfs[0].union(ticker_dfs[1]).union(ticker_dfs[2])
    companies_df = make_df(
        spark,
        [(code, code, day(5), 10) for code in closes],
        "code string, name string, date date, market_cap long",
    )
    report_df = flows.correlation_report(
        daily_df, daily_df, companies_df, companies_df, base_date=day(5)
    )
    assert collect_sorted(
        report_df, "code", "inst_cum", "inst_cum_ma5", "corr_inst", "leader"
    ) == [
        ("A", 15, 9, pytest.approx(1), "inst"),
        ("B", 15, 9, pytest.approx(0), "foreign"),
    ]
