"""Check positions, ledgers and performance metrics against hand-calculated and brute-force results."""

import itertools
import math
from dataclasses import dataclass
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators import ledger, performance, rules
from barloom.operators.positions import with_positions
from barloom.plans.definitions import render_sql
from barloom.plans.rules import rsi_rule_risk_statistics
from tests.builders import day, make_df, make_ticker_df, collect_sorted, values
from tests.comparison import run_sql


@dataclass(frozen=True)
class ScriptedRule:
    """Rule that trades ten shares on the buy and sell signals in the ``order`` column."""

    name: str = "scripted"
    cash: int = 5_000
    commission: Decimal = rules.COMMISSION

    def with_fill(self, bars_df: DataFrame) -> DataFrame:
        positions_df = with_positions(
            bars_df, F.col("order") == "buy", F.col("order") == "sell"
        )
        return positions_df.withColumn("fill", rules.fill_at_next_open(F.lit(10)))


@pytest.fixture
def scripted_bars(spark):
    return make_ticker_df(
        spark,
        open=[1, 100, 105, 110, 120, 130],
        close=[2, 90, 107, 111, 125, 135],
        order=["buy", "buy", "sell", "buy", "", "sell"],
    )


def test_positions_match_brute_force_for_all_signal_sequences(spark):
    signal_pairs = list(itertools.product([True, False], repeat=2)) + [(None, None)]
    rows, expected = [], []
    for sequence_id, signals in enumerate(itertools.product(signal_pairs, repeat=5)):
        holding = False
        for bar_index, (entry_signal, exit_signal) in enumerate(signals):
            position_changed = bool(exit_signal if holding else entry_signal)
            holding ^= position_changed
            rows.append(
                (f"{sequence_id:05}", day(bar_index), entry_signal, exit_signal)
            )
            expected.append(
                (
                    holding,
                    ("enter" if holding else "exit") if position_changed else None,
                )
            )
    bars_df = make_df(
        spark, rows, "code string, date date, enters boolean, exits boolean"
    )
    positions_df = with_positions(bars_df, F.col("enters"), F.col("exits"))
    assert [
        row[2:]
        for row in collect_sorted(positions_df, "code", "date", "holding", "action")
    ] == expected


def test_orders_fill_at_next_open_and_last_bar_order_stays_unfilled(scripted_bars):
    trades_df = ledger.trades(rules.generate_fills(scripted_bars, [ScriptedRule()]))
    columns = (
        "trade_no",
        "entry_date",
        "entry_price",
        "exit_date",
        "gross_profit",
        "net_profit",
    )
    assert collect_sorted(trades_df, *columns) == [
        (1, day(2), 100, day(4), 100, 99.685),
        (2, day(5), 120, None, None, None),
    ]


def test_account_tracks_holdings_equity_drawdown_and_profit(scripted_bars):
    account_df = ledger.accounts(rules.generate_fills(scripted_bars, [ScriptedRule()]))
    assert values(account_df, "holding") == [0, 10, 10, 0, 10, 10]
    assert values(account_df, "equity") == pytest.approx(
        [5_000, 4_899.85, 5_069.85, 5_099.685, 5_149.505, 5_249.505]
    )
    assert values(account_df, "drawdown") == pytest.approx([0, -0.02003, 0, 0, 0, 0])
    assert values(account_df, "net_profit") == [None, None, None, 99.685, None, None]


def test_reinvested_equity_compounds_and_can_reach_zero(spark):
    fills_df = make_ticker_df(
        spark,
        close=[10, 10, 20, 10, 40, 50],
        side=[None, rules.LONG, rules.SHORT, None, rules.LONG, None],
        price=[None, 10, 20, None, 40, None],
    ).withColumns(
        {"rule_id": F.lit("any"), "start_value": F.lit(100.0), "commission": F.lit(0)}
    )
    equity = values(ledger.reinvested_accounts(fills_df), "equity")
    assert equity == pytest.approx([100, 100, 200, 300, 0, 0])


def test_multiple_rules_use_separate_accounts(scripted_bars):
    no_commission_rule = ScriptedRule("free", 0, Decimal(0))
    no_trade_rule = rules.AverageRule(first_bar=99)
    summary_df = performance.summary(
        ledger.accounts(
            rules.generate_fills(scripted_bars, [no_commission_rule, no_trade_rule])
        )
    )
    assert collect_sorted(
        summary_df, "rule_id", "final_value", "trades", "win_rate_pct"
    ) == [
        ("free", 250, 1, 100),
        ("sma", no_trade_rule.cash, 0, None),
    ]


def test_duplicate_rule_names_are_rejected(scripted_bars):
    with pytest.raises(ValueError, match="name"):
        rules.generate_fills(
            scripted_bars, [rules.AverageRule(period=5), rules.AverageRule(period=9)]
        )


def safe_divide(numerator: float, denominator: float) -> float:
    return numerator / denominator if denominator else math.nan


def reference_risk_metrics(
    bars: pd.DataFrame, trades: pd.DataFrame
) -> dict[str, float]:
    equity, dates = bars["equity"], list(bars["date"])
    daily_returns = (equity.pct_change() * 100)[equity.shift() > 0]
    growth = max(equity.iloc[-1] / 100_000_000, 0)
    annual_return = (
        (growth ** (252 / (len(bars) - 1)) - 1) * 100 if len(bars) > 1 else math.nan
    )
    peaks = [i for i, drawdown in enumerate(bars["drawdown"]) if drawdown == 0]
    drawdown_periods = [
        (start, end)
        for start, end in zip(peaks, [*peaks[1:], len(bars)])
        if end > start + 1
    ]
    drawdown_depths = pd.Series(
        [bars["drawdown"].iloc[start:end].min() for start, end in drawdown_periods]
    )
    end_dates = [*dates, dates[-1]]
    drawdown_days = pd.Series(
        [(end_dates[end] - dates[start]).days for start, end in drawdown_periods]
    )
    holding_days = pd.Series(
        [duration.days for duration in trades["exit_date"] - trades["entry_date"]]
    )
    trade_returns = trades["return_pct"]
    return {
        "bars": len(bars),
        "duration_days": (dates[-1] - dates[0]).days,
        "peak_value": equity.max(),
        "annual_return_pct": annual_return,
        "annual_volatility_pct": daily_returns.std() * 252**0.5,
        "sharpe_ratio": safe_divide(annual_return, daily_returns.std() * 252**0.5),
        "sortino_ratio": safe_divide(
            annual_return, ((daily_returns.clip(upper=0) ** 2).mean() * 252) ** 0.5
        ),
        "calmar_ratio": safe_divide(annual_return, bars["drawdown"].min() * -100),
        "max_drawdown": bars["drawdown"].min(),
        "mean_drawdown": drawdown_depths.mean(),
        "max_drawdown_days": drawdown_days.max(),
        "mean_drawdown_days": drawdown_days.mean(),
        "trades": len(trades),
        "max_trade_days": holding_days.max(),
        "mean_trade_days": holding_days.mean(),
        "profit_factor": safe_divide(
            trade_returns[trade_returns > 0].sum(),
            -trade_returns[trade_returns < 0].sum(),
        ),
        "expectancy_pct": trade_returns.mean(),
        "system_quality": safe_divide(
            trades["net_profit"].mean(), trades["net_profit"].sem()
        ),
    }


def test_risk_statistics_match_pandas_reference(spark, awkward):
    accounts = (
        run_sql(render_sql("rsi_rule_equity"), awkward).to_pandas().sort_values("date")
    )
    trades = (
        run_sql(render_sql("closed_trades"), awkward)
        .to_pandas()
        .query("rule_id == 'rsi'")
    )
    result = (
        rsi_rule_risk_statistics(spark, awkward).toArrow().to_pandas().set_index("code")
    )
    assert set(result.index) == set(accounts["code"])
    for code, bars in accounts.groupby("code"):
        expected = reference_risk_metrics(bars, trades[trades["code"] == code])
        assert result.loc[code].to_dict() == pytest.approx(expected, nan_ok=True), code
