"""Backtests of the trading rules across all tickers: trades, accounts and statistics.

``data_dir`` is a data directory or a store root; ``codes`` filters the tickers that are read.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.windows import lag
from barloom.operators import ledger, performance, sweeps
from barloom.operators.bars import traded
from barloom.operators.listings import with_market
from barloom.operators.positions import with_positions
from barloom.operators.rules import (
    AverageRule,
    BollingerRule,
    RsiRule,
    Rule,
    generate_fills,
)
from barloom.operators.standings import compute_latest_rule_states
from barloom.schemas import BAR_KEY
from barloom.sources.store import (
    COMPANIES,
    Codes,
    read_price_histories,
    read_stored_table,
)

RSI = RsiRule()
BOLLINGER = BollingerRule()
AVERAGE = AverageRule()


def _read_traded_bars(spark: SparkSession, data_dir: str, codes: Codes) -> DataFrame:
    return traded(read_price_histories(spark, data_dir, codes))


def _simulate_trades(
    spark: SparkSession, data_dir: str, codes: Codes, *rules: Rule
) -> DataFrame:
    return ledger.trades(
        generate_fills(_read_traded_bars(spark, data_dir, codes), rules)
    )


def _simulate_accounts(
    spark: SparkSession, data_dir: str, codes: Codes, *rules: Rule
) -> DataFrame:
    return ledger.accounts(
        generate_fills(_read_traded_bars(spark, data_dir, codes), rules)
    )


def rsi_rule_trades(
    spark: SparkSession, data_dir: str, rule: Rule = RSI, codes: Codes = None
) -> DataFrame:
    """Return the RSI 30/70 rule's long and short trades, filled at the close with commission."""
    return _simulate_trades(spark, data_dir, codes, rule).drop(
        "rule_id", "trade_return_pct"
    )


def rsi_rule_equity(
    spark: SparkSession, data_dir: str, rule: Rule = RSI, codes: Codes = None
) -> DataFrame:
    """Return the RSI rule's position, cash, equity and drawdown after each bar."""
    accounts = _simulate_accounts(spark, data_dir, codes, rule)
    return accounts.select(*BAR_KEY, "close", "holding", "cash", "equity", "drawdown")


def reinvested_rule_equity(
    spark: SparkSession, data_dir: str, rule: Rule = RSI, codes: Codes = None
) -> DataFrame:
    """Return the RSI rule's equity curve when each trade reinvests the full account value."""
    return ledger.reinvested_accounts(
        generate_fills(_read_traded_bars(spark, data_dir, codes), [rule])
    ).drop("rule_id")


def rsi_rule_summary(
    spark: SparkSession, data_dir: str, rule: Rule = RSI, codes: Codes = None
) -> DataFrame:
    """Summarize the RSI rule's final value, return, drawdown, exposure and trades per ticker."""
    return performance.summary(_simulate_accounts(spark, data_dir, codes, rule)).drop(
        "rule_id"
    )


def rsi_rule_risk_statistics(
    spark: SparkSession, data_dir: str, rule: Rule = RSI, codes: Codes = None
) -> DataFrame:
    """Compute the RSI rule's annual return and volatility, risk ratios and durations per ticker."""
    return performance.risk_statistics(
        _simulate_accounts(spark, data_dir, codes, rule)
    ).drop("rule_id")


def bollinger_rule_trades(
    spark: SparkSession, data_dir: str, rule: Rule = BOLLINGER, codes: Codes = None
) -> DataFrame:
    """Return the Bollinger band rule's trades, filled at the next open with commission."""
    return _simulate_trades(spark, data_dir, codes, rule).drop(
        "rule_id", "side", "trade_return_pct"
    )


def sma_rule_trades(
    spark: SparkSession, data_dir: str, rule: Rule = AVERAGE, codes: Codes = None
) -> DataFrame:
    """Return the moving-average rule's ten-share trades, filled at the next open."""
    trades = _simulate_trades(spark, data_dir, codes, rule).withColumnRenamed(
        "gross_profit", "profit"
    )
    return trades.drop("rule_id", "side", "net_profit", "trade_return_pct")


def rule_portfolio_values(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[Rule] = (BOLLINGER, AVERAGE),
    codes: Codes = None,
) -> DataFrame:
    """Return each rule's position, cash and portfolio value after each bar."""
    return _simulate_accounts(spark, data_dir, codes, *rules).select(
        "rule_id",
        *BAR_KEY,
        "close",
        "holding",
        "cash",
        F.col("equity").alias("portfolio_value")
    )


def rule_summaries(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[Rule] = (BOLLINGER, AVERAGE),
    codes: Codes = None,
) -> DataFrame:
    """Return the final value and trade statistics per rule and ticker.

    A rule may borrow far more than its initial capital, so profit and loss are also reported
    relative to the capital actually deployed.
    """
    return performance.summary_on_capital(
        _simulate_accounts(spark, data_dir, codes, *rules)
    )


def rule_standings(
    spark: SparkSession, data_dir: str, codes: Codes = None
) -> DataFrame:
    """Return each ticker's latest indicators and all three rules' accounts and next-open orders."""
    return compute_latest_rule_states(
        _read_traded_bars(spark, data_dir, codes), RSI, BOLLINGER, AVERAGE
    )


def rule_comparison(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[Rule] = (RSI, BOLLINGER, AVERAGE),
    codes: Codes = None,
) -> DataFrame:
    """Compare the win rate and returns of closed trades by rule and market."""
    companies = read_stored_table(spark, data_dir, COMPANIES, codes)
    trades = with_market(_simulate_trades(spark, data_dir, codes, *rules), companies)
    return performance.compare_trades(trades, ["rule_id", "market"])


def sma_period_sweep(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[int] = sweeps.PERIODS,
    codes: Codes = None,
) -> DataFrame:
    """Rank the moving-average periods by profit for each ticker."""
    return sweeps.rank_periods(_read_traded_bars(spark, data_dir, codes), periods)


def walk_forward_sma(
    spark: SparkSession,
    data_dir: str,
    train_until: dt.date = dt.date(2022, 12, 31),
    codes: Codes = None,
) -> DataFrame:
    """Return each ticker's best in-sample moving-average period and its out-of-sample profit."""
    return sweeps.walk_forward(_read_traded_bars(spark, data_dir, codes), train_until)


def custom_rule_positions(
    spark: SparkSession,
    data_dir: str,
    enter_when: Column | None = None,
    exit_when: Column | None = None,
    codes: Codes = None,
) -> DataFrame:
    """Return the position after each bar for custom entry and exit conditions.

    By default, enter on a close above the previous bar's high and exit on falling volume.
    """
    if enter_when is None:
        enter_when = F.col("close") > lag("high")
    if exit_when is None:
        exit_when = F.col("volume") < lag("volume")
    positions = with_positions(
        read_price_histories(spark, data_dir, codes), enter_when, exit_when
    )
    return positions.select(
        *BAR_KEY, "entry_signal", "exit_signal", "holding", "action"
    )
