"""Performance metrics for trading rules, per account from daily equity and across the market."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.numeric import all_present, percent_change, percent_of
from barloom.functions.windows import fill_forward, following, lag, so_far, whole_series
from barloom.operators.ledger import ACCOUNT_KEY
from barloom.operators.medians import exact_medians
from barloom.operators.returns import BARS_PER_YEAR
from barloom.session import materialize


def _win_rate_pct() -> Column:
    return percent_of(
        F.count_if(F.col("trade_return_pct") > 0), F.count("trade_return_pct")
    )


def _aggregate_by_account(accounts: DataFrame, **metrics: Column) -> DataFrame:
    return accounts.groupBy(*ACCOUNT_KEY).agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )


def summary(accounts: DataFrame, **extra_metrics: Column) -> DataFrame:
    """Summarize each account's final value, return vs. buy-and-hold, drawdown, exposure and trades."""
    start_value = F.max("start_value")
    final_value = F.max_by("equity", "date")
    return _aggregate_by_account(
        accounts,
        start_value=start_value,
        final_value=final_value,
        return_pct=percent_change(final_value, start_value),
        buy_hold_pct=percent_change(
            F.max_by("close", "date"), F.min_by("close", "date")
        ),
        max_drawdown=F.min("drawdown"),
        exposure_pct=percent_of(F.count_if(F.col("holding") != 0), F.count("*")),
        trades=F.count("trade_return_pct"),
        win_rate_pct=_win_rate_pct(),
        best_trade_pct=F.max("trade_return_pct"),
        worst_trade_pct=F.min("trade_return_pct"),
        mean_trade_pct=F.avg("trade_return_pct"),
        **extra_metrics,
    )


def summary_on_capital(accounts: DataFrame) -> DataFrame:
    """Return the summary with ``capital_used``, the minimum starting cash that funds every trade.

    Profit and maximum drawdown are given as a percentage of it, or null if there are no trades.
    """
    drawdown_amount = F.col("equity") - F.max("equity").over(so_far(ACCOUNT_KEY))
    capital = F.greatest(F.max(F.col("start_value") - F.col("cash")), F.lit(0.0))
    profit = F.max_by("equity", "date") - F.max("start_value")
    return summary(
        accounts.withColumn("fall", drawdown_amount),
        capital_used=capital,
        return_on_capital_pct=percent_of(profit, capital),
        drawdown_on_capital_pct=percent_of(F.min("fall"), capital),
    )


def risk_statistics(
    accounts: DataFrame, bars_per_year: int = BARS_PER_YEAR
) -> DataFrame:
    """Compute risk metrics per account. Undefined metrics are null.

    - ``annual_return_pct`` compounds the growth per bar over a year. It is -100 if the final equity
      is zero or negative.
    - ``annual_volatility_pct`` is the annualized sample standard deviation of the bar returns. Bars
      that start without positive equity have no return.
    - The Sharpe, Sortino and Calmar ratios divide the annual return by the volatility, downside
      deviation and maximum drawdown, respectively. The risk-free rate is zero.
    - A drawdown is a fraction and lasts from a peak until equity recovers, or until the last
      bar. Durations are calendar days.
    - For closed trades, ``profit_factor`` is the ratio of total winning to total losing returns,
      ``expectancy_pct`` the mean return, and ``system_quality`` the t-statistic of the profits.
    """
    zero = F.lit(0.0)
    previous_equity = lag("equity", keys=ACCOUNT_KEY)
    bars = accounts.withColumn(
        "bar_return",
        F.when(previous_equity > 0, percent_change("equity", previous_equity)),
    )
    bar_return = F.col("bar_return")
    trade_return = F.col("trade_return_pct")

    growth = F.greatest(F.max_by("equity", "date") / F.max("start_value"), zero)
    compounded = (
        F.pow(growth, F.try_divide(F.lit(bars_per_year), F.count("*") - 1)) - 1
    ) * 100
    annual_return = F.when(compounded < math.inf, compounded)
    volatility = F.stddev_samp(bar_return) * math.sqrt(bars_per_year)
    downside_deviation = F.sqrt(
        F.avg(bar_return * F.least(bar_return, zero)) * bars_per_year
    )
    gains = F.sum(F.greatest(trade_return, zero))
    losses = -F.sum(F.least(trade_return, zero))
    trade_days = F.datediff("date", "entry_date")
    profit_to_stddev = F.try_divide(F.avg("net_profit"), F.stddev_samp("net_profit"))
    return _aggregate_by_account(
        _with_drawdown_periods(bars),
        bars=F.count("*"),
        duration_days=F.datediff(F.max("date"), F.min("date")),
        peak_value=F.max("equity"),
        annual_return_pct=annual_return,
        annual_volatility_pct=volatility,
        sharpe_ratio=F.try_divide(annual_return, volatility),
        sortino_ratio=F.try_divide(annual_return, downside_deviation),
        calmar_ratio=F.try_divide(annual_return, F.min("drawdown") * -100),
        max_drawdown=F.min("drawdown"),
        mean_drawdown=F.avg("spell_depth"),
        max_drawdown_days=F.max("spell_days"),
        mean_drawdown_days=F.avg("spell_days"),
        trades=F.count(trade_return),
        max_trade_days=F.max(trade_days),
        mean_trade_days=F.avg(trade_days),
        profit_factor=F.try_divide(gains, losses),
        expectancy_pct=F.avg(trade_return),
        system_quality=profit_to_stddev * F.sqrt(F.count(trade_return)),
    )


def _with_drawdown_periods(accounts: DataFrame) -> DataFrame:
    """Add the depth and duration of each drawdown period to its last bar."""
    drawdown, date = F.col("drawdown"), F.col("date")
    is_drawdown_end = (drawdown != 0) & (
        F.zeroifnull(following(drawdown, keys=ACCOUNT_KEY)) == 0
    )
    with_boundaries = accounts.withColumns(
        {
            "peak_date": fill_forward(F.when(drawdown == 0, date), ACCOUNT_KEY),
            "spell_end": F.when(
                is_drawdown_end, F.coalesce(following(date, keys=ACCOUNT_KEY), date)
            ),
        }
    )
    depth = F.min(drawdown).over(whole_series((*ACCOUNT_KEY, "peak_date")))
    return with_boundaries.withColumns(
        {
            "spell_depth": F.when(all_present("spell_end"), depth),
            "spell_days": F.datediff("spell_end", "peak_date"),
        }
    )


def compare_trades(trades: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute counts, win rate, and mean, median and worst return of each group's closed trades."""
    closed_trades = trades.filter(all_present("trade_return_pct"))
    returns = materialize(closed_trades.select(*group_keys, "code", "trade_return_pct"))
    stats = returns.groupBy(*group_keys).agg(
        F.count_distinct("code").alias("codes"),
        F.count("*").alias("trades"),
        _win_rate_pct().alias("win_rate_pct"),
        F.avg("trade_return_pct").alias("mean_return_pct"),
        F.min("trade_return_pct").alias("worst_return_pct"),
    )
    medians = exact_medians(returns, group_keys, "trade_return_pct")
    return stats.join(medians, list(group_keys)).select(
        *stats.columns[:-1],
        F.col("median").alias("median_return_pct"),
        "worst_return_pct",
    )
