"""Correlations of prices with institutional and foreign net buying, and screens based on them."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.investors import (
    FOREIGN,
    INSTITUTIONS,
    MAJOR_INVESTORS,
    RETAIL,
    buy_power,
    leading_side,
    net_buying_by_investor_group,
)
from barloom.functions.numeric import all_present, sum_columns, sum_ignoring_nulls
from barloom.functions.statistics import Moments
from barloom.functions.windows import rolling_mean, running_sum, whole_series
from barloom.operators.bars import get_market_caps_on_date, closes, join_series
from barloom.operators.calendars import filter_by_date, filter_trailing_months
from barloom.operators.correlations import trailing_correlations
from barloom.operators.investor_trades import major_net_buying
from barloom.operators.listings import with_sector_as_of
from barloom.operators.reversals import forward_outcomes
from barloom.schemas import BAR_KEY

SIDES = ("inst", "foreign")

# The report's lookback period, the correlation threshold for the leading side, the moving average
# window for cumulative net buying, and the market-wide screen's buy power threshold in percent.
LOOKBACK_MONTHS = 4
LEADER_CORRELATION = 0.8
MOVING_AVERAGE_DAYS = 5
MARKET_MIN_BUY_POWER = 0.1


@dataclass(frozen=True)
class Screen:
    """Market cap (won) and buy power (percent) thresholds for screening flow-led tickers."""

    min_market_cap: int = 100_000_000_000
    min_buy_power: float = 0.2

    def is_candidate(self) -> Column:
        """Check that a report row has a leader and exceeds the market cap threshold."""
        return (F.col("leader") != "") & (F.col("market_cap") > self.min_market_cap)

    def selects(self) -> Column:
        """Check that a row is a candidate and exceeds the buy power threshold."""
        has_buy_power = all_present("buy_power") & (
            F.col("buy_power") > self.min_buy_power
        )
        return self.is_candidate() & has_buy_power


DEFAULT_SCREEN = Screen()


def _left_join_net_buying(series: DataFrame, flows: DataFrame) -> DataFrame:
    net_cols = net_buying_by_investor_group()
    complete_flows = (
        flows.filter(all_present(*MAJOR_INVESTORS))
        .withColumns(net_cols)
        .select(*BAR_KEY, *net_cols)
    )
    return join_series(series, complete_flows)


def with_net_buying(series: DataFrame, flows: DataFrame) -> DataFrame:
    """Add ``inst_net`` and ``foreign_net`` to ``series``, keeping only days with complete flows."""
    return _left_join_net_buying(series, flows).filter(all_present("inst_net"))


def changes_with_net_buying(prices: DataFrame, flows: DataFrame) -> DataFrame:
    """Return ``chg``, as a double, and net buying for days with a change and complete flows."""
    changes = prices.filter(all_present("chg")).select(
        *BAR_KEY, F.col("chg").cast("double")
    )
    return with_net_buying(changes, flows)


def _with_cumulative_net_buying(daily_df: DataFrame) -> DataFrame:
    return daily_df.withColumns(
        {f"{side}_cum": running_sum(f"{side}_net") for side in SIDES}
    )


def _leader(threshold: float) -> Column:
    return leading_side("corr_inst", "corr_foreign", threshold)


def build_flow_panel(
    prices: DataFrame,
    flows: DataFrame,
    companies: DataFrame,
    base_date: dt.date,
    months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Build a panel of closes and daily and cumulative net buying up to ``base_date``.

    Each row also has five-day moving averages of the cumulative sums and their correlations with
    the ticker's close over the full lookback period. Companies without a name are excluded.
    """
    prices, flows = (
        filter_trailing_months(df, base_date, months) for df in (prices, flows)
    )
    daily_df = _with_cumulative_net_buying(with_net_buying(closes(prices), flows))
    averages = {
        f"{side}_cum_ma{MOVING_AVERAGE_DAYS}": rolling_mean(
            daily_df, f"{side}_cum", MOVING_AVERAGE_DAYS
        )
        for side in SIDES
    }
    correlations = {
        f"corr_{side}": Moments.over("close", f"{side}_cum", whole_series()).r
        for side in SIDES
    }
    panel = daily_df.withColumns(averages | correlations)
    company_names = companies.filter(all_present("name")).select("code", "name")
    return company_names.join(panel, "code")


def correlation_report(
    prices: DataFrame,
    flows: DataFrame,
    companies: DataFrame,
    market_caps: DataFrame,
    base_date: dt.date,
    months: int = LOOKBACK_MONTHS,
    threshold: float = LEADER_CORRELATION,
) -> DataFrame:
    """Return each ticker's complete panel row for ``base_date``, with its leader and market cap."""
    panel = build_flow_panel(prices, flows, companies, base_date, months)
    report = filter_by_date(panel, base_date).drop("inst_net", "foreign_net").dropna()
    return report.withColumn("leader", _leader(threshold)).join(
        get_market_caps_on_date(market_caps, base_date), "code"
    )


def leader_history(
    daily_df: DataFrame,
    months: int = LOOKBACK_MONTHS,
    threshold: float = LEADER_CORRELATION,
) -> DataFrame:
    """Add the report's correlations and leader as of each row's date.

    ``daily_df`` must have a close and net buying. Days the report would have omitted are dropped.
    Correlation is invariant to a constant offset, so all lookback windows share one cumulative sum.
    """
    corr_cols = {f"corr_{side}": f"{side}_cum" for side in SIDES}
    correlations = trailing_correlations(
        _with_cumulative_net_buying(daily_df), "close", corr_cols, months
    )
    is_defined = (F.col("days") >= MOVING_AVERAGE_DAYS) & all_present(*corr_cols)
    return correlations.filter(is_defined).withColumn("leader", _leader(threshold))


def with_buy_power(tickers: DataFrame, trades: DataFrame, day: dt.date) -> DataFrame:
    """Add ``major_net`` and ``buy_power`` for ``day`` to rows with a code and ``market_cap``.

    Both are null for a ticker that has no fetch that day.
    """
    net_buying = major_net_buying(filter_by_date(trades, day)).select(
        "code", "major_net"
    )
    joined = tickers.join(net_buying, "code", "left")
    return joined.withColumn("buy_power", buy_power("major_net", "market_cap"))


def with_daily_buy_power(net_buying: DataFrame, market_caps: DataFrame) -> DataFrame:
    """Add the same-day ``market_cap`` and ``buy_power`` to rows with ``major_net``."""
    joined = net_buying.join(market_caps.distinct(), list(BAR_KEY), "left")
    return joined.withColumn("buy_power", buy_power("major_net", "market_cap"))


def market_screen(
    universe: DataFrame,
    trades: DataFrame,
    market_caps: DataFrame,
    day: dt.date,
    min_buy_power: float = MARKET_MIN_BUY_POWER,
) -> DataFrame:
    """Return tickers in ``universe`` above ``min_buy_power`` on ``day``, regardless of leader."""
    tickers = universe.select("code", "name").join(
        get_market_caps_on_date(market_caps, day), "code"
    )
    picks = with_buy_power(tickers, trades, day).filter(
        F.col("buy_power") > min_buy_power
    )
    return picks.select("code", "name", "major_net", "market_cap", "buy_power")


def get_historical_picks(
    prices: DataFrame,
    flows: DataFrame,
    market_caps: DataFrame,
    screen: Screen = DEFAULT_SCREEN,
) -> DataFrame:
    """Apply the screen to stored flows and return the selected ticker-days with their outcomes."""
    bars = forward_outcomes(
        _left_join_net_buying(prices.select(*BAR_KEY, "high", "close"), flows)
    )
    history = leader_history(bars.filter(all_present("close", "inst_net")))
    net_buying = history.withColumn("major_net", sum_columns("inst_net", "foreign_net"))
    return with_daily_buy_power(net_buying, market_caps).filter(screen.selects())


def sector_totals(flows: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate net buying per sector and month, with the top code by major-investor net buying.

    Rows are pre-aggregated per ticker, so even a large sector receives only one row per task.
    """
    investor_groups = {
        "inst_net": INSTITUTIONS,
        "foreign_net": (FOREIGN,),
        "retail_net": (RETAIL,),
    }
    net_buying = flows.select(
        *BAR_KEY,
        *(
            sum_ignoring_nulls(*classes).alias(name)
            for name, classes in investor_groups.items()
        ),
    )
    sums = [F.sum(name).alias(name) for name in investor_groups]
    ticker_totals = (
        with_sector_as_of(net_buying, listings)
        .groupBy("code", "sector", F.trunc("date", "month").alias("month"))
        .agg(*sums)
    )
    sort_key = F.struct(-sum_columns("inst_net", "foreign_net"), "code")
    return ticker_totals.groupBy("sector", "month").agg(
        F.count("*").alias("codes"), *sums, F.min_by("code", sort_key).alias("top_code")
    )
