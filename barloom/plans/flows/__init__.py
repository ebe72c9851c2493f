"""Investor flow reports, screens and aggregations."""

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.investors import leading_side, net_buying_by_investor_group
from barloom.functions.numeric import sum_columns
from barloom.jobs import reports
from barloom.operators import custom, flows
from barloom.operators.bars import closes, select_finite_series, filter_positive
from barloom.operators.calendars import between
from barloom.operators.investor_trades import totals_by_investor
from barloom.operators.listings import ticker_universe
from barloom.operators.portfolios import backtest_picks
from barloom.schemas import BAR_KEY
from barloom.sources.store import OverlayTables, Store, take_over
from barloom.sources.tables import Tables

BASE_DATE = dt.date(2023, 8, 10)


def flow_correlation_report(
    spark: SparkSession,
    data_dir: str,
    base_date: dt.date = BASE_DATE,
    root: str | None = None,
) -> DataFrame:
    """Correlate prices with institutional and foreign net buying and identify the leading group.

    The close is correlated with each group's cumulative net buying over four months. A group leads
    if its correlation is the higher of the two and exceeds 0.8, making its subsequent buying a
    potential signal. The result overwrites the stored report.
    """
    return reports.write_report(*take_over(spark, data_dir, root), base_date)


def bucketed_flow_report(
    spark: SparkSession,
    data_dir: str,
    base_date: dt.date = BASE_DATE,
    root: str | None = None,
    buckets: int = 4,
) -> DataFrame:
    """Build the correlation report from a store bucketed by code, creating the store if needed.

    Prices and flows are shuffled once, on write. Subsequent reports run their joins and windows
    without a shuffle, using one task per bucket, so set ``buckets`` to at least the number of
    cores.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, root, tables, buckets)
    store.create_tables()
    return reports.write_report(store, tables, base_date)


def buy_power_screen(
    spark: SparkSession,
    data_dir: str,
    base_date: dt.date = BASE_DATE,
    root: str | None = None,
) -> DataFrame:
    """Screen the report for large-cap, flow-led tickers with heavy major-investor buying.

    Market cap must exceed 100 billion won, and buying on the base date must exceed 0.2 percent of
    market cap. The picks are stored by date.
    """
    store, tables = take_over(spark, data_dir, root)
    reports.write_report(store, tables, base_date)
    return reports.write_screen(store, tables, base_date)


def filed_pick_returns(
    spark: SparkSession,
    data_dir: str,
    base_date: dt.date = BASE_DATE,
    as_of: dt.date = dt.date(2023, 8, 17),
    root: str | None = None,
) -> DataFrame:
    """Store one day's picks, then compute each stored pick's return since its selection date.

    Unlike rerunning the screen, this evaluates the original picks, made before any data corrections.
    """
    store, _ = take_over(spark, data_dir, root)
    buy_power_screen(spark, data_dir, base_date, store.root)
    return reports.evaluate_picks(store, as_of)


def load_report_screen(
    spark: SparkSession,
    data_dir: str,
    base_date: dt.date = dt.date(2023, 8, 30),
    root: str | None = None,
) -> DataFrame:
    """Run the end-of-day pipeline: load one day's data, rebuild the report and flag the picks."""
    report = reports.run_end_of_day(*take_over(spark, data_dir, root), base_date)
    report_columns = (
        "code",
        "name",
        "close",
        "corr_inst",
        "corr_foreign",
        "leader",
        "market_cap",
    )
    return report.select(*report_columns, "buy_power", "selected")


def cumulative_flow_panel(
    spark: SparkSession,
    data_dir: str,
    base_date: dt.date = BASE_DATE,
    root: str | None = None,
) -> DataFrame:
    """Return the report's daily panel: close, net buying, cumulative sums and correlations."""
    tables = OverlayTables(spark, data_dir, root)
    return flows.build_flow_panel(
        tables["daily_price"], tables["daily_agent"], tables["company_info"], base_date
    )


def market_buy_power(
    spark: SparkSession, data_dir: str, base_date: dt.date = dt.date(2023, 8, 4)
) -> DataFrame:
    """Return tickers where one day's major-investor buying exceeds 0.1 percent of market cap."""
    tables = Tables(spark, data_dir)
    universe = ticker_universe(tables["listings"], base_date)
    return flows.market_screen(
        universe, tables["investor_trades"], tables["market_caps"], base_date
    )


def flow_leader_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute the report's correlations and leader for each past date, without look-ahead bias."""
    tables = OverlayTables(spark, data_dir, root)
    daily_flows = flows.with_net_buying(
        closes(tables["daily_price"]), tables["daily_agent"]
    )
    history = flows.leader_history(daily_flows)
    return history.select(*BAR_KEY, "days", "corr_inst", "corr_foreign", "leader")


def buy_power_follow_through(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return historical buy-power screen picks and whether each subsequently gained 3.3 percent."""
    tables = OverlayTables(spark, data_dir, root)
    picks = flows.get_historical_picks(
        tables["daily_price"], tables["daily_agent"], tables["market_caps"]
    )
    outcome_columns = "close", "forward_high", "horizon_complete", "status"
    return picks.select(*BAR_KEY, "leader", "buy_power", *outcome_columns)


def screen_portfolio_returns(
    spark: SparkSession,
    data_dir: str,
    days: int = 19,
    index_code: str = "^HOME",
    root: str | None = None,
) -> DataFrame:
    """Backtest an equal-weight portfolio of the screen's picks against a benchmark index.

    Returns portfolio value and drawdown. Each pick is held for ``days`` trading days, starting on
    the next trading day. Transaction costs are ignored.
    """
    tables = OverlayTables(spark, data_dir, root)
    benchmark = filter_positive(
        select_finite_series(tables["index_price"].filter(F.col("code") == index_code))
    )
    picks = buy_power_follow_through(spark, data_dir, root)
    return backtest_picks(picks, tables["daily_price"], benchmark, days)


def investor_period_totals(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2023, 8, 2),
    end: dt.date = dt.date(2023, 8, 3),
) -> DataFrame:
    """Aggregate selling, buying and net buying by ticker and investor label over a date range."""
    return totals_by_investor(
        between(Tables(spark, data_dir)["investor_trades"], start, end)
    )


def sector_flow_totals(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate monthly net buying by sector, with the top ticker by major-investor buying."""
    tables = OverlayTables(spark, data_dir, root)
    return flows.sector_totals(tables["daily_agent"], tables["listings"])


def custom_row_rule(
    spark: SparkSession,
    data_dir: str,
    rule: Callable[[Column, Column], Column] = partial(leading_side, threshold=0),
    root: str | None = None,
) -> DataFrame:
    """Label each row by applying ``rule`` to institutional and foreign net buying.

    The default rule returns the leading investor group.
    """
    net_columns = net_buying_by_investor_group()
    daily_flows = OverlayTables(spark, data_dir, root)["daily_agent"].withColumns(
        net_columns
    )
    return custom.apply_row_rule(
        daily_flows.select(*BAR_KEY, *net_columns), rule, list(net_columns)
    )


def custom_group_stat(
    spark: SparkSession,
    data_dir: str,
    statistic: Callable[..., float | None] = custom.rank_correlation,
    root: str | None = None,
) -> DataFrame:
    """Apply ``statistic`` to each ticker's price changes and major-investor net buying.

    Defaults to rank correlation.
    """
    tables = OverlayTables(spark, data_dir, root)
    daily_flows = flows.changes_with_net_buying(
        tables["daily_price"], tables["daily_agent"]
    )
    with_major_net = daily_flows.withColumn(
        "major_net", sum_columns("inst_net", "foreign_net")
    )
    return custom.apply_statistic(with_major_net, statistic, ["chg", "major_net"])
