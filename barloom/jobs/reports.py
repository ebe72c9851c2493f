"""Jobs for the correlation report, the daily screens derived from it, and the end-of-day run."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.jobs.exchange import daily_load
from barloom.operators import bars, flows, market
from barloom.operators.calendars import between, filter_by_date
from barloom.operators.flows import DEFAULT_SCREEN, Screen
from barloom.operators.listings import UNKNOWN
from barloom.operators.skew import join_lookup_table
from barloom.schemas import DATE, DOUBLE, LONG, TEXT, schema_of
from barloom.session import materialize
from barloom.sources.keyed_table import TableSpec
from barloom.sources.store import Store, filter_by_codes
from barloom.sources.tables import Tables

REPORT = TableSpec(
    "flow_report",
    schema_of(
        code=TEXT,
        name=TEXT,
        date=DATE,
        close=LONG,
        inst_cum=LONG,
        foreign_cum=LONG,
        inst_cum_ma5=DOUBLE,
        foreign_cum_ma5=DOUBLE,
        corr_inst=DOUBLE,
        corr_foreign=DOUBLE,
        leader=TEXT,
        market_cap=LONG,
    ),
    keys=("code",),
)
SCREENS = TableSpec(
    "buy_power_screens",
    schema_of(
        base_date=DATE,
        code=TEXT,
        name=TEXT,
        buy_power=DOUBLE,
        corr_inst=DOUBLE,
        corr_foreign=DOUBLE,
        leader=TEXT,
    ),
    keys=("base_date", "code"),
    dated_by="base_date",
)


def write_report(store: Store, landed: Tables, base_date: dt.date) -> DataFrame:
    """Overwrite the current report with the one for ``base_date`` and return the stored rows."""
    report = flows.correlation_report(
        store["daily_price"],
        store["daily_agent"],
        store["company_info"],
        landed["market_caps"],
        base_date,
    )
    table = store.table(REPORT)
    table.replace(report, mark=str(base_date))
    return table.read()


def write_screen(
    store: Store, landed: Tables, base_date: dt.date, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Screen the stored report, which must be for ``base_date``, then write and return the picks."""
    report = store.table(REPORT)
    if report.version().mark != str(base_date):
        raise LookupError(
            f"there is no report of {base_date} in {store.root}; write one first"
        )
    candidates = report.read().filter(screen.is_candidate())
    scored = flows.with_buy_power(candidates, landed["investor_trades"], base_date)
    return _overwrite_picks(store, scored.filter(screen.selects()), base_date)


def write_report_or_screen(
    store: Store,
    landed: Tables,
    base_date: dt.date,
    report: bool = False,
    screen: bool = False,
) -> DataFrame:
    """Write the report or the screen. The report takes precedence if both are requested."""
    if not (report or screen):
        raise ValueError("ask for the report or the screen")
    return (write_report if report else write_screen)(store, landed, base_date)


def run_end_of_day(
    store: Store, landed: Tables, base_date: dt.date, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Run the daily load, rebuild the report from the updated tables and write the screen's picks.

    Returns every report row with its ``buy_power`` and whether it was ``selected``.
    """
    daily_load(store, landed, base_date)
    report = write_report(store, landed, base_date)
    scored = flows.with_buy_power(report, landed["investor_trades"], base_date)
    flagged = materialize(scored.withColumn("selected", screen.selects()))
    _overwrite_picks(store, flagged.filter("selected"), base_date)
    return flagged


def evaluate_picks(
    store: Store, as_of: dt.date, since: dt.date = dt.date.min
) -> DataFrame:
    """Compute the performance through ``as_of`` of each pick dated on or after ``since``.

    ``return_pct``, ``best_pct`` and ``worst_pct`` compare the last close, highest high and lowest
    low of subsequent traded bars with the close on the pick date. They are null if there are no
    such bars yet, or if the ticker was halted on the pick date. Only the picked codes are read.
    """
    screens = store.table(SCREENS)
    dates = [date for date in screens.dates() if since <= date <= as_of]
    picks = screens.read_dates(dates).select(
        "base_date", "code", "name", "buy_power", "leader"
    )
    prices = filter_by_codes(
        between(store["daily_price"], min(dates, default=as_of), as_of), picks
    )
    newest_first = Window.partitionBy("code").orderBy(F.desc("date"))
    forward_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    price_aggs = {
        "return_pct": F.first("close"),
        "best_pct": F.max("high"),
        "worst_pct": F.min("low"),
    }
    forward_returns = bars.traded(prices).select(
        F.col("date").alias("base_date"),
        "code",
        F.col("close").alias("pick_close"),
        F.max("date").over(forward_window).alias("last_date"),
        *(
            (100 * (agg.over(forward_window) / F.col("close") - 1)).alias(name)
            for name, agg in price_aggs.items()
        ),
    )
    return picks.join(forward_returns, ["base_date", "code"], "left")


def market_overview(store: Store, landed: Tables, day: dt.date) -> DataFrame:
    """Enrich each stored bar on ``day`` with its bar number, monthly bar, flows and market breadth.

    ``bar_no`` is the bar's position in the ticker's history. Tickers with no traded bars that month
    or no row in the flow panel are kept, with nulls in those columns.
    """
    prices = store["daily_price"]
    companies = store["company_info"]
    prices_to_date = between(prices, end=day)
    month_start = day.replace(day=1)
    bar_counts = prices_to_date.groupBy("code").agg(
        F.count("*").cast("int").alias("bar_no")
    )
    month_prices = prices.filter(
        F.col("date").between(month_start, F.last_day(F.lit(day)))
    )
    monthly_bars = bars.resample(bars.traded(month_prices), ["month"]).select(
        "code",
        *(
            F.col(name).alias(f"month_{name}")
            for name in ("open", "high", "low", "volume")
        ),
    )
    panel = filter_by_date(
        flows.build_flow_panel(prices, store["daily_agent"], companies, day), day
    )
    breadth = filter_by_date(
        market.compute_market_breadth(prices_to_date, companies), day
    ).select(
        F.col("market").alias("board"), "advancers", "decliners", "advance_decline_line"
    )
    tickers = (
        bars.cross_section(prices, companies, landed["market_caps"], day)
        .select("code", "name", "market", "close", "market_cap")
        .join(bar_counts, "code", "left")
        .join(monthly_bars, "code", "left")
        .join(panel.select("code", "inst_cum", "foreign_cum"), "code", "left")
        .withColumn("board", F.coalesce("market", F.lit(UNKNOWN)))
    )
    return join_lookup_table(tickers, breadth, ["board"], "code").drop("board")


def _overwrite_picks(store: Store, picks: DataFrame, base_date: dt.date) -> DataFrame:
    """Overwrite the picks for ``base_date``, even if ``picks`` is empty. Other dates are kept."""
    table = store.table(SCREENS)
    table.replace_dates(
        materialize(picks.withColumn("base_date", F.lit(base_date))), [base_date]
    )
    return table.read_dates([base_date]).drop("base_date")
