"""Cross-instrument analytics for world series, indices, the overall market and watchlists."""

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.numeric import is_finite
from barloom.operators import (
    alignment,
    comovement,
    custom,
    indicators,
    listings,
    market,
    returns,
    watchlists,
)
from barloom.operators.alignment import IndexCalendar
from barloom.operators.bars import closes, select_finite_series, filter_positive
from barloom.operators.calendars import (
    between,
    collect_distinct_dates,
    filter_trailing_months,
)
from barloom.operators.flows import LOOKBACK_MONTHS
from barloom.operators.projection import union_with_label
from barloom.sources.store import OverlayTables
from barloom.sources.tables import Tables

HISTORY_START = dt.date(2004, 1, 4)
BASE_DATE = dt.date(2023, 8, 10)


def _load_series(
    tables: Tables, source: str, start: dt.date, column: str = "close"
) -> DataFrame:
    return select_finite_series(between(tables[f"{source}_price"], start), column)


def rolling_drawdown(
    spark: SparkSession, data_dir: str, start: dt.date = HISTORY_START
) -> DataFrame:
    """Compute the rolling one-year peak, drawdown and max drawdown per index and world series."""
    tables = Tables(spark, data_dir)

    def compute_drawdowns(source: str) -> DataFrame:
        adj_closes = filter_positive(
            _load_series(tables, source, start, "adj_close"), "adj_close"
        )
        return returns.drawdowns(adj_closes, "adj_close")

    return union_with_label(
        "source", index=compute_drawdowns("index"), world=compute_drawdowns("world")
    )


def rebase_series(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = HISTORY_START,
    base_date: dt.date = dt.date(2004, 1, 5),
) -> DataFrame:
    """Rebase each index and world series so that its close on the base date equals 100."""
    tables = Tables(spark, data_dir)
    return union_with_label(
        "source",
        index=returns.rebase(_load_series(tables, "index", start), base_date),
        world=returns.rebase(_load_series(tables, "world", start), base_date),
    )


def cumulative_returns(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2021, 4, 1),
    end: dt.date = dt.date(2021, 10, 31),
) -> DataFrame:
    """Compute daily percent returns and their cumulative sum per world series over a date range."""
    world_prices = between(Tables(spark, data_dir)["world_price"], start, end)
    return returns.cumulative_returns(select_finite_series(world_prices))


def home_world_returns(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2022, 1, 1),
    root: str | None = None,
) -> DataFrame:
    """Align cumulative returns of domestic tickers and world series to a common calendar.

    The calendar is the union of all trading dates; cumulative returns are forward-filled on holidays.
    """
    tables = OverlayTables(spark, data_dir, root)
    home_prices = closes(between(tables["daily_price"], start)).withColumn(
        "close", F.col("close").cast("double")
    )
    world_prices = between(tables["world_price"], start).filter(is_finite("close"))
    calendar = collect_distinct_dates(
        home_prices.select("date").union(world_prices.select("date"))
    )

    def compute_returns(series: DataFrame) -> DataFrame:
        return returns.reindex_to_calendar(returns.cumulative_returns(series), calendar)

    return union_with_label(
        "source",
        home=compute_returns(home_prices),
        world=compute_returns(select_finite_series(world_prices)),
    )


def index_pair_regression(
    spark: SparkSession, data_dir: str, start: dt.date = HISTORY_START
) -> DataFrame:
    """Regress each index's level on every other index and label each fit with its equation."""
    indices = _load_series(Tables(spark, data_dir), "index", start)
    regressions = alignment.regress_levels(indices, IndexCalendar.of(indices))
    label = F.format_string("Y=%.2f * X + %.2f", "slope", "intercept")
    return (
        regressions.filter(F.col("index_code") != F.col("code"))
        .withColumnsRenamed({"index_code": "x_code", "code": "y_code"})
        .withColumn("line_label", F.when(F.col("slope").isNotNull(), label))
    )


def compare_indices(
    spark: SparkSession, data_dir: str, start: dt.date = HISTORY_START
) -> DataFrame:
    """Regress each world series' level on each index's level, filling holiday gaps."""
    tables = Tables(spark, data_dir)
    calendar = IndexCalendar.of(_load_series(tables, "index", start))
    return alignment.regress_levels(_load_series(tables, "world", start), calendar)


def closest_index(
    spark: SparkSession, data_dir: str, start: dt.date = HISTORY_START
) -> DataFrame:
    """Return the index with the highest R-squared for each world series, with a chart caption."""
    best_fits = alignment.select_best_fits(compare_indices(spark, data_dir, start))
    caption = F.format_string("%s x %s (R = %.2f)", "index_code", "code", "r").alias(
        "caption"
    )
    return best_fits.select(
        "code", "index_code", "n", "r", "r_squared", "slope", "intercept", caption
    )


def index_fit_points(
    spark: SparkSession,
    data_dir: str,
    index_code: str = "^WEST",
    start: dt.date = HISTORY_START,
) -> DataFrame:
    """Align each world series with one index and add the regression's fitted values."""
    tables = Tables(spark, data_dir)
    calendar = IndexCalendar.of(
        _load_series(tables, "index", start).filter(F.col("code") == index_code)
    )
    points = alignment.align_series_with_indices(
        _load_series(tables, "world", start), calendar
    )
    return alignment.with_fitted_values(points).drop("index_code")


def ticker_index_beta(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute beta, alpha and correlation of each ticker's returns against each index."""
    tables = OverlayTables(spark, data_dir, root)
    calendar = IndexCalendar.of(
        filter_positive(select_finite_series(tables["index_price"]))
    )
    return alignment.regress_returns(
        filter_positive(closes(tables["daily_price"])), calendar
    )


def market_breadth(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count advancers, decliners and tickers above their average or at a high by market and day."""
    tables = OverlayTables(spark, data_dir, root)
    return market.compute_market_breadth(tables["daily_price"], tables["company_info"])


def disparity_ranking(
    spark: SparkSession, data_dir: str, places: int = 10, root: str | None = None
) -> DataFrame:
    """Return the tickers with the lowest close relative to their 60-bar moving average per day."""
    prices = OverlayTables(spark, data_dir, root)["daily_price"]
    return market.lowest_disparities(closes(prices), places=places)


def sector_indices(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute a daily cap-weighted index for each sector and its excess return over the market."""
    tables = OverlayTables(spark, data_dir, root)
    return market.sector_indices(
        tables["daily_price"], tables["market_caps"], tables["listings"]
    )


def custom_keyed_stat(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("market", "date"),
    statistic: Callable[..., float | None] = custom.weighted_median,
    columns: Sequence[str] = ("chg", "volume"),
    weight: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Apply ``statistic`` to traded bars grouped by ``keys``.

    Defaults to the volume-weighted median change per market and date. ``keys`` and ``columns`` can
    be any price table column or ``market``. Groups grow with the market, so bars with equal changes
    are pre-aggregated when a group is too large for one task. Custom statistics are pre-aggregated
    only if ``weight`` is set.
    """
    if statistic is custom.weighted_median and len(set(columns)) == 2:
        weight = columns[1]
    tables = OverlayTables(spark, data_dir, root)
    traded_bars = tables["daily_price"].filter("chg IS NOT NULL AND volume > 0")
    aggregates = (
        F.count("*").alias("n"),
        F.sum("volume").alias("total_volume"),
        F.avg(F.col("chg").cast("double")).alias("mean_chg"),
    )
    bars = listings.with_market(traded_bars, tables["company_info"])
    return custom.keyed_statistic(
        bars, keys, statistic, columns, aggregates, weight=weight
    )


def watchlist_trend_table(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2022, 1, 20),
    end: dt.date = dt.date(2023, 2, 3),
    root: str | None = None,
) -> DataFrame:
    """Return closes, moving averages and disparities for each watchlist's listed tickers."""
    tables = OverlayTables(spark, data_dir, root)
    names = listings.get_latest_snapshot(tables["listings"]).select("code", "name")
    prices = watchlists.filter_by_watchlists(
        between(tables["daily_price"], start, end), tables["watchlists"]
    )
    with_sma = indicators.moving_averages(closes(prices), (20, 60, 120))
    trends = names.join(indicators.disparities(with_sma, (60, 120)), "code")
    return watchlists.join_to_watchlists(tables["watchlists"], trends)


def watchlist_corr_matrix(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute pairwise close correlations for the tickers in each watchlist."""
    tables = OverlayTables(spark, data_dir, root)
    return watchlists.correlation_matrices(
        tables["watchlists"], closes(tables["daily_price"])
    )


def _change_vectors(tables: Tables, base_date: dt.date) -> DataFrame:
    recent_prices = filter_trailing_months(
        tables["daily_price"], base_date, LOOKBACK_MONTHS
    )
    return comovement.build_change_vectors(recent_prices)


def approx_correlated_pairs(
    spark: SparkSession,
    data_dir: str,
    base_date: dt.date = BASE_DATE,
    root: str | None = None,
) -> DataFrame:
    """Find ticker pairs whose daily changes have a correlation above 0.8 over four months.

    The search is approximate and may miss a few pairs.
    """
    tables = OverlayTables(spark, data_dir, root)
    return comovement.find_correlated_pairs(_change_vectors(tables, base_date))


def comovement_groups(
    spark: SparkSession,
    data_dir: str,
    base_date: dt.date = BASE_DATE,
    root: str | None = None,
) -> DataFrame:
    """Find connected components of tickers with strongly correlated daily changes per sector."""
    tables = OverlayTables(spark, data_dir, root)
    sectors = listings.get_latest_sectors(tables["listings"])
    return comovement.find_correlated_groups(
        _change_vectors(tables, base_date), sectors
    )
