"""Align and regress series against market indices that have different trading calendars.

The indices are densified once to one row per calendar day. A series can then be equi-joined to
them on the day, regardless of holidays, and stays partitioned by its own code.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.numeric import (
    ColumnOrName,
    all_present,
    as_column,
    clamp,
    percent_change,
)
from barloom.functions.statistics import Moments, correlation_p_value
from barloom.functions.windows import (
    fill_backward,
    fill_forward,
    following,
    lag,
    running_sum,
    so_far,
    whole_series,
)
from barloom.operators.projection import with_columns_evaluated_once
from barloom.operators.skew import fits_broadcast
from barloom.schemas import BAR_KEY
from barloom.session import materialize

_PAIR_KEY = ("index_code", "code")


@dataclass(frozen=True)
class IndexCalendar:
    """One row per index and ``day``, from the day before the first close to the day after the last.

    Days are counted from the Unix epoch. For each ``index_code`` and day, ``days`` contains:

    - ``is_open``: whether the index has a close that day;
    - ``as_of``: its latest close on or before the day;
    - ``filled``: its next close on or after the day, falling back to its last close;
    - ``index_n``, ``index_mean``, ``index_var``: count, mean and variance of all its closes;
    - ``closes_so_far``, ``deviation_so_far``: the cumulative count of closes through the day, and
      the cumulative sum of their deviations from the mean.
    """

    days: DataFrame
    first_day: int
    last_day: int

    @classmethod
    def of(cls, indices: DataFrame) -> Self:
        """Build the calendar from index closes. It is broadcast only if its row count allows."""
        indices = materialize(indices)
        day = F.unix_date("date")
        index_count, min_day, max_day = indices.agg(
            F.count_distinct("code"), F.min(day), F.max(day)
        ).first()
        first_day, last_day = (min_day - 1, max_day + 1) if index_count else (0, 0)
        all_days = F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")
        date_spine = indices.select("code").distinct().select("code", all_days)
        dense = date_spine.withColumn("date", F.date_from_unix_date("day")).join(
            indices, list(BAR_KEY), "left"
        )
        with_stats = dense.withColumns(
            {
                "is_open": F.col("close").isNotNull(),
                "as_of": fill_forward("close"),
                "index_n": F.count("close").over(whole_series()),
                "index_mean": F.avg("close").over(whole_series()),
                "index_var": F.var_pop("close").over(whole_series()),
                "closes_so_far": F.count("close").over(so_far()),
            }
        ).withColumns(
            {
                "deviation_so_far": F.zeroifnull(
                    running_sum(F.col("close") - F.col("index_mean"))
                ),
                "filled": F.coalesce(fill_backward("close"), "as_of"),
            }
        )
        days = with_stats.drop("date", "close").withColumnRenamed("code", "index_code")
        if fits_broadcast(index_count * (last_day - first_day + 1)):
            days = F.broadcast(days)
        return cls(days, first_day, last_day)

    def day_of(self, date: ColumnOrName) -> Column:
        """Return the ``day`` join key for a date, clamped to the calendar's range."""
        return clamp(F.unix_date(as_column(date)), self.first_day, self.last_day)


def regress_levels(series: DataFrame, calendar: IndexCalendar) -> DataFrame:
    """Fit an OLS regression of each series (y) on each index (x) over the union of their dates.

    Missing closes on either side are backward-filled, then forward-filled after the last close.

    The filled rows are never materialized. Relative to its last close, the filled series is a sum
    of step functions: each bar contributes its close minus the next close to all dates up to its
    own. Sums over the index's dates can therefore be derived from the calendar's cumulative sums,
    using one row per bar and index.
    """
    last_close = F.last("close").over(whole_series())
    steps = series.withColumns(
        {"last_close": last_close, "next_close": following("close")}
    )
    joined = steps.withColumn("day", calendar.day_of("date")).join(calendar.days, "day")

    x = F.col("filled") - F.col("index_mean")
    y = F.col("close") - F.col("last_close")
    next_y = F.zeroifnull(F.col("next_close") - F.col("last_close"))
    y_step = y - next_y
    index_date_count = F.col("closes_so_far")
    is_series_only = (~F.col("is_open")).cast("int")
    sums = joined.groupBy(*_PAIR_KEY).agg(
        *(
            F.first(name).alias(name)
            for name in ("index_mean", "index_var", "last_close")
        ),
        (F.first("index_n") + F.sum(is_series_only)).alias("n"),
        F.sum(is_series_only * x).alias("x"),
        F.sum(is_series_only * y + index_date_count * y_step).alias("y"),
        (
            F.sum(is_series_only * x * x) + F.first("index_var") * F.first("index_n")
        ).alias("xx"),
        F.sum(is_series_only * y * y + index_date_count * y_step * (y + next_y)).alias(
            "yy"
        ),
        F.sum(is_series_only * x * y + F.col("deviation_so_far") * y_step).alias("xy"),
    )

    mean = {name: F.col(name) / F.col("n") for name in ("x", "y", "xx", "yy", "xy")}
    moments = Moments(
        n=F.col("n"),
        mean_x=F.col("index_mean") + mean["x"],
        mean_y=F.col("last_close") + mean["y"],
        var_x=F.when(
            F.col("index_var") > 0, mean["xx"] - mean["x"] * mean["x"]
        ).otherwise(0.0),
        var_y=mean["yy"] - mean["y"] * mean["y"],
        covariance=mean["xy"] - mean["x"] * mean["y"],
    )
    with_moments = with_columns_evaluated_once(sums, {"moments": moments.as_struct()})
    return compute_regression_statistics(with_moments.select(*_PAIR_KEY, "moments"))


def compute_regression_statistics(df: DataFrame) -> DataFrame:
    """Replace ``moments`` with the coefficients, goodness of fit, standard errors and p-value."""
    moments = Moments.from_struct("moments")
    r = F.col("r")
    dof = F.when(moments.n > 2, moments.n - 2)
    slope_stderr = F.sqrt(
        (1 - r * r) * F.try_divide(moments.var_y, moments.var_x) / dof
    )
    fit_cols = {
        "n": moments.n,
        "slope": moments.slope,
        "intercept": moments.intercept,
        "r": moments.r,
    }
    diagnostic_cols = {
        "r_squared": r * r,
        "slope_stderr": slope_stderr,
        "intercept_stderr": slope_stderr
        * F.sqrt(moments.var_x + moments.mean_x * moments.mean_x),
        "p_value": correlation_p_value(r, dof),
    }
    return (
        with_columns_evaluated_once(df, fit_cols)
        .withColumns(diagnostic_cols)
        .drop("moments")
    )


def select_best_fits(regressions: DataFrame) -> DataFrame:
    """Return the regression with the highest ``r_squared`` per series, ignoring missing values."""
    rank_window = Window.partitionBy("code").orderBy(F.desc("r_squared"), "index_code")
    ranked = regressions.withColumn("place", F.row_number().over(rank_window))
    return ranked.filter((F.col("place") == 1) & all_present("r_squared")).drop("place")


def align_series_with_indices(series: DataFrame, calendar: IndexCalendar) -> DataFrame:
    """Return gap-filled closes of each index (``x``) and series (``y``) on their combined dates.

    Each bar backward-fills the days since the previous bar, and the last bar also forward-fills
    all later days. ``x_filled`` and ``y_filled`` flag which side's close was filled.
    """
    bar_day = F.unix_date("date")
    start_day = F.coalesce(
        lag(bar_day) + 1, F.least(bar_day, F.lit(calendar.first_day))
    )
    end_day = F.greatest(bar_day, F.when(following("date").isNull(), calendar.last_day))
    day_ranges = series.withColumns(
        {"own": bar_day, "days": F.sequence(start_day, end_day)}
    )
    exploded = day_ranges.withColumn("covered", F.explode_outer("days")).withColumns(
        {
            "date": F.date_from_unix_date("covered"),
            "y_filled": F.col("covered") != F.col("own"),
        }
    )
    joined = exploded.withColumn("day", calendar.day_of("date")).join(
        calendar.days, "day"
    )
    return joined.filter(F.col("is_open") | ~F.col("y_filled")).select(
        *_PAIR_KEY,
        "date",
        F.col("filled").alias("x"),
        F.col("close").alias("y"),
        (~F.col("is_open")).alias("x_filled"),
        "y_filled",
    )


def with_fitted_values(points: DataFrame) -> DataFrame:
    """Add ``fitted``, the OLS prediction at ``x`` for each index and series pair."""
    moments = Moments.from_struct("moments")
    return (
        points.withColumn(
            "moments", Moments.over("x", "y", whole_series(_PAIR_KEY)).as_struct()
        )
        .withColumn("fitted", moments.slope * F.col("x") + moments.intercept)
        .drop("moments")
    )


def regress_returns(
    bars: DataFrame, calendar: IndexCalendar, min_observations: int = 20
) -> DataFrame:
    """Regress each series' percent returns on each index's, giving ``beta``, ``alpha`` and ``r``.

    Index levels are looked up as of each bar's date to avoid look-ahead bias.
    """
    returns = bars.select(
        "code",
        percent_change("close", lag("close")).alias("y"),
        calendar.day_of("date").alias("day"),
        lag(calendar.day_of("date")).alias("day_before"),
    )
    levels = calendar.days.select("index_code", "day", "as_of").filter(
        all_present("as_of")
    )
    prev_levels = levels.toDF("index_code", "day_before", "as_of_before")
    joined = returns.join(levels, "day").join(prev_levels, ["index_code", "day_before"])
    pair_moments = (
        joined.withColumn("x", percent_change("as_of", "as_of_before"))
        .groupBy(*_PAIR_KEY)
        .agg(Moments.of("x", "y").as_struct().alias("moments"))
    )
    moments = Moments.from_struct("moments")
    return pair_moments.filter(moments.n >= min_observations).select(
        "code",
        "index_code",
        moments.n.alias("n"),
        moments.slope.alias("beta"),
        moments.intercept.alias("alpha"),
        moments.r.alias("r"),
    )
