"""Market-wide logistic regression for whether a price reaches its target within the horizon."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.numeric import clamp, sum_columns
from barloom.functions.windows import bar_number, lag, rolling_mean
from barloom.operators.reversals import TARGET_RATIO, forward_outcomes
from barloom.schemas import BAR_KEY
from barloom.session import materialize

HISTORY_BARS = 60
FEATURES = (
    "move_20",
    "move_60",
    "range_20",
    "day_reach",
    "reached",
    "trend_20",
    "trend_60",
)


def _basis_points(price_diff: Column, at_most: int) -> Column:
    """Return the absolute difference in integer basis points of the close, clamping outliers."""
    return clamp(F.abs(price_diff) / F.col("close") * 10_000, 20, at_most).cast("int")


def build_labelled_bars(bars: DataFrame) -> DataFrame:
    """Return features and ``success`` for traded bars with enough history and a complete horizon.

    Features have no look-ahead. They are the log average daily move and range, the progress of the
    day's high towards the target, and the close relative to its moving averages.
    """
    close = F.col("close")
    daily_metrics = bars.withColumns(
        {
            "bar_no": bar_number(),
            "move": _basis_points(F.zeroifnull(close - lag("close")), at_most=1_000),
            "range": _basis_points(F.col("high") - F.col("low"), at_most=3_000),
            "day_reach": clamp(
                (F.col("high") / close - 1) / float(TARGET_RATIO - 1), 0.0, 1.0
            ),
        }
    )
    features = {
        "range_20": F.log(rolling_mean(daily_metrics, "range", 20)),
        "reached": (F.col("day_reach") == 1).cast("double"),
    }
    for period in (20, 60):
        features[f"move_{period}"] = F.log(rolling_mean(daily_metrics, "move", period))
        features[f"trend_{period}"] = F.tanh(
            4 * F.log(close / rolling_mean(daily_metrics, "close", period))
        )
    is_eligible = (F.col("bar_no") >= HISTORY_BARS) & F.col("horizon_complete")
    labelled = forward_outcomes(daily_metrics).withColumns(features).filter(is_eligible)
    return labelled.select(*BAR_KEY, "horizon_end", "success", *FEATURES)


def fit_success_probability(
    training_data: DataFrame, max_iterations: int = 1_000
) -> Column:
    """Fit the model and return the success probability as a column expression over the features.

    Falls back to the smoothed base rate for every bar unless both classes are present. Raises
    ``RuntimeError`` if the fit has not converged after ``max_iterations``.
    """
    example_count, success_count = training_data.agg(
        F.count("*"), F.count_if("success")
    ).first()
    if success_count in (0, example_count):
        return F.lit((success_count + 1) / (example_count + 2))
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(training_data)
    model = LogisticRegression(regParam=1e-3, maxIter=max_iterations, tol=1e-6).fit(
        assembled.select("features", F.col("success").cast("double").alias("label"))
    )
    if model.summary.totalIterations >= max_iterations:
        raise RuntimeError(
            f"the outcome model did not converge in {max_iterations} iterations"
        )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients)
    )
    return 1 / (1 + F.exp(-(sum_columns(*terms) + model.intercept)))


def fit_and_score_after_cutoff(bars: DataFrame, cutoff: dt.date) -> DataFrame:
    """Fit on the bars whose outcome was known by ``cutoff``, and score those dated after it."""
    labelled = materialize(build_labelled_bars(bars))
    probability = fit_success_probability(
        labelled.filter(F.col("horizon_end") <= cutoff)
    )
    holdout = labelled.filter(F.col("date") > cutoff)
    return holdout.select(*BAR_KEY, "success", probability.alias("probability"))
