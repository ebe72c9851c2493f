"""Per-ticker regression of same-day price change on institutional and foreign net buying."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.windows import whole_series

WON_PER_UNIT = 1e9


def fit_flow_effects(
    daily_flows: DataFrame,
    train_until: dt.date,
    min_days: int = 20,
    max_correlation: float = 0.999,
) -> DataFrame:
    """Fit OLS of ``chg`` on ``inst_net`` and ``foreign_net``, and test it after ``train_until``.

    Effects are in percentage points per billion won. ``baseline_rmse`` is the test error of always
    predicting the training mean. Tickers are excluded if they have too few training days, or if
    their two flows are constant or nearly collinear in the training period.

    The normal equations are solved from window aggregates, so fitting and testing share one pass.
    """
    a = F.col("inst_net") / WON_PER_UNIT
    b = F.col("foreign_net") / WON_PER_UNIT
    y = F.col("chg")
    is_train = F.col("date") <= train_until

    def train_mean(value: Column) -> Column:
        return F.avg(F.when(is_train, value)).over(whole_series())

    def train_covariance(left: Column, right: Column) -> Column:
        return F.covar_pop(F.when(is_train, left), right).over(whole_series())

    with_stats = daily_flows.withColumns(
        {
            "train_days": F.count_if(is_train).over(whole_series()),
            **{
                f"mean_{name}": train_mean(value)
                for name, value in (("a", a), ("b", b), ("y", y))
            },
            "aa": train_covariance(a, a),
            "ab": train_covariance(a, b),
            "bb": train_covariance(b, b),
            "ay": train_covariance(a, y),
            "by": train_covariance(b, y),
        }
    )
    var_a, cov_ab, var_b, cov_ay, cov_by = map(F.col, ("aa", "ab", "bb", "ay", "by"))
    determinant = var_a * var_b - cov_ab * cov_ab
    inst_effect = F.try_divide(cov_ay * var_b - cov_by * cov_ab, determinant)
    foreign_effect = F.try_divide(cov_by * var_a - cov_ay * cov_ab, determinant)
    intercept = (
        F.col("mean_y")
        - inst_effect * F.col("mean_a")
        - foreign_effect * F.col("mean_b")
    )
    is_solvable = (F.col("train_days") >= min_days) & (
        cov_ab * cov_ab < var_a * var_b * max_correlation**2
    )

    def holdout_rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg(F.when(~is_train, (y - prediction) * (y - prediction))))

    return (
        with_stats.filter(is_solvable)
        .groupBy("code", "train_days")
        .agg(
            F.count_if(~is_train).alias("test_days"),
            F.first(intercept).alias("intercept"),
            F.first(inst_effect).alias("inst_effect"),
            F.first(foreign_effect).alias("foreign_effect"),
            holdout_rmse(intercept + inst_effect * a + foreign_effect * b).alias(
                "test_rmse"
            ),
            holdout_rmse(F.col("mean_y")).alias("baseline_rmse"),
        )
    )
