"""Outlier-robust regression of each ticker's daily returns on an index's returns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.numeric import all_present
from barloom.operators.returns import daily_returns

_RELATIVE_TOLERANCE = 1e-12
_MIN_DAMPING = 1e-6


def fit_robust_lines(
    prices: DataFrame,
    indices: DataFrame,
    index_code: str,
    threshold: float = 2.0,
    min_observations: int = 20,
) -> DataFrame:
    """Fit ``alpha`` and ``beta`` by minimizing the Huber ``loss`` of ``chg`` on index returns.

    Residuals beyond ``threshold`` percentage points are penalized linearly. Each ticker is fitted
    to convergence within one task, so the iterations need no extra table scans.
    """

    def fit_ticker(group: pa.Table) -> pa.Table:
        x = group["x"].to_numpy()
        y = group["y"].to_numpy()
        can_fit = len(group) >= min_observations and np.ptp(x) > 0
        alpha, beta, loss = (
            fit_huber_regression(x, y, threshold) if can_fit else (np.nan,) * 3
        )
        result = {"n": [len(group)], "alpha": [alpha], "beta": [beta], "loss": [loss]}
        return pa.table({"code": group["code"][:1], **result}).slice(0, int(can_fit))

    index_returns = daily_returns(
        indices.filter(F.col("code") == index_code), first=None
    )
    # A single index has at most one row per calendar day, which bounds the broadcast size.
    x = F.broadcast(index_returns.select("date", F.col("daily_return").alias("x")))
    joined = prices.join(x, "date").select(
        "code", "x", F.col("chg").cast("double").alias("y")
    )
    return (
        joined.filter(all_present("x", "y"))
        .groupBy("code")
        .applyInArrow(
            fit_ticker, "code string, n long, alpha double, beta double, loss double"
        )
    )


def fit_huber_regression(
    x: np.ndarray, y: np.ndarray, threshold: float
) -> tuple[float, float, float]:
    """Return the intercept, slope and loss of a Huber regression of ``y`` on a non-constant ``x``.

    Uses damped Newton steps. Outliers contribute nothing to the exact Hessian, so they are given
    their iteratively reweighted least squares (IRLS) weight scaled by ``damping``. With a damping
    of 1, a step cannot increase the loss. Damping decreases after each successful step, which
    gives Newton's convergence rate near the minimum.
    """
    x_mean, x_std = x.mean(), x.std()
    design = np.stack([np.ones_like(x), (x - x_mean) / x_std])

    def huber_loss(coefs: np.ndarray) -> float:
        abs_residual = np.abs(y - coefs @ design)
        clipped = np.minimum(abs_residual, threshold)
        return float(clipped @ (abs_residual - clipped / 2))

    coefs, damping = design @ y / len(y), 1.0
    loss = huber_loss(coefs)
    while True:
        residual = y - coefs @ design
        weights = threshold / np.maximum(np.abs(residual), threshold)
        neg_gradient = design @ (weights * residual)
        hessian = (design * np.where(weights < 1, weights * damping, 1)) @ design.T
        step = np.linalg.lstsq(hessian, neg_gradient)[0]
        trial_loss = huber_loss(coefs + step)
        if trial_loss < loss:
            coefs, loss, damping = (
                coefs + step,
                trial_loss,
                max(damping / 8, _MIN_DAMPING),
            )
        elif damping < 1:
            damping = min(damping * 4, 1.0)
        else:
            break
        if neg_gradient @ step <= _RELATIVE_TOLERANCE * loss:
            break
    slope = coefs[1] / x_std
    return coefs[0] - slope * x_mean, slope, loss
