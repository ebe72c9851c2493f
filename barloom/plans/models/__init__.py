"""Models fitted on prices and investor flows."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barloom.models.flow_effects import fit_flow_effects
from barloom.models.investor_mix import cluster_profiles, investor_profiles
from barloom.models.outcomes import fit_and_score_after_cutoff
from barloom.models.robust_lines import fit_robust_lines
from barloom.operators.bars import select_finite_series, filter_positive, traded
from barloom.operators.flows import changes_with_net_buying
from barloom.sources.store import OverlayTables


def flow_return_model(
    spark: SparkSession,
    data_dir: str,
    train_until: dt.date = dt.date(2023, 6, 30),
    root: str | None = None,
) -> DataFrame:
    """Regress same-day returns on net buying per ticker and evaluate the fit out of sample."""
    tables = OverlayTables(spark, data_dir, root)
    daily_changes = changes_with_net_buying(
        tables["daily_price"], tables["daily_agent"]
    )
    return fit_flow_effects(daily_changes, train_until)


def robust_index_regression(
    spark: SparkSession,
    data_dir: str,
    index_code: str = "^HOME",
    root: str | None = None,
) -> DataFrame:
    """Fit a Huber regression of each ticker's daily returns on the index's daily returns."""
    tables = OverlayTables(spark, data_dir, root)
    index_prices = filter_positive(select_finite_series(tables["index_price"]))
    return fit_robust_lines(tables["daily_price"], index_prices, index_code)


def outcome_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = dt.date(2023, 1, 31),
    root: str | None = None,
) -> DataFrame:
    """Predict the probability of a 3.3 percent gain within 20 bars.

    The model is trained on data up to ``cutoff`` and scores the bars after it.
    """
    return fit_and_score_after_cutoff(
        traded(OverlayTables(spark, data_dir, root)["daily_price"]), cutoff
    )


def investor_mix_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4, root: str | None = None
) -> DataFrame:
    """Cluster tickers by each investor class's share of their net buying and selling."""
    return cluster_profiles(
        investor_profiles(OverlayTables(spark, data_dir, root)["daily_agent"]), clusters
    )
