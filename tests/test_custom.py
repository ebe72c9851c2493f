"""Tests for user-defined indicators, statistics and rules."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from barloom.operators import custom
from barloom.plans.lookups import read_ticker_series
from tests.builders import make_df, make_ticker_df, collect_sorted, values


@pytest.fixture
def bars(spark):
    ticker_a_df = make_ticker_df(spark, "A", close=[1, 2, 3], volume=[1, 1, 2])
    return ticker_a_df.union(
        make_ticker_df(spark, "B", close=[10, 20], volume=[0, None])
    ).repartition(4)


def test_indicator_receives_ordered_ticker_series_and_kwargs(bars):
    def turnover(close, volume, scale):
        return np.cumsum(close * volume) * scale

    result = custom.apply_indicator(
        bars, turnover, ["close", "volume"], "turnover", scale=2
    )
    assert values(result, "turnover") == [2, 6, 18, 0, None]


def test_indicator_can_mutate_input_without_changing_source_column(bars):
    def double_in_place(close):
        close *= 2
        return close

    result = custom.apply_indicator(bars, double_in_place)
    assert collect_sorted(result, "close", "indicator_value")[:2] == [(1, 2), (2, 4)]


def test_indicator_output_length_must_match_input(bars):
    with pytest.raises(PythonException, match="bars into shape"):
        custom.apply_indicator(bars, np.diff).collect()


def test_statistic_receives_all_rows_per_ticker(bars):
    result = custom.apply_statistic(
        bars, lambda close, volume: close[0] + volume[-1], ["close", "volume"]
    )
    assert collect_sorted(result) == [("A", 3, 3), ("B", 2, None)]


def test_python_rule_receives_scalar_values(bars):
    rule = custom.python_rule(
        lambda close, volume: close * volume if volume else None, "double"
    )
    labelled_df = custom.apply_row_rule(bars, rule, ["close", "volume"])
    assert values(labelled_df, "label") == [1, 2, 6, None, None]


def test_ticker_lookup_treats_code_as_string_literal(spark, awkward):
    # The SQL injection payload is synthetic test data.
    assert read_ticker_series(spark, awkward, "x' OR '1'='1").isEmpty()
    assert read_ticker_series(spark, awkward, "10").isEmpty()


@pytest.fixture
def weighted(spark):
    rows = [
        ("X", 1, 3, 10),
        ("X", 1, 1, 5),
        ("X", 1, 2, 5),
        ("X", 2, 4, 1),
        ("X", 2, 4, 1),
    ]
    rows += [("X", 2, 9, 3), (None, 1, -1, 2**61), (None, 1, 7, 2**61 + 1)]
    return make_df(
        spark, rows, "market string, week int, chg decimal(9,2), volume long"
    ).repartition(3)


@pytest.mark.parametrize(
    "weight, whole_rows", [(None, 0), ("volume", 0), ("volume", 3)]
)
def test_keyed_statistic_combines_with_builtin_aggregates(weighted, weight, whole_rows):
    # Exactly half of the first group's volume lies at or below 2; the last group has just under half at -1.
    result = custom.keyed_statistic(
        weighted,
        ["market", "week"],
        custom.weighted_median,
        ["chg", "volume"],
        [F.count("*").alias("n"), F.min("volume")],
        weight=weight,
        most_whole_rows=whole_rows,
    )
    assert result.columns == ["market", "week", "n", "min(volume)", "stat"]
    assert collect_sorted(result) == [
        (None, 1, 2, 2**61, 7),
        ("X", 1, 3, 5, 2),
        ("X", 2, 3, 1, 9),
    ]


@pytest.mark.parametrize("rows, seen", [(900, 300), (3_300_000, 100)])
def test_keyed_statistic_preaggregates_only_oversized_groups(spark, rows, seen):
    bars = spark.range(rows).selectExpr(
        "id % 3 AS market", "id % 100 AS chg", "1L AS volume"
    )
    result = custom.keyed_statistic(
        bars,
        ["market"],
        lambda chg, _: len(chg),
        ["chg", "volume"],
        [F.count("*")],
        "n",
        "volume",
    )
    assert collect_sorted(result) == [(market, rows // 3, seen) for market in range(3)]


def test_group_statistics_share_one_shuffle_and_return_null_when_undefined(weighted):
    def second_smallest(values):
        return values[1] if len(values) > 2 else np.nan

    chg = F.col("chg").cast("double")
    aggregates = custom.group_statistic(second_smallest, chg), custom.group_statistic(
        np.ptp, chg
    )
    result = weighted.groupBy("market").agg(F.max("week"), *aggregates)
    assert (
        result._jdf.queryExecution().executedPlan().toString().count("hashpartitioning")
        == 1
    )
    assert collect_sorted(result) == [(None, 1, None, 8), ("X", 2, 2, 8)]
    assert collect_sorted(weighted.limit(0).agg(*aggregates)) == [(None, None)]
