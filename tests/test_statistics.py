"""Tests for correlation, regression and alignment of series with different trading calendars."""

import math

import pytest
from pyspark.sql import functions as F

from barloom.functions.statistics import Moments, correlation_p_value
from barloom.operators import alignment
from barloom.operators.alignment import IndexCalendar
from barloom.operators.bars import select_finite_series
from tests.builders import day, make_df, make_ticker_df, collect_sorted
from tests.comparison import assert_same_table

CLOSE_SCHEMA = "code string, date date, close double"


def fit_regression(points_df, *group_cols):
    moments_df = points_df.groupBy(*group_cols).agg(
        Moments.of("x", "y").as_struct().alias("moments")
    )
    return alignment.compute_regression_statistics(moments_df)


def test_regression_matches_hand_calculation_and_skips_incomplete_pairs(spark):
    points_df = make_ticker_df(
        spark, x=[1, 2, 3, 4, 5, None, 9], y=[2, 4, 5, 4, 5, 9, None]
    )
    assert fit_regression(points_df).first().asDict() == pytest.approx(
        {
            "n": 5,
            "slope": 0.6,
            "intercept": 2.2,
            "r": math.sqrt(0.6),
            "r_squared": 0.6,
            "slope_stderr": math.sqrt(0.08),
            "intercept_stderr": math.sqrt(0.88),
            "p_value": 0.1240271,
        }
    )


def test_constant_column_has_null_correlation_regardless_of_partitioning(spark):
    points_df = make_ticker_df(spark, x=list(range(100)), y=[0.1] * 100).repartition(7)
    fit = fit_regression(points_df).first()
    assert (fit.slope, fit.intercept, fit.r, fit.p_value) == (
        0,
        pytest.approx(0.1),
        None,
        None,
    )
    swapped_fit = fit_regression(
        points_df.select(F.col("x").alias("y"), F.col("y").alias("x"))
    ).first()
    assert tuple(swapped_fit) == (100, *[None] * 7)


def test_p_values_match_students_t_critical_values(spark):
    critical_values = [
        (1, 12.7062047, 0.05),
        (2, 9.9248432, 0.01),
        (5, 2.0150484, 0.10),
        (30, 2.0422725, 0.05),
        (1_000, 2.5807547, 0.01),
        (7, 0.0, 1.0),
        (5_000, 12.0, 0.0),
    ]
    rows = [(dof, -t / math.sqrt(t * t + dof), p) for dof, t, p in critical_values]
    cases_df = make_df(
        spark,
        [*rows, (3, 1.0, 0.0), (0, 0.5, None)],
        "freedom long, r double, p double",
    )
    for row in cases_df.select(
        "p", correlation_p_value(F.col("r"), F.col("freedom"))
    ).collect():
        assert row[1] == pytest.approx(row.p, abs=1e-7)


def test_gaps_are_backward_filled_then_forward_filled(spark):
    index_df = make_df(
        spark, [("I", day(n), float(n)) for n in (2, 3, 6, 7)], CLOSE_SCHEMA
    )
    in_range_rows = [("inside", day(n), 10.0 * n) for n in (3, 5)]
    out_of_range_rows = [("around", day(n), 10.0 * n) for n in (-9, 20)]
    world_df = make_df(spark, in_range_rows + out_of_range_rows, CLOSE_SCHEMA)
    points_df = alignment.align_series_with_indices(
        world_df, IndexCalendar.of(index_df)
    )
    assert collect_sorted(
        points_df.filter("code = 'inside'"), "date", "x", "y", "x_filled", "y_filled"
    ) == [
        (day(2), 2, 30, False, True),
        (day(3), 3, 30, False, False),
        (day(5), 6, 50, True, False),
        (day(6), 6, 50, False, True),
        (day(7), 7, 50, False, True),
    ]
    assert collect_sorted(
        points_df.filter("code = 'around' AND x_filled"), "date", "x", "y"
    ) == [
        (day(-9), 2, -90),
        (day(20), 7, 200),
    ]


def test_regress_levels_matches_regression_on_aligned_points(landed):
    world_df = select_finite_series(landed["world_price"])
    calendar = IndexCalendar.of(select_finite_series(landed["index_price"]))
    expected_df = fit_regression(
        alignment.align_series_with_indices(world_df, calendar), "index_code", "code"
    )
    assert_same_table(
        alignment.regress_levels(world_df, calendar).toArrow(), expected_df.toArrow()
    )
