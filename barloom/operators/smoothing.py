"""Recursive averages as window expressions, avoiding Python UDFs and extra shuffles.

The recursion ``s[t] = d * s[t-1] + u[t]`` unrolls to ``d**t * sum(u[k] / d**k)``, a running sum.
``1 / d**k`` would overflow on a long series, so the sum restarts in blocks of thousands of bars
and carries over the previous block's final value. Contributions from older blocks have decayed
below double precision.

Spark evaluates a window expression once per occurrence, so reused expressions are assigned to a
column first.
"""

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.windows import bar_number, running_sum, so_far

# Within a block the scale factor stays below 1e280, and across one a value decays by at least 1e40.
_MAX_LOG_SCALE = 280 * math.log(10)
_LOG_DECAY_CUTOFF = 40 * math.log(10)


@dataclass(frozen=True)
class RecursiveAverage:
    """An average with smoothing factor ``weight``, seeded with the mean of the first ``seed_bars``."""

    column: str
    weight: float
    seed_bars: int

    def __post_init__(self):
        if not 0 < self.weight < 1 or self.seed_bars < 1:
            raise ValueError(
                f"a recursive average needs a period of at least two bars: {self}"
            )

    @property
    def decay_rate(self) -> float:
        """The exponential decay rate per bar, ``-log(1 - weight)``."""
        return -math.log1p(-self.weight)

    @property
    def value(self) -> Column:
        """The input column, cast to double."""
        return F.col(self.column).cast("double")

    def step(self, running_count: Column, running_total: Column) -> Column:
        """Return a bar's contribution: null during warm-up, then the seed, then its weighted value.

        ``running_count`` and ``running_total`` cover the non-null values through the current bar.
        """
        value = self.value
        null_error = F.raise_error(
            f"a recursive average met a null in the middle of {self.column}"
        )
        return (
            F.when(value.isNull(), F.when(running_count > 0, null_error))
            .when(running_count > self.seed_bars, value * self.weight)
            .when(running_count == self.seed_bars, running_total / self.seed_bars)
        )


def ema_spec(column: str, period: int) -> RecursiveAverage:
    """Define an exponential moving average."""
    return RecursiveAverage(column, 2 / (period + 1), period)


def wilder_spec(column: str, period: int) -> RecursiveAverage:
    """Define Wilder's smoothed average (New Concepts in Technical Trading Systems, 1978)."""
    return RecursiveAverage(column, 1 / period, period)


def add_recursive_averages(bars: DataFrame, **averages: RecursiveAverage) -> DataFrame:
    """Add one column per average, null until it is seeded. The averages share window passes.

    An input may have leading nulls, as the output of another average does. Any later null raises an
    error, so filter out those rows first.
    """
    block_size = int(
        _MAX_LOG_SCALE / max(average.decay_rate for average in averages.values())
    )
    slow_averages = {
        name: a
        for name, a in averages.items()
        if a.decay_rate * block_size < _LOG_DECAY_CUTOFF
    }
    if slow_averages:
        fast_averages = {
            name: average
            for name, average in averages.items()
            if name not in slow_averages
        }
        return add_recursive_averages(
            add_recursive_averages(bars, **fast_averages), **slow_averages
        )

    offset = F.col("_position") % block_size
    block_window = Window.partitionBy("code").orderBy("_block")
    preceding_blocks = block_window.rangeBetween(Window.unboundedPreceding, -1)
    running_exprs = {}
    scaling_exprs = {}
    block_exprs = {}
    result_exprs = {}
    for name, average in averages.items():
        count_column, total_column, step_column, scale_column, partial_column = (
            f"_{name}_{suffix}"
            for suffix in ("seen", "total", "step", "scale", "in_block")
        )
        decay = 1 - average.weight
        running_exprs[count_column] = F.count(average.value).over(so_far())
        running_exprs[total_column] = running_sum(average.value)
        scaling_exprs[step_column] = average.step(
            F.col(count_column), F.col(total_column)
        )
        scaling_exprs[scale_column] = F.pow(decay, -offset)
        block_sum = running_sum(
            F.col(step_column) * F.col(scale_column), ("code", "_block")
        )
        block_exprs[partial_column] = block_sum / F.col(scale_column)
        carryover = F.zeroifnull(
            F.max_by(partial_column, "date").over(preceding_blocks)
        )
        result_exprs[name] = F.col(partial_column) + carryover * decay / F.col(
            scale_column
        )

    return (
        bars.withColumns({"_position": bar_number(), **running_exprs})
        .withColumns({"_block": F.col("_position") - offset, **scaling_exprs})
        .withColumns(block_exprs)
        .withColumns(result_exprs)
        .drop("_position", "_block", *running_exprs, *scaling_exprs, *block_exprs)
    )


@dataclass(frozen=True, kw_only=True)
class Recursive:
    """Specification of an indicator built from recursive averages.

    Columns are computed in order: ``shared`` window columns, ``inputs``, their ``averages``, the
    ``derived`` columns, and the optional next stage ``then``. Columns whose names start with an
    underscore are intermediate.
    """

    shared: dict[str, Column] = field(default_factory=dict)
    inputs: dict[str, Column] = field(default_factory=dict)
    averages: dict[str, RecursiveAverage]
    derived: dict[str, Column] = field(default_factory=dict)
    then: "Recursive | None" = None


def add_recursive_indicators(bars: DataFrame, *indicators: Recursive) -> DataFrame:
    """Add several indicators using only as many passes as the one with the most stages needs."""
    shared, inputs, averages, derived = {}, {}, {}, {}
    for indicator in indicators:
        shared |= indicator.shared
        inputs |= indicator.inputs
        averages |= indicator.averages
        derived |= indicator.derived
    result = add_recursive_averages(
        bars.withColumns(shared).withColumns(inputs), **averages
    ).withColumns(derived)
    if next_stages := [indicator.then for indicator in indicators if indicator.then]:
        result = add_recursive_indicators(result, *next_stages)
    added_columns = shared | inputs | averages | derived
    return result.drop(*(name for name in added_columns if name.startswith("_")))
