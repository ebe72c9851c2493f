"""Streaming trading signals. Each ticker keeps a small, bounded state rather than its history.

Micro-batches must arrive in date order; order within a batch does not matter. A bar dated at or
before its ticker's latest bar is *late* and does not update the state: to apply a correction, run
the batch indicators over the corrected table. Spark's file sink appends results exactly once.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from barloom.operators.bars import closes
from barloom.operators.rules import AverageRule, RsiRule
from barloom.schemas import DATE, DOUBLE, BOOLEAN, INT, LONG, TEXT, schema_of
from barloom.sources.store import Store
from barloom.streaming import runs

ColumnTypes = dict[str, DataType]
StepResult = tuple[dict[str, np.ndarray], tuple]


class Tracker(Protocol):
    """A stateful calculation over one ticker's closing prices, written to the folder ``name``.

    ``columns`` defines the added output columns and ``memory`` the state fields kept between
    micro-batches. Only bars with a non-null value in the ``reported_by`` column are written.
    """

    name: ClassVar[str]
    columns: ClassVar[ColumnTypes]
    memory: ClassVar[ColumnTypes]
    reported_by: ClassVar[str]

    def advance(self, new_closes: np.ndarray, bar_no: np.ndarray, *state) -> StepResult:
        """Return the output columns for ``new_closes`` and the new state. State starts empty."""


@dataclass(frozen=True)
class MovingAverageSignals:
    """Emits each bar's moving average, regime, ``buy`` or ``sell`` action if any, and position."""

    period: int = AverageRule.period
    first_bar: int = AverageRule.first_bar

    name: ClassVar[str] = "sma_signals"
    columns: ClassVar[ColumnTypes] = {
        "sma": DOUBLE,
        "regime": TEXT,
        "action": TEXT,
        "holding": BOOLEAN,
    }
    memory: ClassVar[ColumnTypes] = {"recent": ArrayType(LONG), "held": BOOLEAN}
    reported_by: ClassVar[str] = "close"

    def advance(
        self,
        new_closes: np.ndarray,
        bar_no: np.ndarray,
        prev_closes: Sequence[int] = (),
        was_holding: bool = False,
    ) -> StepResult:
        """Compare each close with its moving average, using integer sums to avoid rounding."""
        all_closes = np.concatenate([np.array(prev_closes, np.int64), new_closes])
        rolling_sums = np.convolve(all_closes, np.ones(self.period, np.int64))[
            len(prev_closes) : len(all_closes)
        ]
        has_full_window = bar_no >= self.period
        side = np.where(
            has_full_window, np.sign(new_closes * self.period - rolling_sums), 0
        )
        has_signal = (side != 0) & (bar_no >= self.first_bar)
        last_signal_idx = np.maximum.accumulate(
            np.where(has_signal, np.arange(len(new_closes)), -1)
        )
        holding = np.where(last_signal_idx >= 0, side[last_signal_idx] > 0, was_holding)
        position_changed = np.diff(holding, prepend=was_holding)
        columns = {
            "sma": np.where(has_full_window, rolling_sums / self.period, np.nan),
            "regime": np.where(side != 0, np.where(side > 0, "over", "under"), None),
            "action": np.where(
                position_changed, np.where(holding, "buy", "sell"), None
            ),
            "holding": holding,
        }
        return columns, (all_closes[-self.period :].tolist(), bool(holding[-1]))


@dataclass(frozen=True)
class RsiAlerts:
    """Emits an alert when the RSI enters the ``oversold`` or ``overbought`` zone."""

    period: int = RsiRule.period
    oversold: float = RsiRule.oversold
    overbought: float = RsiRule.overbought

    name: ClassVar[str] = "rsi_alerts"
    columns: ClassVar[ColumnTypes] = {"rsi": DOUBLE, "zone": TEXT}
    memory: ClassVar[ColumnTypes] = {
        "close": LONG,
        "gain": DOUBLE,
        "loss": DOUBLE,
        "zone": TEXT,
    }
    reported_by: ClassVar[str] = "zone"

    def advance(self, new_closes: np.ndarray, bar_no: np.ndarray, *state) -> StepResult:
        """Update the RSI with the new closes. The average gain and loss start at zero."""
        last_close, last_gain, last_loss, last_zone = state or (
            new_closes[0],
            0.0,
            0.0,
            "",
        )
        delta = np.diff(new_closes, prepend=last_close)
        gain = self._smoothed(last_gain, np.maximum(delta, 0))
        loss = self._smoothed(last_loss, np.maximum(-delta, 0))
        rsi = 100 - 100 / (
            1
            + np.divide(
                gain, loss, out=np.full(len(new_closes), np.inf), where=loss > 0
            )
        )
        zone = np.select(
            [bar_no < self.period, rsi < self.oversold, rsi > self.overbought],
            ["", "oversold", "overbought"],
            default="",
        )
        entered_zone = (zone != "") & (zone != np.concatenate([[last_zone], zone[:-1]]))
        columns = {"rsi": rsi, "zone": np.where(entered_zone, zone, None)}
        return columns, (
            int(new_closes[-1]),
            float(gain[-1]),
            float(loss[-1]),
            str(zone[-1]),
        )

    def _smoothed(self, initial: float, values: np.ndarray) -> np.ndarray:
        series = pd.Series(np.concatenate([[initial], values]))
        return series.ewm(alpha=1 / self.period, adjust=False).mean().to_numpy()[1:]


def track(
    store: Store, prices: DataFrame, tracker: Tracker, interval: str | None = None
) -> StreamingQuery:
    """Apply the tracker to each ticker in a stream of bars and append the output to its folder.

    A late bar is flagged ``late`` and has nulls in the tracker's columns.
    """
    bars_df = closes(prices).select("code", F.unix_date("date").alias("day"), "close")
    signals_df = bars_df.groupBy("code").applyInPandasWithState(
        partial(_update_ticker_state, tracker),
        outputStructType=schema_of(
            code=TEXT, day=INT, close=LONG, **tracker.columns, late=BOOLEAN
        ),
        stateStructType=schema_of(last_day=INT, bars=LONG, **tracker.memory),
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    filtered_df = signals_df.dropna(subset=tracker.reported_by)
    output_df = filtered_df.withColumn("date", F.date_from_unix_date("day")).to(
        _output_schema(tracker)
    )
    writer = output_df.writeStream.format("parquet").option(
        "path", f"{store.root}/{tracker.name}"
    )
    return runs.start(store, tracker.name, writer, interval)


def read_tracker_output(store: Store, tracker: Tracker) -> DataFrame:
    """Read all rows written by the tracker's stream so far."""
    return store.spark.read.schema(_output_schema(tracker)).parquet(
        f"{store.root}/{tracker.name}"
    )


def _output_schema(tracker: Tracker) -> StructType:
    return schema_of(code=TEXT, date=DATE, close=LONG, **tracker.columns, late=BOOLEAN)


def _update_ticker_state(
    tracker: Tracker, key: tuple, parts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Sort one ticker's new bars, flag and emit late ones, and update the state with the rest.

    Only one bar per new day is buffered, regardless of how many duplicates arrive.
    """
    (code,) = key
    last_day, bar_count, *tracker_state = state.get if state.exists else (-np.inf, 0)
    days = new_closes = np.empty(0, np.int64)
    for pdf in parts:
        days = np.append(days, pdf["day"])
        new_closes = np.append(new_closes, pdf["close"])
        order = np.lexsort((new_closes, days))
        is_late = (days[order] <= last_day) | (
            np.diff(days[order], prepend=last_day) == 0
        )
        if is_late.any():
            late_bars = {
                "code": code,
                "day": days[order[is_late]],
                "close": new_closes[order[is_late]],
            }
            yield pd.DataFrame(
                {**late_bars, **dict.fromkeys(tracker.columns), "late": True}
            )
        days = days[order[~is_late]]
        new_closes = new_closes[order[~is_late]]
    if len(new_closes):
        columns, tracker_state = tracker.advance(
            new_closes, bar_count + 1 + np.arange(len(new_closes)), *tracker_state
        )
        state.update((int(days[-1]), bar_count + len(new_closes), *tracker_state))
        yield pd.DataFrame(
            {"code": code, "day": days, "close": new_closes, **columns, "late": False}
        )
