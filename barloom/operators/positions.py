"""Derive per-bar positions from entry and exit conditions using window functions, not iteration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.windows import fill_forward, previous_non_null, running_sum


def with_positions(
    bars: DataFrame, entry_condition: Column, exit_condition: Column
) -> DataFrame:
    """Add ``entry_signal``, ``exit_signal``, ``holding`` and ``action`` (``enter`` or ``exit``).

    Each series starts flat, enters when flat and exits when holding, at most once per bar. A null
    condition is treated as false. The conditions may use window expressions.

    A bar with exactly one signal sets the position regardless of its previous state, and a bar with
    both toggles it. The position is therefore the last state set, toggled once for each subsequent
    bar with both signals.
    """
    signals = {"entry_signal": entry_condition, "exit_signal": exit_condition}
    entry_signal, exit_signal = map(F.col, signals)
    toggle = (entry_signal & exit_signal).cast("int")
    toggle_count = F.col("_flips")
    base_state = F.when(
        entry_signal != exit_signal, entry_signal.cast("int") - toggle_count
    )
    state_after = (F.zeroifnull(fill_forward(base_state)) + toggle_count) % 2 == 1
    state_before = (
        F.zeroifnull(previous_non_null(base_state)) + toggle_count - toggle
    ) % 2 == 1
    is_holding = F.col("holding")
    was_holding = F.col("_held")
    return (
        bars.withColumns(
            {name: condition.eqNullSafe(True) for name, condition in signals.items()}
        )
        .withColumn("_flips", running_sum(toggle))
        .withColumns({"holding": state_after, "_held": state_before})
        .withColumn(
            "action",
            F.when(is_holding & ~was_holding, "enter").when(
                was_holding & ~is_holding, "exit"
            ),
        )
        .drop("_flips", "_held")
    )
