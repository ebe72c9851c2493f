"""Trading rules as DataFrame transformations that add fills to bars.

A *fill* closes the current position and opens the next one at a single price. It is a struct of
``side`` (1 long, -1 short, 0 flat), ``shares`` and ``price``, and null on bars without a trade.
Every order fills and position sizing is fixed, so no trade depends on the running cash balance.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.windows import bar_number, lag
from barloom.operators import indicators
from barloom.operators.positions import with_positions
from barloom.schemas import BAR_KEY

LONG, FLAT, SHORT = 1, 0, -1

# Broker commission, as a fraction of each fill's value.
COMMISSION = Decimal("0.00015")


class Rule(Protocol):
    """Trading rule interface for the ledger. ``commission`` is a fraction of each fill's value."""

    name: str
    cash: int
    commission: Decimal

    def with_fill(self, bars: DataFrame) -> DataFrame:
        """Add a ``fill`` column, preserving the input rows and columns."""


@dataclass(frozen=True)
class RsiRule:
    """Long when oversold, short when overbought; every signal starts a new trade at the close."""

    name: str = "rsi"
    cash: int = 100_000_000
    commission: Decimal = COMMISSION
    period: int = 14
    oversold: float = 30
    overbought: float = 70
    first_bar: int = 60

    def with_fill(self, bars: DataFrame) -> DataFrame:
        """Add fills at the close, sized as the starting cash divided by the close."""
        rsi = F.col("rsi")
        side = F.when(rsi < self.oversold, LONG).when(rsi > self.overbought, SHORT)
        fill = fill_at_close(side, shares=F.floor(self.cash / F.col("close")))
        with_start_flag = bars.withColumn("_started", bar_number() >= self.first_bar)
        with_rsi = indicators.zero_seeded_rsi(with_start_flag, self.period)
        return with_rsi.withColumn("fill", F.when(F.col("_started"), fill)).drop(
            "_started"
        )


@dataclass(frozen=True)
class BollingerRule:
    """Buy when the low is below the lower band, sell when the high is below the middle band."""

    name: str = "bollinger"
    cash: int = 20_000_000
    commission: Decimal = COMMISSION
    period: int = 20
    deviations: float = 2

    def with_fill(self, bars: DataFrame) -> DataFrame:
        """Add fills at the next open, sized as the starting cash divided by the lower band."""
        with_bands = indicators.bollinger_bands(
            bars, self.period, self.deviations, probe="low"
        )
        positions = with_positions(
            with_bands, F.col("below_band"), F.col("high") < F.col("mid_band")
        )
        return positions.withColumn(
            "fill", fill_at_next_open(F.floor(self.cash / F.col("lower_band")))
        )


@dataclass(frozen=True)
class AverageRule:
    """Hold a fixed number of shares while the close is above its moving average."""

    name: str = "sma"
    cash: int = 1_000
    commission: Decimal = Decimal(0)
    period: int = 15
    stake: int = 10
    first_bar: int = 34

    def with_fill(self, bars: DataFrame) -> DataFrame:
        """Add fills at the next open."""
        side = F.when(
            bar_number() >= self.first_bar,
            indicators.side_of_average(bars, self.period),
        )
        positions = with_positions(
            bars.withColumn("side", side), F.col("side") > 0, F.col("side") < 0
        )
        return positions.withColumn("fill", fill_at_next_open(F.lit(self.stake)))


def fill_at_close(side: Column, shares: Column) -> Column:
    """Build a fill at the close of every bar on which ``side`` is not null."""
    return _fill(side, shares, "close")


def fill_at_next_open(shares: Column) -> Column:
    """Build a fill at the current bar's open from the previous bar's ``action`` and ``shares``."""
    action = F.col("action")
    side = F.when(action == "enter", LONG).when(action == "exit", FLAT)
    order = _fill(side, F.when(action == "enter", shares).otherwise(0), "open")
    return lag(order).withField("price", F.col("open"))


def _fill(side: Column, shares: Column, price_column: str) -> Column:
    fields = (
        side.alias("side"),
        shares.cast("long").alias("shares"),
        F.col(price_column).alias("price"),
    )
    return F.when(side.isNotNull(), F.struct(*fields))


def generate_fills(
    bars: DataFrame, rules: Sequence[Rule], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per traded bar and rule, with the rule's parameters and fill fields, if any.

    ``keep`` lists extra input columns to retain and may include ``action``, the order pending for
    the next open. All rules are evaluated together in one scan and one shuffle.
    """
    if len({rule.name for rule in rules}) < len(rules):
        raise ValueError(
            "every rule needs a name of its own, as it keys the rule's accounts"
        )
    rule_columns = []
    for rule in rules:
        fill_column, action_column = (
            f"_fill{len(rule_columns)}",
            f"_action{len(rule_columns)}",
        )
        with_fills = rule.with_fill(
            bars.withColumn("action", F.lit(None).cast("string"))
        )
        bars = with_fills.select(*bars.columns, "fill", "action").toDF(
            *bars.columns, fill_column, action_column
        )
        rule_columns.append(
            [
                F.lit(rule.name).alias("rule_id"),
                F.lit(float(rule.cash)).alias("start_value"),
                F.lit(rule.commission).alias("commission"),
                *(
                    F.col(f"{fill_column}.{field}").alias(field)
                    for field in ("side", "shares", "price")
                ),
                *([F.col(action_column).alias("action")] if "action" in keep else []),
            ]
        )
    shared_columns = *BAR_KEY, "close", *(name for name in keep if name != "action")
    if len(rule_columns) == 1:
        return bars.select(*shared_columns, *rule_columns[0])
    return bars.select(*shared_columns, F.inline(F.array(*map(F.struct, rule_columns))))
