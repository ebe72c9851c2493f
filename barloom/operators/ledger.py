"""Build trades and daily account balances from fills, with one account per ticker and rule.

Amounts are summed in whole won and commission is applied to the sums to avoid rounding drift.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.numeric import percent_of, relative_change
from barloom.functions.windows import (
    fill_forward,
    following,
    in_date_order,
    previous_non_null,
    running_sum,
    so_far,
)
from barloom.operators.rules import FLAT, LONG

ACCOUNT_KEY = ("code", "rule_id")


def _profits(
    position: Column, entry_price: Column, exit_price: Column
) -> dict[str, Column]:
    """Return the profit columns for a closed ``position`` (a share count, negative when short)."""
    shares = F.abs(position)
    gross = position * (exit_price - entry_price)
    net = (gross - shares * (entry_price + exit_price) * F.col("commission")).cast(
        "double"
    )
    return {
        "gross_profit": gross,
        "net_profit": net,
        "trade_return_pct": percent_of(net, shares * entry_price),
    }


def trades(fills: DataFrame) -> DataFrame:
    """Return one row per trade, numbered per account. Exit and profit are null for open trades."""
    side, price = F.col("side"), F.col("price")
    with_exits = fills.filter(side.isNotNull()).withColumns(
        {
            "exit_date": following("date", keys=ACCOUNT_KEY),
            "exit_price": following(price, keys=ACCOUNT_KEY),
        }
    )
    profits = _profits(side * F.col("shares"), price, F.col("exit_price"))
    return with_exits.filter(side != FLAT).select(
        *ACCOUNT_KEY,
        F.row_number().over(in_date_order(ACCOUNT_KEY)).alias("trade_no"),
        F.when(side == LONG, "long").otherwise("short").alias("side"),
        F.col("date").alias("entry_date"),
        price.alias("entry_price"),
        "shares",
        "exit_date",
        "exit_price",
        *(value.alias(name) for name, value in profits.items()),
    )


def accounts(fills: DataFrame) -> DataFrame:
    """Compute ``holding``, ``cash``, ``equity`` and ``drawdown`` after every bar.

    Cash may go negative. A bar that closes a trade of at least one share also includes that trade's
    ``entry_date`` and profits, so equity and trade statistics can be computed in one pass.
    """
    price = F.col("price")
    holding = F.col("holding")
    closed_position = F.col("released")
    position = F.col("side") * F.col("shares")
    is_filled = price.isNotNull()
    positions = fills.withColumns(
        {
            "holding": F.zeroifnull(fill_forward(position, ACCOUNT_KEY)),
            "released": F.when(
                is_filled, F.zeroifnull(previous_non_null(position, ACCOUNT_KEY))
            ),
            "entry_price": previous_non_null(price, ACCOUNT_KEY),
            "entry_date": previous_non_null(
                F.when(is_filled, F.col("date")), ACCOUNT_KEY
            ),
        }
    )
    net_proceeds = F.zeroifnull(
        running_sum((closed_position - holding) * price, ACCOUNT_KEY)
    )
    turnover = F.zeroifnull(
        running_sum((F.abs(closed_position) + F.abs(holding)) * price, ACCOUNT_KEY)
    )
    balances = positions.withColumns(
        {
            "cash": F.col("start_value")
            + net_proceeds
            - turnover * F.col("commission").cast("double"),
            "entry_date": F.when(closed_position != 0, F.col("entry_date")),
            **_profits(F.nullifzero(closed_position), F.col("entry_price"), price),
        }
    )
    return (
        balances.withColumn("equity", F.col("cash") + holding * F.col("close"))
        .withColumn(
            "drawdown",
            relative_change("equity", F.max("equity").over(so_far(ACCOUNT_KEY))),
        )
        .drop("commission", "side", "shares", "price", "released", "entry_price")
    )


def reinvested_accounts(fills: DataFrame) -> DataFrame:
    """Compute per-bar ``equity`` when each trade invests the full balance, not a fixed amount.

    Shares may be fractional, so each closed trade multiplies the balance by a factor independent
    of its size, and the balance is a cumulative product. An account that closes a trade with no
    equity left stays at zero.
    """
    price = F.col("price")
    fee_rate = F.col("commission").cast("double")

    def mark_to_market(side: Column, entry_price: Column, mark_price: Column) -> Column:
        return 1 + F.zeroifnull(
            side * relative_change(mark_price, entry_price) - F.abs(side) * fee_rate
        )

    prev_side = F.col("old_side")
    prev_price = F.col("old_price")
    exit_fee = F.zeroifnull(F.abs(prev_side) * fee_rate * price / prev_price)
    trade_factor = F.when(
        price.isNotNull(), mark_to_market(prev_side, prev_price, price) - exit_fee
    )
    is_bankrupt = F.count_if(trade_factor <= 0).over(so_far(ACCOUNT_KEY)) > 0
    growth = F.when(is_bankrupt, 0).otherwise(
        F.exp(F.zeroifnull(running_sum(F.log(trade_factor), ACCOUNT_KEY)))
    )
    positions = fills.withColumns(
        {
            "old_side": previous_non_null("side", ACCOUNT_KEY),
            "old_price": previous_non_null(price, ACCOUNT_KEY),
            "open_factor": mark_to_market(
                fill_forward("side", ACCOUNT_KEY),
                fill_forward(price, ACCOUNT_KEY),
                F.col("close"),
            ),
        }
    )
    equity = F.col("start_value") * growth * F.col("open_factor")
    return positions.select(*ACCOUNT_KEY, "date", "close", equity.alias("equity"))
