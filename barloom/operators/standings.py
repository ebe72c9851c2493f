"""Latest indicators, positions and pending orders per ticker, for review before the next open."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.windows import bars_after
from barloom.operators import indicators, ledger
from barloom.operators.rules import Rule, generate_fills
from barloom.schemas import BAR_KEY

_INDICATORS = ("macd_line", "signal_line", "atr", "latest_rsi")


def compute_latest_rule_states(
    bars: DataFrame, close_rule: Rule, *next_open_rules: Rule
) -> DataFrame:
    """Return the latest state of each ticker in the traded ``bars``, with columns prefixed by rule.

    Rules that fill at the next open also report their pending ``order``: buy, sell or null.
    """
    with_indicators = indicators.momentum_and_range(
        bars.withColumn("later", bars_after())
    )
    with_indicators = with_indicators.withColumnRenamed("rsi", "latest_rsi")
    # Apply close_rule last: a recursive average sorts by block, so a later rule would need a re-sort.
    fills = generate_fills(
        with_indicators,
        [*next_open_rules, close_rule],
        keep=(*_INDICATORS, "later", "action"),
    )
    is_last_bar = F.col("later") == 0
    # Holdings and cash change only on a fill, so other bars are not needed for the final balance.
    ledger_input = fills.filter(F.col("side").isNotNull() | is_last_bar)
    pending_order = F.when(F.col("action") == "enter", "buy").when(
        F.col("action") == "exit", "sell"
    )

    def pivot_metrics(rule: Rule, **metrics: Column) -> list[Column]:
        return [
            F.max(F.when(F.col("rule_id") == rule.name, expr)).alias(
                f"{rule.name}_{name}"
            )
            for name, expr in metrics.items()
        ]

    holding = F.col("holding")
    equity = F.col("equity")
    aggregations = pivot_metrics(close_rule, holding=holding, equity=equity)
    for rule in next_open_rules:
        aggregations += pivot_metrics(
            rule, holding=holding, value=equity, order=pending_order
        )
    return (
        ledger.accounts(ledger_input)
        .filter(is_last_bar)
        .groupBy(*BAR_KEY, "close", *_INDICATORS)
        .agg(*aggregations)
        .withColumnRenamed("latest_rsi", "rsi")
    )
