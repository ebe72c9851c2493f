"""Adjust stored prices for stock splits.

Loads are append-only, so a split leaves a jump in the stored closes that indicators and trading
rules misread as a crash. The provider's ``chg`` is split-adjusted, so it is used to detect splits.
"""

from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.windows import lag, running_sum, whole_series
from barloom.operators.bars import filter_positive
from barloom.operators.calendars import build_date_index
from barloom.schemas import BAR_KEY

# Maximum daily price move allowed by the exchange, as a fraction.
DAILY_PRICE_LIMIT = 0.3


def adjust_for_splits(prices: DataFrame, min_ratio: float = 1.4) -> DataFrame:
    """Return the positive closes with ``adj_close``, the split-adjusted close as of the latest bar.

    A bar is a *jump* if its close differs by a factor of at least ``min_ratio`` from the close
    implied by the previous close and its own ``chg``. The ``jump`` column classifies it as:

    - ``split``: no daily change is missing since the previous bar;
    - ``estimated_split``: trading days or the bar's change are missing, but it would be a jump even
      if each missing change had hit the daily limit. Missing changes are treated as zero;
    - ``unjudged``: the missing changes could explain it, so earlier closes are not adjusted.

    Both split types have a ``split_ratio``: 5 for a 5-for-1 split, 0.1 for a 1-for-10 reverse split.
    """
    day_no = F.col("day_no")
    ratio = F.col("implied_ratio")
    unknown_days = F.col("unknown_days")
    bars = filter_positive(prices).join(F.broadcast(build_date_index(prices)), "date")
    implied_close = lag("close") * (1 + F.zeroifnull(F.col("chg").cast("double")) / 100)
    known_days = F.col("chg").isNotNull().cast("int")
    abs_log_ratio = F.abs(F.log(ratio))
    max_log_move = unknown_days * F.when(
        ratio > 1, -log(1 - DAILY_PRICE_LIMIT)
    ).otherwise(log(1 + DAILY_PRICE_LIMIT))
    jump_type = (
        F.when(unknown_days == 0, "split")
        .when(abs_log_ratio - max_log_move >= log(min_ratio), "estimated_split")
        .otherwise("unjudged")
    )
    is_jump = (ratio >= min_ratio) | ((ratio > 0) & (ratio <= 1 / min_ratio))
    log_split_ratio = F.zeroifnull(F.log("split_ratio"))
    adjustment_factor = F.exp(
        F.sum(log_split_ratio).over(whole_series()) - running_sum(log_split_ratio)
    )
    return (
        bars.withColumn("implied_ratio", implied_close / F.col("close"))
        .withColumn("unknown_days", day_no - lag(day_no) - known_days)
        .withColumn("jump", F.when(is_jump, jump_type))
        .withColumn("split_ratio", F.when(F.col("jump") != "unjudged", ratio))
        .select(*BAR_KEY, "close", "jump", "split_ratio")
        .withColumn("adj_close", F.col("close") / adjustment_factor)
    )
