"""Column expressions for DataFrames with one net-buying column per investor class."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions.numeric import ColumnOrName, as_column, percent_of, sum_columns

# Tracked institutional investors: investment trusts, private funds and pension funds.
INSTITUTIONS = ("ts", "sm", "yk")
FOREIGN = "fr"
RETAIL = "pe"
MAJOR_INVESTORS = (*INSTITUTIONS, FOREIGN)


def net_buying_by_investor_group() -> dict[str, Column]:
    """Return ``inst_net`` and ``foreign_net``, each null if any of its investor classes is null."""
    return {"inst_net": sum_columns(*INSTITUTIONS), "foreign_net": F.col(FOREIGN)}


def leading_side(inst: ColumnOrName, foreign: ColumnOrName, threshold: float) -> Column:
    """Return ``inst`` or ``foreign``, whichever exceeds the other and the threshold; else empty."""
    inst = as_column(inst)
    foreign = as_column(foreign)
    return (
        F.when((inst > foreign) & (inst > threshold), "inst")
        .when((foreign > inst) & (foreign > threshold), "foreign")
        .otherwise("")
    )


def buy_power(net_buying: ColumnOrName, market_cap: ColumnOrName) -> Column:
    """Return net buying as a percentage of market cap, or null unless market cap is positive."""
    return F.when(as_column(market_cap) > 0, percent_of(net_buying, market_cap))
