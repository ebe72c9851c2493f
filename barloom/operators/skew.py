"""Salted and broadcast joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.session import materialize

# Row limit for broadcasting a narrow table, equivalent to a few tens of megabytes.
BROADCAST_ROWS = 500_000

# Salt at most this many hot keys to bound the size of the broadcast key list. Any other key holds
# less than 1/10,000 of the rows and is joined without salting.
_MAX_SALTED_KEYS = 10_000


def fits_broadcast(row_count: int) -> bool:
    """Return whether a narrow table with ``row_count`` rows is small enough to broadcast."""
    return row_count <= BROADCAST_ROWS


def salted_join(
    facts: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    rows_per_slice: int = 100_000,
) -> DataFrame:
    """Perform an inner or left join, splitting each hot key of ``facts`` into salt buckets.

    The salt is a hash of ``salt_by``, so it is deterministic across task retries. Only the rows of
    ``other`` that have a hot key are replicated, once per bucket.
    """
    keys = list(keys)
    key_counts = facts.groupBy(*keys).count().filter(F.col("count") > rows_per_slice)
    hot_keys = F.broadcast(
        key_counts.orderBy(F.desc("count"), *keys)
        .limit(_MAX_SALTED_KEYS)
        .select(*keys, F.ceil(F.col("count") / rows_per_slice).alias("_slices"))
    )
    num_buckets = F.coalesce("_slices", F.lit(1))
    salted = facts.join(hot_keys, keys, "left").withColumn(
        "_slice", F.pmod(F.xxhash64(salt_by), num_buckets)
    )
    replicated = other.join(hot_keys, keys, "left").withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    joined = salted.drop("_slices").join(
        replicated.drop("_slices"), [*keys, "_slice"], how
    )
    return joined.drop("_slice")


def join_lookup_table(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join a narrow ``lookup`` table, broadcasting if its row count allows, else salting."""
    lookup = materialize(lookup)
    if fits_broadcast(lookup.count()):
        return facts.join(F.broadcast(lookup), list(keys), "left")
    return salted_join(facts, lookup, keys, salt_by, "left")
