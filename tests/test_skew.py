"""Tests that force the code paths for large or skewed data to run on small inputs."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from barloom.operators import skew, watchlists
from barloom.operators.bars import closes
from barloom.operators.components import connected_components, local_components
from barloom.operators.medians import exact_medians
from barloom.operators.tiles import BLOCK_KEY, assign_blocks
from tests.builders import make_df, make_ticker_df, collect_sorted
from tests.comparison import assert_matches_definition


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session with auto-broadcast and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(shuffling, how):
    fact_rows = [
        (n, "hot" if n % 2 else None if n % 50 == 0 else str(n % 700))
        for n in range(8_000)
    ]
    fact_df = make_df(shuffling, fact_rows, "id long, key string")
    lookup_rows = [
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        *((str(n), n) for n in range(600)),
    ]
    lookup_df = make_df(shuffling, lookup_rows, "key string, value long")
    joined_df = skew.salted_join(
        fact_df, lookup_df, ["key"], "id", how, rows_per_slice=100
    )
    assert collect_sorted(joined_df) == collect_sorted(
        fact_df.join(lookup_df, "key", how)
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(4)
    groups = {
        "even": [rng.gauss(0, 1) for _ in range(20_000)],
        "odd": [rng.expovariate(1e-9) for _ in range(5_001)],
        "ties": [0.0] * 3_000 + [rng.gauss(0, 1) for _ in range(3_000)],
        "halves": [-1.0] * 4_000 + [3.0] * 4_000,
        **{
            f"small {size}": [rng.random() for _ in range(size)]
            for size in range(1, 40)
        },
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    df = make_df(spark, rows, "group string, value double").repartition(6)
    medians_df = exact_medians(df, ["group"], "value", accuracy)
    assert dict(collect_sorted(medians_df)) == {
        name: statistics.median(v) for name, v in groups.items()
    }


def test_assign_blocks_covers_each_pair_once_with_bounded_block_size(spark):
    rows = [("big", str(n)) for n in range(120)] + [("small", str(n)) for n in range(5)]
    assigned_df = assign_blocks(
        make_df(spark, rows, "group string, code string"), ["group"], tile_size=10
    )
    blocks = (
        assigned_df.groupBy("group", *BLOCK_KEY)
        .agg(F.collect_list(F.struct("code", "tile")))
        .collect()
    )
    pairs = [
        (group, *sorted((left.code, right.code)))
        for group, row_tile, column_tile, members in blocks
        for left in members
        for right in members
        if (left.tile, right.tile) == (row_tile, column_tile)
        and left[::-1] < right[::-1]
    ]
    assert len(pairs) == len(set(pairs)) == 120 * 119 // 2 + 10
    assert max(len(members) for *_, members in blocks) < 40


def test_watchlist_matrices_are_independent_of_tile_size(landed, awkward):
    bars_df = closes(landed["daily_price"])
    correlations_df = watchlists.correlation_matrices(
        landed["watchlists"], bars_df, tile_size=3
    )
    assert_matches_definition(correlations_df, "watchlist_corr_matrix", awkward)


def test_watchlist_correlations_are_numerically_stable_for_flat_segment_far_from_mean(
    spark,
):
    large_close = 10**11 + 7
    bars_df = make_ticker_df(spark, "flat", close=[large_close] * 3 + [1] * 9)
    bars_df = bars_df.union(
        make_ticker_df(
            spark,
            "near",
            close=[large_close, large_close + 1, large_close + 2] + [1] * 9,
        )
    )
    bars_df = bars_df.union(make_ticker_df(spark, "short", close=[3, 2, 1]))
    watchlists_df = make_df(
        spark, [(1, "flat"), (1, "near"), (1, "short")], "list_id long, code string"
    )
    correlations_df = watchlists.correlation_matrices(watchlists_df, bars_df).filter(
        "code_b = 'short'"
    )
    assert collect_sorted(correlations_df, "code_a", "r") == [
        ("flat", None),
        ("near", -1),
        ("short", 1),
    ]


def test_connected_components_handle_long_chain_and_star_graph(spark):
    chain = random.Random(6).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 900)),
        (300, 300),
    ]
    expected = dict.fromkeys(chain, 0) | dict.fromkeys([*range(500, 900), 999], 500)
    assert (
        dict(
            collect_sorted(
                connected_components(make_df(spark, edges, "a long, b long"))
            )
        )
        == expected
    )
    roots = local_components(1_000, *np.array(edges).T)
    assert list(roots) == [expected.get(node, node) for node in range(1_000)]
