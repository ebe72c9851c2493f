"""Test approximate results against their error bounds, and co-movement against brute force."""

import numpy as np
import pytest

from barloom.operators import comovement
from barloom.operators.quality import sketch_feed
from barloom.plans.definitions import render_sql
from barloom.plans.markets import approx_correlated_pairs
from barloom.plans.quality import approx_feed_summary
from tests.builders import make_df, collect_sorted
from tests.comparison import run_sql

DAYS = 85


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_correlated_vectors(
    rng: np.random.Generator, vectors: np.ndarray, r: float
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return r * vectors + np.sqrt(1 - r * r) * orthogonal


def make_vectors_df(spark, vectors: np.ndarray):
    rows = [(f"{i:05}", vector) for i, vector in enumerate(vectors.tolist())]
    return make_df(spark, rows, "code string, vector array<double>")


def test_approx_correlated_pairs_meets_recall_on_market_data(spark, data_root):
    folder = str(data_root / "sf0.1")
    exact_pairs = run_sql(render_sql("all_correlated_pairs"), folder).to_pylist()
    expected = {(pair["code_a"], pair["code_b"]): pair["r"] for pair in exact_pairs}
    actual = collect_sorted(approx_correlated_pairs(spark, folder))
    assert len(actual) >= 0.9 * len(expected) > 0
    assert [r for *_, r in actual] == pytest.approx(
        [expected[a, b] for a, b, _ in actual]
    )


def test_finds_pairs_just_above_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.standard_normal((1_000, DAYS)))
    above_threshold, below_threshold = (
        generate_correlated_vectors(rng, base_vectors, r) for r in (0.801, 0.799)
    )
    duplicates = np.tile(normalize_vectors(rng.standard_normal(DAYS)), (300, 1))
    vectors = np.vstack([base_vectors, above_threshold, below_threshold, duplicates])
    expected = set(zip(*np.nonzero(np.triu(vectors @ vectors.T > 0.8, 1))))
    pairs = collect_sorted(
        comovement.find_correlated_pairs(make_vectors_df(spark, vectors), tile_size=128)
    )
    actual = {(int(a), int(b)) for a, b, _ in pairs}
    assert len(actual) == len(pairs)
    assert actual <= expected
    assert len(expected - actual) <= 20


def test_lsh_bucket_size_stays_bounded_as_ticker_count_grows():
    make_lsh = comovement.LshBands.sized_for
    for num_tickers in (10**4, 10**6, 10**8):
        assert (
            num_tickers / 2 ** make_lsh(num_tickers, 0.8, 0.99, bucket_size=1_000).bits
            <= 1_000
        )


@pytest.mark.parametrize("bits", [9, 14])
def test_lsh_recall_holds_at_large_hash_sizes(bits):
    lsh = comovement.LshBands.sized_for(1_024 << bits, 0.8, 0.995, bucket_size=1_024)
    rng = np.random.default_rng(bits)
    base_vectors = normalize_vectors(rng.standard_normal((5_000, DAYS)))
    correlated_vectors = generate_correlated_vectors(rng, base_vectors, 0.8)
    has_collision = (
        lsh.buckets(base_vectors, seed=0) == lsh.buckets(correlated_vectors, seed=0)
    ).any(axis=1)
    assert lsh.bits == bits and has_collision.mean() >= 0.992


@pytest.mark.parametrize("tile_size", [16, 2_048])
def test_correlated_groups_are_transitive_across_tiles_but_not_sectors(
    spark, tile_size
):
    rng = np.random.default_rng(2)
    chain = [normalize_vectors(rng.standard_normal(DAYS))]
    while len(chain) < 30:
        chain.append(generate_correlated_vectors(rng, chain[-1], 0.81))
    clique = np.tile(normalize_vectors(rng.standard_normal(DAYS)), (40, 1))
    singletons = normalize_vectors(rng.standard_normal((10, DAYS)))
    vectors_df = make_vectors_df(
        spark, np.vstack([chain, clique, singletons, clique[:2]])
    )
    sector_names = ["big"] * 80 + ["other", None]
    sector_rows = [(f"{i:05}", name) for i, name in enumerate(sector_names)]
    sectors_df = make_df(spark, sector_rows, "code string, sector string")
    groups_df = comovement.find_correlated_groups(
        vectors_df, sectors_df, tile_size=tile_size
    )
    assert [row[2:] for row in collect_sorted(groups_df)] == [
        *(("00000", 30, 1 if i in (0, 29) else 2) for i in range(30)),
        *[("00030", 40, 39)] * 40,
        *((f"{i:05}", 1, 0) for i in range(70, 81)),
    ]


def test_feed_summary_is_within_error_bounds(spark, data_root):
    folder = str(data_root / "sf0.1")
    exact = run_sql(
        "SELECT provider, date, count(DISTINCT code) AS codes, list(volume) AS volumes "
        "FROM price_feed WHERE date IS NOT NULL GROUP BY provider, date ORDER BY provider, date",
        folder,
    )
    estimates = collect_sorted(approx_feed_summary(spark, folder))
    for group, (*key, row_count, code_count, q1, q2, q3) in zip(
        exact.to_pylist(), estimates, strict=True
    ):
        assert (*key, row_count) == (
            group["provider"],
            group["date"],
            len(group["volumes"]),
        )
        assert code_count == pytest.approx(group["codes"], rel=0.05, abs=1)
        volumes = np.array(
            [volume for volume in group["volumes"] if volume is not None]
        )
        for quantile, estimate in ((0.25, q1), (0.5, q2), (0.75, q3)):
            assert estimate in volumes
            assert (volumes < estimate).mean() <= quantile + 0.01
            assert (volumes <= estimate).mean() >= quantile - 0.01


def test_feed_summary_handles_large_and_all_null_groups(spark):
    columns = "'exchange' AS provider", "DATE '2023-01-02' AS date"
    large_df = spark.range(600_000).selectExpr(
        *columns, "string(id % 200000) AS code", "id AS volume"
    )
    summary = sketch_feed(large_df).first()
    assert summary.codes == pytest.approx(200_000, rel=0.05)
    assert summary[-3:] == pytest.approx((150_000, 300_000, 450_000), abs=1_200)
    nulls_df = spark.range(2).selectExpr(
        *columns, "string(NULL) AS code", "bigint(NULL) AS volume"
    )
    assert sketch_feed(nulls_df).first()[2:] == (2, 0, None, None, None)
