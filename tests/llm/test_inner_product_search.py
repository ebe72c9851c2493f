"""Test exact top-k inner product search against a brute-force reference."""

import numpy as np
import pytest

from barloom.llm import queries
from barloom.llm.inner_product_search import quantize, top_k_products
from barloom.llm.length_buckets import (
    HIGHEST_SCORE,
    LOWEST_SCORE,
    TopKSearch,
    search_top_k,
    make_buckets,
)
from tests.builders import make_df, collect_sorted
from tests.comparison import assert_same_table
from tests.llm.samples import run_sql

VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def reference_top_k(
    query_vectors: dict[int, list], candidates: dict[int, list], k: int
) -> list[tuple]:
    def score(left: list, right: list) -> int:
        return min(
            max(sum(a * b for a, b in zip(left, right)), LOWEST_SCORE), HIGHEST_SCORE
        )

    results = []
    for query_id, query in sorted(query_vectors.items()):
        scores = sorted(
            (-score(query, vector), vec_id) for vec_id, vector in candidates.items()
        )
        top_hits = [
            (vec_id, -neg_score) for neg_score, vec_id in scores if vec_id != query_id
        ][:k]
        results += [(query_id, rank, *hit) for rank, hit in enumerate(top_hits, 1)]
    return results


@pytest.mark.parametrize("width, top", [(2, 3), (3, 1_000), (16, 50), (3, 2**40)])
def test_bucketed_search_returns_exact_top_k(width, top):
    rng = np.random.default_rng(width)
    vectors = rng.integers(-top, top, (3_000, width))
    ids = rng.permutation(3_000)
    query_indices = np.argsort(ids)[:25]
    min_scores = np.full(25, LOWEST_SCORE)
    actual = search_top_k(
        ids[query_indices],
        vectors[query_indices],
        min_scores,
        make_buckets(ids, vectors),
        5,
    )
    candidates = dict(zip(ids.tolist(), vectors.tolist()))
    expected = reference_top_k(
        {vec_id: candidates[vec_id] for vec_id in range(25)}, candidates, 5
    )
    assert list(zip(*actual)) == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]


def test_search_uses_all_three_pruning_strategies_and_stays_exact():
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(20_000, 3))
    norms = rng.choice([1_000, 50], (20_000, 1))
    vectors = (norms * directions / np.linalg.norm(directions, axis=1)[:, None]).astype(
        np.int64
    )
    search = TopKSearch(np.full(40, -1), vectors[:40], np.full(40, LOWEST_SCORE), 3)
    for bucket in make_buckets(np.arange(20_000), vectors):
        search.visit(bucket)
    assert (
        min(
            search.choices[strategy]
            for strategy in ("skipped", "length", "coordinates")
        )
        >= 40
    )
    expected = np.argsort(-vectors[:40] @ vectors.T, axis=1, kind="stable")[:, :3]
    assert search.candidate.tolist() == expected.ravel().tolist()


def test_matches_reference_across_bands_shards_and_blocks_with_edge_cases(spark):
    rng = np.random.default_rng(1)
    random_vectors = (
        (rng.normal(size=(300, 4)) * rng.lognormal(3, 1, (300, 1))).astype(int).tolist()
    )
    edge_cases = [[0, 0, 0, 0], [], [900], [1, 2, 3, 4, 5]]
    candidates = dict(
        enumerate([*edge_cases, *random_vectors, *[[300, -200, 5, 0]] * 150], -2)
    )
    query_vectors = {
        vec_id: vector
        for vec_id, vector in candidates.items()
        if vec_id % 5 == 0 or vec_id < 2
    }
    invalid_rows = [(None, [9, 9]), (900, None), (901, [1, None])]

    def make_vector_df(vectors: dict):
        rows = [
            (*row, "own")
            for row in [*vectors.items(), *invalid_rows, (0, candidates[0])]
        ]
        return make_df(spark, rows, f"{VECTOR_SCHEMA}, length string")

    result = top_k_products(
        make_vector_df(query_vectors), make_vector_df(candidates), k=4, task_values=200
    )
    assert collect_sorted(result) == reference_top_k(query_vectors, candidates, 4)


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    pair_df = make_df(spark, [(1, [2]), (2, [-3])], VECTOR_SCHEMA)
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    assert collect_sorted(top_k_products(pair_df, pair_df)) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert top_k_products(pair_df, empty_df).isEmpty()
    assert top_k_products(empty_df, pair_df).isEmpty()


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = enumerate(
        [[0.5, -0.001, 1e38], None, [1, None], [float("nan")], [float("-inf")]]
    )
    vectors = make_df(spark, rows, "vec_id long, embedding array<float>")
    actual = collect_sorted(vectors.select("vec_id", quantize("embedding", 64)))
    assert [vector for _, vector in actual] == [
        [32, -1, HIGHEST_SCORE],
        None,
        None,
        None,
        None,
    ]


def test_query_matches_reference_sql(spark, corpus):
    expected = run_sql(queries.TOP_PRODUCTS_SQL, corpus)
    assert_same_table(queries.top_products(spark, corpus).toArrow(), expected)


@pytest.mark.parametrize("largest", [127, 128, 2**15 - 1, 2**15, 2**31 - 1])
def test_scores_do_not_overflow_with_narrow_integer_types(spark, largest):
    rows = [(1, [largest, -largest]), (2, [largest, 1 - largest])]
    pair_df = make_df(spark, rows, "vec_id long, embedding array<long>")
    score = 2 * largest**2 - largest
    assert collect_sorted(top_k_products(pair_df, pair_df), "score") == [(score,)] * 2
