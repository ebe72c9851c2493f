"""Test NN-descent against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barloom.llm import neighbour_descent, queries
from barloom.llm.neighbour_descent import DescentConfig, embedding_duplicates
from barloom.llm.neighbour_lists import NeighbourListBuilder
from barloom.llm.neighbour_meetings import (
    CELL,
    NEIGHBOURHOODS,
    SLICE_ROWS,
    build_comparison_groups,
)
from tests.builders import make_df, collect_sorted
from tests.llm.samples import read_rows, find_connected_components

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_edges(
    vectors: np.ndarray, labels: np.ndarray, threshold: float
) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    return adjacency


@pytest.mark.parametrize(
    "links, length", [(0, 4), (3, 4), (4, 8), (7, 8), (8, 16), (33, 50)]
)
def test_neighbour_list_capacity_doubles_when_filled_by_links(links, length):
    cosines = [0.99] * links + [0.5 - i / 1000 for i in range(50 - links)]
    candidate_row = {
        "id": 99,
        "neighbours": list(range(50)),
        "cosines": cosines,
        "n_links": 0,
    }
    (updated,) = NeighbourListBuilder(0.93, 4, seed=1).update(
        pa.RecordBatch.from_pylist([candidate_row, candidate_row])
    )
    (row,) = updated.to_pylist()
    assert (row["n_links"], row["neighbours"]) == (links, list(range(length)))
    assert (row["hub"] is not None) == (links >= 4)


def make_vector_batch(
    kind: int, rows: list[tuple], vectors: np.ndarray
) -> pa.RecordBatch:
    common_fields = {"kind": kind, "side": 0, "floor": -2.0}
    records = (dict(zip(("hall", "id", "hosts", "sample"), row)) for row in rows)
    return pa.RecordBatch.from_pylist(
        [
            row | common_fields | {"vector": vector}
            for row, vector in zip(records, vectors.tolist())
        ]
    )


def get_candidate_groups(rows: list[tuple]) -> list[list[int]]:
    vectors = np.ones((len(rows), 2))
    batch = make_vector_batch(NEIGHBOURHOODS, rows, vectors)
    return [
        sorted(batch["id"].take(members).to_pylist())
        for row_indices, sizes in build_comparison_groups(
            batch, vectors, tables=3, seed=1
        )
        for members in np.split(row_indices, np.cumsum(sizes))[:-1]
    ]


def test_pivot_is_grouped_with_forward_and_reverse_neighbours_in_its_partition():
    partition_a = [
        (7, -5, True, [2, 99]),
        (7, 2, False, [3]),
        (7, 3, False, [-5]),
        (7, 4, True, []),
    ]
    partition_b = [
        (8, -5, False, [2, 99]),
        (8, 2, True, [3]),
        (8, 3, False, [-5]),
        (8, 4, False, []),
    ]
    assert get_candidate_groups(partition_a + partition_b) == [
        [-5, 2, 3],
        [4],
        [-5, 2, 3],
    ]


def test_oversized_neighbourhood_is_split_without_dropping_nodes():
    groups = get_candidate_groups(
        [(1, vec_id, vec_id == 0, [0]) for vec_id in range(1_000)]
    )
    assert sorted(sum(groups, [])) == list(range(1_000))
    assert max(map(len, groups)) <= SLICE_ROWS


def test_candidates_merge_within_partition_and_converged_lists_are_not_sampled():
    vectors = np.random.default_rng(0).normal(size=(30, 16))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest = np.argsort(-unit_vectors @ unit_vectors.T)[:, 1:5].tolist()
    builder = NeighbourListBuilder(0.99, 4, seed=1, tables=5)
    (candidates,) = builder.join(
        make_vector_batch(
            CELL, [(1, vec_id, False, [0]) for vec_id in range(30)], vectors
        )
    )
    assert candidates["neighbours"].to_pylist() == nearest

    (first,) = builder.update(candidates)
    combined = pa.concat_batches(
        [first.select(candidates.column_names), candidates]
    ).sort_by("id")
    (second,) = builder.update(combined)
    assert first["sample"].to_pylist() == second["neighbours"].to_pylist() == nearest
    assert second["sample"].to_pylist() == [[]] * 30


def test_skewed_partition_of_hub_node_is_split(spark):
    nodes = spark.range(6_000).selectExpr(
        "id", "1L AS space", "50L AS room", "7L AS bits"
    )
    samples = spark.range(6_000).selectExpr(
        "id", "array(0L, (id + 1) % 6000) AS sample"
    )
    assignments = neighbour_descent._assign_partitions(
        neighbour_descent._neighbourhood_assignments(nodes, samples, 1), 2
    )
    assert assignments.groupBy("hall").count().agg(F.max("count")).first()[0] < 400
    assert assignments.count() == assignments.select("hall", "id").distinct().count()
    assert collect_sorted(assignments.filter("hosts"), "id") == [
        (vec_id,) for vec_id in range(6_000)
    ]


@pytest.mark.parametrize("hall_components", [DescentConfig.hall_components, 32 * 100])
def test_finds_pairs_chains_exact_duplicates_and_dense_clusters(spark, hall_components):
    rng = np.random.default_rng(0)

    def sample_near(centres: np.ndarray, noise_std: float, count: int) -> np.ndarray:
        return centres + rng.normal(0, noise_std, (count, 32))

    background = rng.normal(size=(1_200, 32))
    angles = np.arange(12)[:, None] * 0.3
    groups = [
        background,
        sample_near(background[:150], 0.36, 150),
        np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1],
        sample_near(background[200], 0.1, 700),
        sample_near(background[201], 0.27, 150),
        sample_near(background[200], 0, 40),
        sample_near(background[202], 0, 5),
    ]
    vectors = rng.permutation(np.vstack(groups))
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    adjacency = reference_edges(vectors, labels, 0.93)
    components = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in components.items()
    ]

    centre = background[200].tolist()
    edge_cases = [
        (None, 0),
        ([], 0),
        ([0.0] * 32, 0),
        ([0.0] * 32, 0),
        (centre, None),
        (centre, None),
    ]
    edge_cases += [([*centre[:31], last], 0) for last in (None, np.nan, np.inf)] + [
        ([*centre, 0.0], 0)
    ]
    rows = [*zip(range(len(vectors)), vectors.tolist(), labels.tolist())]
    rows += [
        rows[0],
        (None, centre, 0),
        *((vec_id, *row) for vec_id, row in enumerate(edge_cases, 10**12)),
    ]
    expected += [
        (vec_id, 0, vec_id, True) for vec_id in range(10**12, 10**12 + len(edge_cases))
    ]
    embeddings = make_df(
        spark, [(*row, "own") for row in rows], f"{EMBEDDING_SCHEMA}, id string"
    )
    config = DescentConfig(tile_rows=200, tolerance=0, hall_components=hall_components)
    result = embedding_duplicates(embeddings, descent=config)
    assert collect_sorted(result.drop("recall")) == expected
    assert result.first().recall == pytest.approx(1)


def test_raises_when_audited_recall_is_too_low(spark):
    vectors = np.random.default_rng(0).normal(size=(3_000, 200)).tolist()
    embeddings = make_df(
        spark, [(*row, 0) for row in enumerate(vectors)], EMBEDDING_SCHEMA
    )
    with pytest.raises(RuntimeError, match="audited recall"):
        embedding_duplicates(
            embeddings, 0.25, descent=DescentConfig(list_size=2, max_passes=2)
        )


def test_probes_detect_low_recall_when_sample_has_no_links(spark):
    vectors = np.random.default_rng(0).normal(size=(3_000, 200))
    assert 0 < reference_edges(vectors, np.zeros(3_000), 0.31).any(axis=1).mean() < 0.02
    embeddings = make_df(
        spark, [(*row, 0) for row in enumerate(vectors.tolist())], EMBEDDING_SCHEMA
    )
    low_recall_config = DescentConfig(list_size=2, audit_rows=10, max_passes=2)
    with pytest.raises(RuntimeError, match="audited recall"):
        embedding_duplicates(embeddings, 0.31, descent=low_recall_config)


def test_audit_bounds_collected_rows_and_reports_recall_without_links(
    spark, monkeypatch
):
    vector = F.array(*(F.randn(seed).cast("float") for seed in range(0, 64_000, 1_000)))
    embeddings = spark.range(20_000).select(
        F.col("id").alias("vec_id"), vector.alias("embedding")
    )
    collected = []
    for method_name in ("collect", "toArrow"):

        def record_action(df, action=getattr(type(embeddings), method_name)):
            collected.append(action(df))
            return collected[-1]

        monkeypatch.setattr(type(embeddings), method_name, record_action)
    result = embedding_duplicates(
        embeddings, within=None, descent=DescentConfig(audit_rows=200)
    )
    assert sum(map(len, collected)) < 3_000
    ((n_links, kept, recall, row_count),) = (
        result.groupBy("n_links", "kept", "recall").count().collect()
    )
    assert (n_links, kept, row_count) == (0, True, 20_000) and recall >= 0.99


def test_recall_is_null_when_no_vectors_are_eligible(spark):
    result = embedding_duplicates(
        make_df(spark, [(1, [0.0], 0), (2, [1.0], None)], EMBEDDING_SCHEMA)
    )
    assert collect_sorted(result, "n_links", "recall") == [(0, None)] * 2
    assert dict(result.dtypes)["recall"] == "double"


def test_query_finds_injected_near_duplicates(spark, corpus, tmp_path):
    rows = read_rows(corpus, "embeddings")
    rng = np.random.default_rng(0)
    vectors, labels = (
        np.array([row[name] for row in rows]) for name in ("embedding", "label")
    )
    source_indices = rng.integers(60, size=200)
    near_duplicates = vectors[source_indices] + rng.normal(
        0, 0.36 * vectors.std(), (200, vectors.shape[1])
    )
    vectors = np.vstack([vectors, near_duplicates]).astype(np.float32)
    labels = np.append(labels, labels[source_indices] + (source_indices < 5))
    embeddings = make_df(
        spark,
        zip(range(len(labels)), vectors.tolist(), labels.tolist()),
        EMBEDDING_SCHEMA,
    )
    embeddings.withColumn(
        "embedding", F.col("embedding").cast("array<float>")
    ).write.parquet(f"{tmp_path}/embeddings.parquet")

    adjacency = reference_edges(vectors.astype(float), labels, 0.93)
    components = find_connected_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in components.items()
    ]
    assert adjacency.sum() > 200
    assert (
        collect_sorted(
            queries.embedding_near_duplicates(spark, str(tmp_path)).drop("recall")
        )
        == expected
    )


def test_empty_input_returns_empty_result(spark):
    assert embedding_duplicates(make_df(spark, [], EMBEDDING_SCHEMA)).isEmpty()
