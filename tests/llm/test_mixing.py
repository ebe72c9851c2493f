"""Test source mixing against hand-computed targets."""

from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from barloom.llm import mixing, queries
from tests.builders import make_df, collect_sorted
from tests.comparison import assert_same_table
from tests.llm.samples import DOCUMENT_SCHEMA, read_rows, run_sql

SOURCE_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, source string"


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # In code point order the sources are B, a, b, é and null, with 10, 100, 40, 0 and 50 words.
    # With a 300-word budget, B and é are capped first, then b. The remainder is split between
    # a and null, which puts null exactly at its cap.
    sizes = {"a": 100, None: 50, "B": 10, "b": 40, "é": 0}
    rows = [
        (n, "w\t" * size or None, name, -1)
        for n, (name, size) in enumerate(sizes.items())
    ]
    documents = make_df(spark, rows, f"{SOURCE_DOCUMENT_SCHEMA}, copies int")
    mix = queries.training_mix(mixing.measure_documents(documents))
    assert collect_sorted(mix.with_copies(documents), "source", "target", "copies") == [
        (None, 100, 2),
        ("B", 20, 2),
        ("a", 100, 1),
        ("b", 80, 2),
        ("é", 0, 0),
    ]
    emitted = mix.emit(
        documents.union(make_df(spark, [(9, "w", "new", 0)], documents.schema))
    )
    assert Counter(collect_sorted(emitted)) == {
        rows[0]: 1,
        rows[1]: 2,
        rows[2]: 2,
        rows[3]: 2,
    }
    assert "Python" not in emitted._jdf.queryExecution().executedPlan().toString()


def test_fractional_rate_is_probability_of_extra_copy(spark):
    source = F.expr(
        "case id % 6 when 0 then 'rare' when 1 then 'unwanted' else 'hot' end"
    )
    documents = spark.range(60_000).select(
        F.col("id").alias("doc_id"), source.alias("source")
    )
    weight_rows = [("hot", 1), ("rare", 2), ("unwanted", None)]
    weights = make_df(spark, weight_rows, "source string, weight int")
    sizes = mixing.measure_documents(documents, F.lit(1))
    mix = mixing.plan_mix(sizes, weights, total_ratio=0.6, max_rate=5, seed=1)
    counts = mix.with_copies(sizes).groupBy("source", "copies").count().collect()
    assert {
        (source, copies): count for source, copies, count in counts
    } == pytest.approx(
        {
            ("hot", 0): 28_000,
            ("hot", 1): 12_000,
            ("rare", 2): 6_000,
            ("rare", 3): 4_000,
            ("unwanted", 0): 10_000,
        },
        abs=300,
    )


@pytest.mark.parametrize("sizes", [[7], [1_000, 10], [90, 60, 30, 20, 10, 5]])
def test_sampling_is_unbiased_per_document_in_small_sources(spark, sizes):
    size_idx = (F.col("id") % len(sizes)).cast("int")
    source = F.expr(f"string(id div {len(sizes)})")
    documents = spark.range(6_000 * len(sizes)).select(
        "id", F.col("id").alias("doc_id"), source.alias("source")
    )
    sizes_df = mixing.measure_documents(documents, F.lit(sizes)[size_idx])
    mix = mixing.plan_mix(
        sizes_df, mixing.cyclic_weights(sizes_df, [1]), total_ratio=1.3
    )
    mean_copies = dict(
        mix.with_copies(sizes_df).groupBy("size").avg("copies").collect()
    )
    assert mean_copies == pytest.approx(dict.fromkeys(sizes, 1.3), abs=0.02)


def reference_copy_counts(
    documents: list[tuple[int, int]], rate: float
) -> dict[int, int]:
    """Return the copy count per document, given one source's (size, doc_id) pairs."""
    total = remaining = sum(size for size, _ in documents)
    prob, copies = rate % 1, {}
    for size, doc_id in sorted(documents, reverse=True):
        doc_hash = xxhash.xxh64_intdigest(
            doc_id.to_bytes(8, "little"), xxhash.xxh64_intdigest(bytes(8), 42)
        )
        has_extra_copy = (doc_hash >> 11) / 2**53 < prob
        remaining = remaining - size
        copies[doc_id] = int(rate) + has_extra_copy
        if size > total / 1_000 and remaining and 0 < prob < 1:
            prob -= (has_extra_copy - prob) * min(
                size / remaining, prob / (1 - prob), (1 - prob) / prob
            )
    return copies


def test_query_matches_reference_for_every_row(spark, corpus):
    result = {row.doc_id: row for row in queries.source_mix(spark, corpus).collect()}
    docs_by_source = defaultdict(list)
    for row in read_rows(corpus, "documents"):
        docs_by_source[row["source"]].append(
            (len(row["text"].encode().split()), row["doc_id"])
        )
    sizes = {
        name: sum(size for size, _ in docs)
        for name, docs in sorted(docs_by_source.items())
    }
    weights, targets = dict(zip(sizes, [3, 1, 2] * len(sizes))), {}
    while weights:
        unit_quota = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        quotas = {name: weight * unit_quota for name, weight in weights.items()}
        targets |= {
            name: 2 * sizes[name] for name in quotas if quotas[name] > 2 * sizes[name]
        } or quotas
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    for name, docs in docs_by_source.items():
        copies = reference_copy_counts(docs, targets[name] / sizes[name])
        for size, doc_id in docs:
            source_stats = sizes[name], pytest.approx(targets[name])
            assert tuple(result.pop(doc_id)) == (
                doc_id,
                size,
                *source_stats,
                size * copies[doc_id],
                copies[doc_id],
            )
    assert not result


def test_weights_cycle_across_partitions(spark):
    sources = spark.range(200_000).select(
        F.sha1(F.col("id").cast("string")).alias("source")
    )
    weights = (
        mixing.cyclic_weights(sources, (3, 1, 2)).toArrow().sort_by("source")["weight"]
    )
    assert weights.to_pylist() == ([3, 1, 2] * 70_000)[:200_000]


def test_handles_empty_input_duplicate_rows_and_long_texts(spark):
    empty_df = make_df(spark, [], SOURCE_DOCUMENT_SCHEMA)
    assert (
        queries.training_mix(mixing.measure_documents(empty_df))
        .emit(empty_df)
        .isEmpty()
    )
    rows = [(None, "w " * 500_000, "a"), (None, "w " * 500_000, "a"), (1, "", "a")]
    sizes = mixing.measure_documents(make_df(spark, rows, SOURCE_DOCUMENT_SCHEMA))
    actual = collect_sorted(
        queries.training_mix(sizes).with_copies(sizes), "size", "target", "copies"
    )
    assert [row[:2] for row in actual] == [
        (0, 1.5e6),
        (500_000, 1.5e6),
        (500_000, 1.5e6),
    ]
    assert actual[1] == actual[2]


def test_query_is_deterministic_and_meets_targets_within_tolerance(spark, corpus):
    result = queries.source_mix(spark, corpus).toArrow()
    sizes = run_sql(queries.SOURCE_SIZES_SQL, corpus)
    assert_same_table(result.select(sizes.column_names), sizes)
    assert_same_table(result, queries.source_mix(spark, corpus).toArrow())
    sampled_words = defaultdict(int)
    for row in result.to_pylist():
        assert row["taken"] <= 2 * row["size"]
        sampled_words[row["source_size"], row["target"]] += row["taken"]
    assert sum(target - 1.5 * size for size, target in sampled_words) == pytest.approx(
        0, abs=1e-6
    )
    assert all(
        words == pytest.approx(target, rel=0.05)
        for (_, target), words in sampled_words.items()
    )
