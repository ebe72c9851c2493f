"""Tests for SimHash clustering against reference fingerprints and pairwise Hamming distances."""

import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from barloom.llm import queries
from barloom.llm.hamming_trie import link_classes
from barloom.llm.simhash import drop_near_duplicates, simhash_groups, top_masks
from barloom.operators import skew
from tests.builders import make_df, collect_sorted
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    read_rows,
    find_connected_components,
)


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[start : start + 4] for start in range(max(1, len(words) - 3)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64(" ".join(s).encode(), 42).intdigest() for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_clusters(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


@pytest.mark.parametrize("budget", [0, 1, 4, 7])
@pytest.mark.parametrize("flip_chance", [0.03, 0.07, 0.5])
def test_traversal_links_all_near_duplicates_within_but_not_across_tries(
    budget, flip_chance
):
    rng = np.random.default_rng(budget)
    noise = np.packbits(rng.random((500, 64)) < flip_chance).view(np.uint64)
    fingerprints = np.unique(
        noise ^ rng.choice(rng.integers(2**64, size=3, dtype="u8"), 500)
    )
    expected = list(
        reference_clusters(dict(enumerate(fingerprints.tolist())), budget).values()
    )
    actual = link_classes(
        np.tile(fingerprints, 2), np.repeat([5, 9], len(fingerprints)), budget
    )
    assert actual.tolist() == expected + [root + len(fingerprints) for root in expected]


@pytest.mark.parametrize("count", [0, 10**5, 10**8, 10**11])
def test_at_least_one_prefix_mask_avoids_flipped_bits_at_any_corpus_size(count):
    rng = np.random.default_rng(1)
    masks = top_masks(count, 4)
    for _ in range(500):
        flipped_bits = sum(1 << int(bit) for bit in rng.choice(64, 4, replace=False))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_groups_match_reference_for_edge_cases_and_tiled_cluster(spark):
    base_text = generate_text(1, 150)
    near_duplicates = [
        f"{base_text} {generate_text(seed, seed % 7)}" for seed in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "One Two",
        "one  two",
        generate_text(2, 90_000),
        *near_duplicates,
        *[generate_text(3, 30)] * 40,
    ]
    rows = [(5 - index, text, "x", "y") for index, text in enumerate(texts)]
    conflicting_schema = f"{DOCUMENT_SCHEMA}, fingerprint string, id string"
    documents_df = make_df(
        spark, [*rows, rows[20], (None, base_text, "", "")], conflicting_schema
    )
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text, *_ in rows}
    expected = [
        (doc_id, fingerprints[doc_id], group)
        for doc_id, group in reference_clusters(fingerprints).items()
    ]
    expected += [expected[20], (None, reference_fingerprint(base_text), None)]
    actual = [
        (doc_id, fingerprint % 2**64, group)
        for doc_id, fingerprint, group in simhash_groups(
            documents_df, tile_rows=10
        ).collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("broadcast_rows", [skew.BROADCAST_ROWS, 0])
def test_keeps_one_document_per_group(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    text = generate_text(1, 900)
    other_text = generate_text(2, 50)
    rows = [
        (3, text, 1),
        (1, text + " end", 2),
        (1, text + " end", 2),
        (2, other_text, 3),
    ]
    rows += [(None, text, 4), (7, None, 5), (8, "", 6)]
    documents_df = make_df(spark, rows, f"{DOCUMENT_SCHEMA}, kept int")
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "kept") == [
        (None, 4),
        (1, 2),
        (2, 3),
        (7, 5),
    ]
    assert drop_near_duplicates(make_df(spark, [], DOCUMENT_SCHEMA)).isEmpty()


def test_query_matches_reference(spark, corpus):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_rows(corpus, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in reference_clusters(fingerprints).items()
    ]
    assert collect_sorted(queries.simhash_near_duplicates(spark, corpus)) == sorted(
        expected
    )
