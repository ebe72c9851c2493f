"""Test phrase counts and collocations against brute-force n-gram counts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barloom.llm import collocations as mining
from barloom.llm import queries
from barloom.llm.collocations import (
    PhraseCounts,
    collocations,
    count_phrases,
    rank_top_collocations,
)
from tests.builders import make_df, collect_sorted
from tests.comparison import assert_same_table
from tests.llm.samples import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, run_sql

LABELLED_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string"


def reference_ngram_counts(rows: list[tuple], max_length: int) -> Counter:
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for length in range(1, max_length + 1):
                ngrams = zip(*(words[start:] for start in range(length)))
                counts.update(
                    ("und" if lang is None else lang, ngram) for ngram in ngrams
                )
    return counts


def reference_ranking(counts: Counter, min_count: int, top_k: int) -> list[tuple]:
    ranked = []
    for lang in sorted({lang for lang, _ in counts}):
        freqs = {
            words: count
            for (ngram_lang, words), count in counts.items()
            if ngram_lang == lang
        }
        total_words = sum(count for words, count in freqs.items() if len(words) == 1)
        candidates = {
            " ".join(words): freq
            for words, freq in freqs.items()
            if len(words) > 1 and freq >= min_count
        }
        rows = []
        for phrase, freq in candidates.items():
            enclosing_counts = (
                c for other, c in candidates.items() if f" {phrase} " in f" {other} "
            )
            if sum(100 * count >= 80 * freq for count in enclosing_counts) == 1:
                words = tuple(phrase.split(" "))
                split_counts = [
                    (freqs[words[:k]], freqs[words[k:]]) for k in range(1, len(words))
                ]
                weakest_split = min(
                    split_counts, key=lambda pair: 2_000_000 * freq // sum(pair)
                )
                rows.append(
                    (
                        phrase,
                        freq,
                        *weakest_split,
                        total_words,
                        2_000_000 * freq // sum(weakest_split),
                    )
                )
        rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [(lang, rank, *row) for rank, row in enumerate(rows[:top_k], 1)]
    return ranked


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    words = ["the"] * 8 + [
        "The",
        "of",
        "É",
        "é",
        "Ａ",
        "𝐀",
        "new york",
        "a b",
        "x\ty",
        "\x00",
    ]
    separators = [" "] * 12 + ["  ", ". ", ",", "\n", "\x0b", "?!"]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(60))
        for _ in range(90)
    ]
    texts += [
        *EDGE_CASE_TEXTS * 4,
        "ha " * 40_000,
        *["w" * 3_000 + " long"] * 9,
        "...",
        "to be or not to be",
    ]
    rows = [
        (n, text, rng.choice(["en", "en", None, "und", ""]))
        for n, text in enumerate(texts)
    ]
    return rows + [(None, *rows[-1][1:])] * 5


@pytest.mark.parametrize(
    "memory_budget, longest", [(256 << 20, 4), (30_000, 4), (200, 4), (30_000, 6)]
)
def test_counts_and_ranks_match_reference_for_any_memory_budget(
    spark, rows, memory_budget, longest
):
    conflicting_columns = "prefix int, total int, phrase int"
    documents = make_df(
        spark,
        [(*row, 0, 0, 0) for row in rows],
        f"{LABELLED_SCHEMA}, {conflicting_columns}",
    )
    counts = count_phrases(documents, longest, 3, memory_budget)
    expected = reference_ngram_counts(rows, longest)
    frequent = [
        (lang, " ".join(words), n) for (lang, words), n in expected.items() if n >= 3
    ]
    assert collect_sorted(counts.phrases) == sorted(frequent)
    for top_k in (5, 10_000):
        assert collect_sorted(
            rank_top_collocations(collocations(counts), top_k)
        ) == reference_ranking(expected, 3, top_k)


def test_groups_stay_within_memory_budget_on_skewed_corpus(spark, rows, monkeypatch):
    budget = 60_000
    grouped_dfs = []
    with_groups = mining._with_groups
    monkeypatch.setattr(
        mining,
        "_with_groups",
        lambda *args: grouped_dfs.append(with_groups(*args)) or grouped_dfs[-1],
    )
    count_phrases(make_df(spark, rows, LABELLED_SCHEMA), 4, 3, budget)
    size = F.length("prefix") + F.length("tails")
    memory_estimate = F.sum(size * mining._MEMORY_PER_BYTE + mining._MEMORY_PER_BRANCH)
    group_bytes = [
        row[1]
        for df in grouped_dfs
        for row in df.groupBy("group").agg(memory_estimate).collect()
    ]
    assert (
        len(grouped_dfs) == 4 and len(group_bytes) > 20 and max(group_bytes) <= budget
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    large = 2**62
    counts = {
        "a": large + 3,
        "b": large + 2,
        "c": large + 4,
        "a b": large,
        "b c": large,
        "a b c": large - 1,
    }
    counts |= {"x": 50, "y": 50, "z": 50, "x y": 50, "y z": 51, "x y z": 40}
    phrases = make_df(
        spark,
        [("en", *row) for row in counts.items()],
        "lang string, phrase string, count long",
    )
    scored = collocations(
        PhraseCounts(phrases, make_df(spark, [("en", 7)], "lang string, n long"))
    )
    assert collect_sorted(scored.drop("lang", "n")) == [
        ("a b c", large - 1, large + 3, large, 999_999),
        ("x y z", 40, 50, 51, 792_079),
        ("y z", 51, 50, 50, 1_020_000),
    ]


@pytest.mark.parametrize("texts", [[], [None, "", " . "]])
def test_corpus_without_words_returns_no_phrases(spark, texts):
    counts = count_phrases(
        make_df(spark, [(1, text, None) for text in texts], LABELLED_SCHEMA)
    )
    assert (
        counts.phrases.isEmpty()
        and rank_top_collocations(collocations(counts), 10).isEmpty()
    )


def test_query_matches_reference_sql(spark, corpus):
    expected = run_sql(queries.TOP_COLLOCATIONS_SQL, corpus)
    assert expected.num_rows > 100
    assert_same_table(queries.top_collocations(spark, corpus).toArrow(), expected)
