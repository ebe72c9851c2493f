"""Test the byte-level language classifier's gradients, edge cases and held-out accuracy."""

import numpy as np
import pytest

from barloom.llm import queries
from barloom.llm.language_id import (
    WINDOW_BYTES,
    LanguageNetwork,
    identify_language,
    train_language_network,
)
from tests.builders import make_df, collect_sorted
from tests.llm.samples import DOCUMENT_SCHEMA, generate_text, read_rows

LABELLED_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string"
# Alphabets for two synthetic languages.
ALPHABETS = {"high": "aeioulmn", "low": "αβγδkrstz"}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = (2, 256, 3), (3, 256, 3), (6, 2), (2,)
    *filter_banks, dense, bias = weights = [
        rng.normal(0, 0.3, shape) for shape in shapes
    ]
    network = LanguageNetwork(["a", "b"], filter_banks, dense, bias)
    windows = rng.integers(256, size=(4, WINDOW_BYTES))
    labels = np.array([0, 1, 1, 0])

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(4), labels]).mean()

    for weight, gradient in zip(weights, network.gradients(windows, labels)):
        base_loss = compute_loss()
        delta = rng.normal(0, 1e-7, weight.shape)
        weight += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_vote_matches_reference_forward_pass():
    rng = np.random.default_rng(1)
    *filter_banks, dense, bias = (
        rng.normal(0, 1, shape) for shape in ((2, 256, 2), (5, 256, 2), (4, 3), (3,))
    )
    text = generate_text(1, 60).encode()
    votes = np.zeros(3)
    for start in range(0, len(text), WINDOW_BYTES):
        chunk = text[start : start + WINDOW_BYTES]
        window, features = chunk.ljust(WINDOW_BYTES), []
        for bank in filter_banks:
            for filter_idx in range(2):
                positions = range(WINDOW_BYTES - len(bank) + 1)
                responses = (
                    sum(bank[k, window[pos + k], filter_idx] for k in range(len(bank)))
                    for pos in positions
                )
                features.append(max(0, *responses))
        exp_logits = np.exp(np.array(features) @ dense + bias)
        votes += exp_logits / exp_logits.sum() * len(chunk) / len(text)
    np.testing.assert_allclose(
        LanguageNetwork(list("abc"), filter_banks, dense, bias).vote([text]), [votes]
    )


def test_ties_resolve_to_first_language_and_duplicate_rows_match(spark):
    zero_network = LanguageNetwork(
        ["aa", "bb"], [np.zeros((2, 256, 1))], np.zeros((1, 2)), np.zeros(2)
    )
    predictions = identify_language(
        make_df(spark, [(1, "text")] * 2, DOCUMENT_SCHEMA), zero_network
    )
    assert collect_sorted(predictions, "lang_pred", "score") == [("aa", 0.5)] * 2


def test_training_covers_every_segment_of_long_documents(spark):
    # Each language has a single document whose segments use different alphabets.
    segments = [
        generate_text(n, 600, chr(97 + 2 * n) + chr(98 + 2 * n)) for n in range(12)
    ]
    rows = [(1, " ".join(segments[::2]), "even"), (2, " ".join(segments[1::2]), "odd")]
    network = train_language_network(make_df(spark, rows, LABELLED_SCHEMA), steps=60)
    predictions = identify_language(
        make_df(spark, enumerate(segments), DOCUMENT_SCHEMA), network
    )
    assert [lang for _, lang in collect_sorted(predictions, "doc_id", "lang_pred")] == [
        "even",
        "odd",
    ] * 6


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark):
    rows = [
        (n, generate_text(n, 60, ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS] * 10)
    ]
    rows += [rows[0], (90, None, "none"), (91, "123", "digits"), (92, "abc", None)]
    network = train_language_network(make_df(spark, rows, LABELLED_SCHEMA), steps=60)
    assert network.languages == ["high", "low"]

    mostly_low = (
        generate_text(1, 3_000, ALPHABETS["high"])
        + generate_text(2, 3_000, ALPHABETS["low"]) * 50
    )
    texts = [None, "", "12 + 34", generate_text(50, 12, ALPHABETS["high"]), mostly_low]
    eval_rows = [(n, text, "high", "own") for n, text in enumerate(texts)]
    predictions = identify_language(
        make_df(spark, eval_rows, f"{LABELLED_SCHEMA}, score string"), network
    )
    actual = collect_sorted(predictions, "doc_id", "lang_pred", "score")
    assert actual[:3] == [(0, "und", 0), (1, "und", 0), (2, "und", 0)]
    assert [lang for _, lang, score in actual[3:] if 0.5 < score <= 1] == [
        "high",
        "low",
    ]
    assert identify_language(make_df(spark, [], DOCUMENT_SCHEMA), network).isEmpty()


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), ([(1, "a", "xx")], ("xx", 1))]
)
def test_training_with_zero_or_one_language(spark, rows, expected):
    network = train_language_network(make_df(spark, rows, LABELLED_SCHEMA))
    predictions = identify_language(
        make_df(spark, [(None, "text")], DOCUMENT_SCHEMA), network
    )
    assert collect_sorted(predictions, "lang_pred", "score") == [expected]


def test_held_out_accuracy(spark, corpus):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(corpus, "documents")}
    result = queries.document_languages(spark, corpus).collect()
    assert len(result) == len(labels)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        >= 0.97
    )
