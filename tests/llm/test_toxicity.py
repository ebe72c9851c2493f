"""Tests for the abuse grammar and model training. All insults and threats are synthetic."""

import math
import random
import re
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest

from barloom.llm import abuse_grammar as grammar
from barloom.llm import queries, toxicity
from barloom.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from barloom.llm.transducers import Arc, Transducer
from tests.builders import make_df, collect_sorted
from tests.llm.samples import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_text, read_rows

LABEL_SCHEMA = "doc_id long, toxic int"


def test_composition_chains_outputs_and_multiplies_weights():
    doubler = Transducer(None, lambda _, symbol: Arc(None, (symbol, symbol), 3.0))
    odd_only = Transducer(
        0, lambda parity, symbol: Arc(1 - parity, () if parity else (symbol,), 0.5)
    )
    assert doubler.then(odd_only).table("a") == [[(0, ("a",), 0.75)]]


def test_grammar_emits_one_symbol_per_cue_and_keeps_only_quote_state_across_clauses():
    arcs = grammar.compile_grammar(grammar.PRIOR_FACTORS)
    assert {row[grammar.END][0] for row in arcs} == {0, arcs[0][grammar.QUOTE][0]}
    for clause in (
        np.random.default_rng(0).integers(grammar.END, size=(300, 12)).tolist()
    ):
        state, emitted = 0, ()
        for word_class in [*clause, grammar.END]:
            state, output, _ = arcs[state][word_class]
            emitted += output
        expected = [
            word_class == grammar.INSULT
            for word_class in clause
            if word_class in grammar.CUES
        ]
        assert [word_class == grammar.INSULT for word_class, _ in emitted] == expected


@pytest.fixture(scope="module", params=["untrained", "trained"])
def model(spark, data_root, request) -> ToxicityModel:
    if request.param == "untrained":
        return ToxicityModel()
    data_dir = str(data_root / "sf0.1")
    return train_toxicity_model(
        *(queries.read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def test_toxicity_depends_on_clause_context(spark, model):
    toxic_texts = [
        "You are an idiot.",
        "No, you MORON!",
        "I will kill you",
        "That is not fair. You’re a loser",
        'He said hello. You are "clever" but stupid',
        "Tu es un crétin",
        f"{generate_text(1, 2_000) * 100} you idiot",
        f"I will kill you. {generate_text(2, 1_800)}",
        '"Fine." I will kill you.',
        'A 5" nail.\nI will kill you.\nA 6" nail.',
    ]
    clean_texts = [
        "You are not an idiot.",
        "She said you are an idiot.",
        'The note read "I will kill you" in red',
        'The note read "Go away. Now. I will kill you" in red',
        "I would never hurt you",
        "Kill the process and restart it",
        "Thank you. What a stupid bug",
        *EDGE_CASE_TEXTS,
    ]
    rows = [(None, text, "own") for text in [*toxic_texts, *clean_texts, *clean_texts]]
    documents_df = make_df(spark, rows, f"{DOCUMENT_SCHEMA}, score string")
    clean_rows = collect_sorted(drop_toxic(documents_df, model))
    assert sorted(clean_rows, key=repr) == sorted(rows[len(toxic_texts) :], key=repr)
    scored_rows = score_toxicity(documents_df, model).collect()
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert scored_rows[2].worst_match == "i will kill you"
    assert (
        collect_sorted(drop_toxic(documents_df, replace(model, factors=(1, 1, 2, 1))))
        != clean_rows
    )


def reference_score(text: str, model: ToxicityModel) -> float:
    """Score a text from each cue's context, without a transducer. Supports only the built-in lexicon."""
    class_by_word = {
        word: word_class
        for word_class, words in grammar.WORDS_BY_CLASS.items()
        for word in words.split()
    }
    words = text.split()
    tags = "".join(
        "." if word == "." else 'wIVtnris",'[class_by_word.get(word, 0)]
        for word in words
    )
    weights, targeted_weights = [0.0], [0.0]
    for cue in re.finditer("[IV]", tags):
        before = tags[: cue.start()].split(".")[-1]
        after = tags[cue.end() :]
        negation_scope = 0
        for tag in re.sub("[IV]", "", before).split(",")[-1]:
            negation_scope = (
                3 * (not negation_scope) if tag == "n" else max(negation_scope - 1, 0)
            )
        quoted = tags[: cue.start()].count('"') % 2
        targeted = re.search("t.{0,3}$", re.sub('[IV",]', "", before)) or re.match(
            "[w,]?t", after
        )
        emphasis_context = re.sub(
            "[IV][w,]?", lambda match: match[0][0], before
        ).replace(cue[0], "")
        emphatic = re.search(
            f"{'s' if cue[0] == 'I' else 'i'}[^,]{{0,3}}$", emphasis_context
        )
        flags = (
            negation_scope,
            quoted or "r" in before.split('"')[-1],
            targeted,
            emphatic,
        )
        arc_weight = math.prod(
            factor for factor, flag in zip(model.factors, flags) if flag
        )
        if targeted or cue[0] == "I":
            weights.append(arc_weight * model.cues[words[cue.start()]])
            targeted_weights.append(weights[-1] * bool(targeted))
    total = max(weights) + model.repetition * (sum(weights) - max(weights))
    evidence = max(
        model.peak * max(targeted_weights),
        total / max(1, len(words) / 100) ** model.dilution,
    )
    return 1 / (1 + math.exp(model.steepness * (model.threshold - evidence)))


def test_scores_match_reference(spark, model):
    rng = random.Random(0)
    words = "idiot stupid kill you not said will total , . x x x x x x x x".split()

    def make_random_text() -> str:
        parts = (
            rng.choices(words, k=rng.choice([2, 4, 9, 60]))
            for _ in range(rng.choice([1, 3]))
        )
        return ' " '.join(map(" ".join, parts))

    texts = [make_random_text() for _ in range(3_000)]
    low_steepness_model = replace(model, steepness=0.1)
    scored_df = score_toxicity(
        make_df(spark, enumerate(texts), DOCUMENT_SCHEMA), low_steepness_model
    )
    actual = [score for _, score in collect_sorted(scored_df, "doc_id", "score")]
    assert actual == pytest.approx(
        [reference_score(text, low_steepness_model) for text in texts], rel=1e-9
    )


def test_tokenization_matches_regex_on_full_text():
    rng = random.Random(0)
    fragments = [
        *"aZé字Σİ²Ⅷ7_'’-\u0301\u00a0\u2028\t\r\n  .!?;¶,\"“”„«»",
        "idiot",
        "You",
        "\U0001f600",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))).encode()
        for _ in range(3_000)
    ]
    texts += [
        b"",
        b"id\xffiot \xc3",
        *((text or "").encode() for text in EDGE_CASE_TEXTS),
    ]
    for batch in (texts, [b""], [b"only words"], [b"12 ..."]):
        words, encoded_texts = toxicity._tokenize(batch)
        for text, token_ids in zip(batch, encoded_texts, strict=True):
            normalized = (
                text.decode(errors="replace")
                .lower()
                .replace("’", "'")
                .replace("\n", "¶")
            )
            assert [
                str(words[token_id]) for token_id in token_ids
            ] == toxicity._TOKEN.findall(normalized)


def test_plain_words_skip_regex_and_stemming(monkeypatch):
    pattern_spy = Mock(wraps=toxicity._TOKEN)
    all_terms_spy = Mock(wraps=toxicity._all_terms)
    monkeypatch.setattr(toxicity, "_TOKEN", pattern_spy)
    monkeypatch.setattr(toxicity, "_all_terms", all_terms_spy)
    text = f"{generate_text(0, 2_000).replace(' ', ', ', 500)}. You're a grubnikov, a grubby oaf!"
    matcher = toxicity._Matcher(ToxicityModel({"grubn*": 1.0, "oaf": 1.0}))
    ((_, matches),) = matcher.scan([text.encode()])
    assert [match.terms for match in matches] == [["grubn*"], ["oaf"]]
    assert pattern_spy.findall.call_count < 10
    assert len(all_terms_spy.call_args.args[0]) < 10


def test_only_texts_with_cues_are_tokenized(monkeypatch):
    tokenize_spy = Mock(wraps=toxicity._tokenize)
    monkeypatch.setattr(toxicity, "_tokenize", tokenize_spy)
    # The insults are synthetic test data.
    texts = [b"A loaf takes skill.", b"You OAF!", b"", b"Fine, 12", b"a grubnikov"]
    matcher = toxicity._Matcher(ToxicityModel({"grubn*": 1.0, "oaf": 1.0}))
    assert [len(matches) for _, matches in matcher.scan(texts)] == [0, 1, 0, 0, 1]
    assert [matches for _, matches in matcher.scan([b"", b"Fine"])] == [[], []]
    tokenize_spy.assert_called_once_with([b"You OAF!", b"a grubnikov"])


@pytest.mark.parametrize("further_cues", [0, 1_000, 5_000])
def test_cue_prefilter_preserves_all_matches(further_cues):
    # The insults and the corrupted texts are synthetic test data.
    rng = random.Random(0)
    cues = ["oaf", "d'oaf", "grubn*", "οδος", "笨蛋", "a(b", "x y"]
    cues += ["".join(rng.choices("abcdefghé", k=6)) for _ in range(further_cues)]
    words = [
        *cues[:12],
        "OAF",
        "D’oaf",
        "Grubnik",
        "ΟΔΟΣ",
        "CRÉTIN",
        "\u212aill",
        "İdiot",
        "you",
    ]
    fragments = [
        *(
            fragment.encode()
            for fragment in [*words, *"aé字²7_'’-\u0301\u00a0\0\n   .,“"]
        ),
        b"\xff",
    ]
    texts = [b"".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(3_000)]
    texts.append(b"word " * 500 + b"oaf")
    matcher = toxicity._Matcher(ToxicityModel(dict.fromkeys(cues, 1.0)))
    prefiltered_results, full_scan_results = (
        {index: result for index, result in enumerate(scan(texts)) if result[1]}
        for scan in (matcher.scan, matcher._scan_words)
    )
    assert prefiltered_results == full_scan_results
    assert len(full_scan_results) > 300


def test_null_texts_and_duplicate_rows_are_scored_independently(spark):
    rows = [
        (1, None),
        (1, None),
        (2, ""),
        (3, "You idiot"),
        (3, "You idiot"),
        (3, "Fine, 12"),
    ]
    for model in (ToxicityModel(), ToxicityModel({})):
        scored_df = score_toxicity(make_df(spark, rows, DOCUMENT_SCHEMA), model)
        expected = [None, None, None, None, "you idiot", "you idiot"]
        assert [
            match for _, match in collect_sorted(scored_df, "doc_id", "worst_match")
        ] == expected


def test_worst_match_breaks_ties_by_first_occurrence(spark):
    documents_df = make_df(spark, [(1, f"idiot{' a' * 20} moron")], DOCUMENT_SCHEMA)
    assert (
        score_toxicity(documents_df, ToxicityModel()).first().worst_match
        == "idiot a a a a a"
    )


def test_lexicon_includes_all_toxic_training_words(spark):
    toxic_words = generate_text(0, 7_000, "bcdfghklmnpqrstvwxz")
    rows = [
        (n, f"{toxic_words * (n < 10)} {generate_text(n, 5, 'aeiou')}")
        for n in range(60)
    ]
    labels_df = make_df(spark, [(n, int(n < 10)) for n, _ in rows], LABEL_SCHEMA)
    assert set(toxic_words.split()) <= set(
        train_toxicity_model(make_df(spark, rows, DOCUMENT_SCHEMA), labels_df).cues
    )


def test_learns_new_stems_from_labels(spark):
    def make_text(seed: int) -> str:
        return generate_text(seed, 40) + (
            f" grubnik{generate_text(seed, 1)}" if seed % 5 == 0 else ""
        )

    documents_df = make_df(
        spark, [*((n, make_text(n)) for n in range(300)), (300, None)], DOCUMENT_SCHEMA
    )
    labels = [(n, int(n % 5 == 0)) for n in range(200)] * 2 + [
        (300, 0),
        (201, None),
        (None, 1),
    ]
    model = train_toxicity_model(documents_df, make_df(spark, labels, LABEL_SCHEMA))
    clean_rows = collect_sorted(drop_toxic(documents_df, model), "doc_id")
    assert clean_rows == [(n,) for n in range(301) if n % 5 or n == 300]


def test_toxic_text_remains_toxic_when_repeated(spark):
    def make_text(seed: int, word_count: int) -> str:
        return f"{generate_text(seed, word_count)}. " + "You idiot. " * 3

    # All texts have the same insults but only short ones are toxic, so the model learns to normalize by length.
    examples = [(n, make_text(n, 390 if n % 2 else 4_000)) for n in range(60)]
    labels_df = make_df(spark, [(n, n % 2) for n, _ in examples], LABEL_SCHEMA)
    model = train_toxicity_model(make_df(spark, examples, DOCUMENT_SCHEMA), labels_df)
    assert model.dilution > 0.5

    rows = [
        (0, make_text(100, 4_000)),
        *((repeats, make_text(101, 390) * repeats) for repeats in (1, 10, 1_000)),
    ]
    assert collect_sorted(
        drop_toxic(make_df(spark, rows, DOCUMENT_SCHEMA), model), "doc_id"
    ) == [(0,)]


def test_training_without_both_classes_returns_default_model(spark):
    empty_df = make_df(spark, [], DOCUMENT_SCHEMA)
    for documents_df in (empty_df, make_df(spark, [(1, "fine")], DOCUMENT_SCHEMA)):
        assert (
            train_toxicity_model(documents_df, make_df(spark, [(1, 0)], LABEL_SCHEMA))
            == ToxicityModel()
        )
    assert score_toxicity(empty_df, ToxicityModel()).isEmpty()


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {row["doc_id"]: row for row in read_rows(data_dir, "labels")}
    result = queries.toxicity_scores(spark, data_dir).filter("held_out").collect()
    predictions = [
        (row.predicted, labels[row.doc_id]) for row in result if row.doc_id in labels
    ]
    # Low-quality text derived from a toxic text keeps its label even if no abusive words remain.
    filtered_predictions = [
        (predicted, label)
        for predicted, label in predictions
        if label["quality"] or not label["toxic"]
    ]
    for cases, min_recall in ((filtered_predictions, 0.98), (predictions, 0.92)):
        pairs = np.array([(predicted, label["toxic"]) for predicted, label in cases])
        precision, recall = pairs.all(axis=1).sum() / pairs.sum(axis=0)
        assert precision >= 0.98 and recall >= min_recall
