"""Tests for URL rules, lexical features and boosted trees. All URLs are synthetic."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from barloom.llm import queries
from barloom.llm.boosted_trees import fit_trees, predict_probability
from barloom.llm.url_filter import (
    UrlRule,
    apply_rules,
    classify_urls,
    label_by_words,
    lexical_features,
    train_url_model,
)
from tests.builders import make_df, collect_sorted
from tests.comparison import assert_same_table
from tests.llm.samples import generate_text, run_sql

LABELLED_SCHEMA = "url string, verdict string"


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.COM/en/x?y": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "s://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/#/en/": ("example.com", "/EN/", "com/", "allow"),
        "://net/es/\n://x.com/": ("net", "/es/\n://x.com/", "net/es/", "block"),
        "http://example.com?/en/": ("example.com", "", None, None),
        "http://É.com:80/": ("É.com:80", "/", None, None),
        "example.com/en/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages_df = make_df(spark, [(url, 7) for url in cases], "url string, host int")
    result = apply_rules(pages_df, queries.URL_RULES).collect()
    assert {row.url: row[1:] for row in result} == cases


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [UrlRule("block", "org", "/abc"), UrlRule("allow", "a.org", "/a")]
    rules += [UrlRule("allow", "b.org", "/x"), UrlRule("block", "b.org", "/x")]
    pages_df = make_df(
        spark, [("s://a.org/abc",), ("s://b.org/x",), ("s://b.org/x",)], "url string"
    )
    expected = [("a.org/a", "allow"), ("b.org/x", "block"), ("b.org/x", "block")]
    assert collect_sorted(apply_rules(pages_df, rules), "rule", "verdict") == expected


def test_labels_urls_by_whole_word_match_on_host(spark):
    cases = {
        "http://Best-CASINO24.example/": "block",
        "http://alphabet.example/": "allow",
        "http://news.example/casino?bet": "allow",
        "casino.example": None,
        "": None,
        None: None,
    }
    pages_df = make_df(spark, [(url, "own") for url in cases], LABELLED_SCHEMA)
    assert dict(label_by_words(pages_df, ["bet", "casino"]).collect()) == cases
    assert label_by_words(pages_df, []).filter("verdict = 'block'").isEmpty()


def test_lexical_features(spark):
    pages_df = make_df(
        spark, [("ab://a-b.c/11/2?x=1&y#a&b",), ("aabc",), (None,)], "url string"
    )
    full_url_row, plain_text_row, null_row = (
        pages_df.withColumns(lexical_features()).drop("url").collect()
    )
    assert full_url_row[:-1] == (25, 5, 2, 1, 2, 2, 4 / 25)
    assert plain_text_row.entropy == pytest.approx(1.5)
    assert set(null_row) == {0}


def test_trees_learn_feature_interaction(spark):
    points_df = spark.range(400).selectExpr(
        "id % 20 as x", "id div 20 as y", "hash(id) as noise"
    )
    training_df = points_df.withColumn(
        "label", F.expr("int(x > 4 and y < 15 or x < 2)")
    )
    trees = fit_trees(training_df, ["noise", "x", "y"], count=4)
    assert training_df.filter(
        (predict_probability(trees) > 0.5) != (F.col("label") == 1)
    ).isEmpty()


def test_splits_and_leaves_match_exhaustive_search(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(8, size=(900, 3))
    labels = (features @ [2, -1, 1] + rng.normal(0, 3, 900) > 7).astype(int)
    log_odds = np.zeros(len(labels))

    def grow_tree(node_mask: np.ndarray, remaining_depth: int) -> np.ndarray:
        probability = 1 / (1 + np.exp(-log_odds))

        def sum_gradient_stats(mask: np.ndarray) -> tuple[float, float]:
            return (labels - probability)[mask].sum(), (
                probability * (1 - probability)
            )[mask].sum() + 1

        def score_leaves(*masks: np.ndarray) -> float:
            return sum(
                gradient**2 / hessian / 2
                for gradient, hessian in map(sum_gradient_stats, masks)
            )

        left_masks = (
            features[:, feature] <= threshold
            for feature in range(3)
            for threshold in range(8)
        )
        best_split = max(
            ((node_mask & left, node_mask & ~left) for left in left_masks),
            key=lambda split: score_leaves(*split),
        )
        if remaining_depth and score_leaves(*best_split) - score_leaves(node_mask) >= 1:
            return sum(
                grow_tree(child_mask, remaining_depth - 1) for child_mask in best_split
            )
        return node_mask * 0.5 * np.divide(*sum_gradient_stats(node_mask))

    for _ in range(3):
        log_odds = log_odds + grow_tree(np.ones(len(labels), bool), 3)
    training_df = make_df(
        spark,
        np.column_stack([features, labels]).tolist(),
        "a int, b int, c int, label int",
    )
    actual = training_df.select(
        predict_probability(fit_trees(training_df, list("abc"), count=3))
    ).collect()
    np.testing.assert_allclose(np.ravel(actual), 1 / (1 + np.exp(-log_odds)))


def test_query_trains_on_label_table_and_classifies_unseen_hosts(spark, tmp_path):
    rng = np.random.default_rng(1)

    def make_site_examples(site_id: int) -> list[tuple[str, str]]:
        is_spam = site_id % 3 == 0
        name = "-".join(
            generate_text(
                site_id, 1 + rng.poisson(2.5 if is_spam else 0.2), "abcdefgh"
            ).split()
        )
        query = "&".join("x=1" for _ in range(rng.poisson(4 if is_spam else 0.5)))
        host = f"{name}{site_id if is_spam and rng.random() < 0.6 else ''}.example"
        return [
            (f"http://{host}/{page}?{query}", "block" if is_spam else "allow")
            for page in "abc"
        ]

    training_rows, held_out_rows = (
        [example for n in site_ids for example in make_site_examples(n)]
        for site_ids in (range(400), range(400, 600))
    )
    pages_df = make_df(
        spark,
        [(n, url) for n, (url, _) in enumerate(held_out_rows)],
        "page_id long, url string",
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    classified_df = queries.url_verdicts(
        spark, str(tmp_path), make_df(spark, training_rows, LABELLED_SCHEMA)
    )
    assert (
        np.mean(
            [
                row.verdict == held_out_rows[row.page_id][1]
                for row in classified_df.collect()
            ]
        )
        >= 0.92
    )


def test_classifies_unseen_urls_by_lexical_features(spark):
    def make_example(seed: int) -> tuple[str, str]:
        name = generate_text(seed, 1, "abcdefgh")
        if seed % 3:
            return (
                f"https://{name}.example/{generate_text(seed, 3).replace(' ', '/')}",
                "allow",
            )
        return f"http://win-{seed}-{name}.example/{seed**3}?id={seed}&a=1&b=2", "block"

    training_rows = [
        *map(make_example, range(300)),
        (None, "allow"),
        ("http://a.example", None),
    ]
    model = train_url_model(make_df(spark, training_rows * 2, LABELLED_SCHEMA), count=3)
    held_out_rows = [*map(make_example, range(300, 400))]
    classified_df = classify_urls(
        make_df(spark, [(url, "own") for url, _ in held_out_rows], LABELLED_SCHEMA),
        model,
    )
    assert collect_sorted(classified_df, "url", "verdict") == sorted(held_out_rows)
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


def test_model_trained_without_labels_allows_all_urls(spark):
    empty_df = make_df(spark, [], LABELLED_SCHEMA)
    model = train_url_model(empty_df)
    pages_df = make_df(
        spark, [(None,), (None,), ("x://" + "ab/" * 100_000,)], "url string"
    )
    assert collect_sorted(classify_urls(pages_df, model), "verdict") == [("allow",)] * 3
    assert classify_urls(empty_df, model).isEmpty()


def test_query_applies_rules_and_classifies_unmatched_urls(spark, corpus):
    result_df = queries.url_verdicts(spark, corpus)
    rows = result_df.collect()
    assert {row.verdict for row in rows} == {"allow", "block"}
    unmatched_rows = {row for row in rows if row.rule is None}
    spam_rows = {
        row
        for row in unmatched_rows
        if set(re.split("[.-]", row.host)) & set(queries.SPAM_WORDS)
    }
    assert {row.verdict for row in spam_rows} == {"block"}
    assert sum(
        row.verdict == "allow" for row in unmatched_rows - spam_rows
    ) >= 0.9 * len(unmatched_rows - spam_rows)
    rule_verdicts_df = result_df.withColumn(
        "verdict", F.expr("if(rule is null, null, verdict)")
    )
    expected = run_sql(queries.URL_RULE_VERDICTS_SQL, corpus)
    assert_same_table(rule_verdicts_df.drop("block_score").toArrow(), expected)
