"""Tests for incremental token counts against a full re-encoding of the edited texts."""

import random

from pyspark.sql import functions as F

from barloom.llm.token_counts import EDITS_TYPE, apply_edits, count_tokens
from tests.builders import make_df, collect_sorted
from tests.llm.samples import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_text

EDITED_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, edits {EDITS_TYPE}"
# Fragments whose pre-tokenization is most sensitive to the surrounding text.
TEXT_FRAGMENTS = [
    "'",
    "r",
    "e",
    "l",
    "s",
    " ",
    "  ",
    "\n",
    "1",
    ".",
    "é",
    "🙂",
    "the",
    " and",
]


def edited(text: str | None, edits: list[tuple]) -> str | None:
    for start, delete_count, inserted_text in edits:
        text = (
            (text or "")[:start] + inserted_text + (text or "")[start + delete_count :]
        )
    return text


def test_counts_match_full_encoding_after_two_rounds_of_random_edits(
    spark, vocabulary, tokenize
):
    rng = random.Random(0)

    def make_random_text() -> str:
        return "".join(
            rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 1, 2, 3, 40, 400]))
        )

    def make_random_edits() -> list[tuple]:
        delete_counts = rng.choices([0, 0, 1, 1, 2, 60, 999], k=rng.randrange(12))
        return [
            (rng.randrange(300), count, make_random_text()) for count in delete_counts
        ]

    texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text() + make_random_text() for _ in range(600)),
    ]
    rows = [
        (doc_id, text, make_random_edits(), make_random_edits())
        for doc_id, text in enumerate(texts)
    ]
    counts_df = count_tokens(
        make_df(spark, rows, f"{EDITED_DOCUMENT_SCHEMA}, revised {EDITS_TYPE}"),
        vocabulary,
    )
    first_revision_df = apply_edits(
        counts_df.withColumn("given", F.col("n_tokens")), vocabulary
    )
    second_revision_df = apply_edits(
        first_revision_df.withColumnRenamed("revised", "edits"), vocabulary
    )
    assert collect_sorted(
        second_revision_df, "doc_id", "given", "text", "n_tokens"
    ) == [
        (doc_id, len(tokenize(text or "")), final_text, len(tokenize(final_text or "")))
        for doc_id, text, first_edits, second_edits in rows
        for final_text in [edited(text, first_edits + second_edits)]
    ]


def test_small_edits_to_long_text_avoid_full_reencoding(spark, vocabulary, tokenize):
    text = generate_text(1, 1_000) * 200
    edits = [(500_000, 3, " new words "), (10**9, 0, "!")]
    counts_df = count_tokens(
        make_df(spark, [(1, text, edits)], EDITED_DOCUMENT_SCHEMA), vocabulary
    )
    row = apply_edits(counts_df, vocabulary).first()
    assert row.n_tokens == len(tokenize(edited(text, edits)))
    assert 0 < row.n_reencoded < 600


def test_null_and_out_of_range_edits(spark, vocabulary):
    rows = [
        (1, None, None),
        (2, None, [None, (None, 1, "x")]),
        (3, None, [(4, 4, "one")]),
        (4, "one two", [(-5, -5, "zero "), (4, None, None), (8, 99, None)]),
        *[(None, "one", [])] * 2,
    ]
    edited_df = apply_edits(
        count_tokens(make_df(spark, rows, EDITED_DOCUMENT_SCHEMA), vocabulary),
        vocabulary,
    )
    assert collect_sorted(edited_df, "doc_id", "text", "n_tokens") == [
        *[(None, "one", 1)] * 2,
        (1, None, 0),
        (2, None, 0),
        (3, "one", 1),
        (4, "zero one", 2),
    ]
    assert apply_edits(
        count_tokens(make_df(spark, [], EDITED_DOCUMENT_SCHEMA), vocabulary), vocabulary
    ).isEmpty()


def test_null_token_trees_duplicate_rows_and_conflicting_columns(
    spark, vocabulary, tokenize
):
    rows = [(1, "the cat sat", [(4, 3, "elephant")], "own", "own")] * 2 + [
        (2, None, [(0, 0, "a b")], None, "own")
    ]
    counts_df = count_tokens(
        make_df(
            spark, rows, f"{EDITED_DOCUMENT_SCHEMA}, token_tree string, n_tokens string"
        ),
        vocabulary,
    )
    expected = [
        (text, len(tokenize(text))) for text in ["a b", *["the elephant sat"] * 2]
    ]
    for tree_col in (
        F.col("token_tree"),
        F.when(F.col("doc_id") < 0, F.col("token_tree")),
    ):
        edited_df = apply_edits(
            counts_df.withColumn("token_tree", tree_col), vocabulary
        )
        assert collect_sorted(edited_df, "text", "n_tokens") == expected
