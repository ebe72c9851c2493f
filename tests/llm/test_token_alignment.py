"""Tests for token alignment against a bytewise comparison of the libraries' full-text encodings."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from copy import copy
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from barloom.llm import queries, token_links
from barloom.llm.incidence import Csr
from barloom.llm.token_alignment import (
    align_tokens,
    count_id_pairs,
    with_corpus_support,
)
from barloom.llm.tokenizer_files import ByteLevelTokenizer, PieceTokenizer
from barloom.operators import skew
from tests.builders import make_df, collect_sorted
from tests.llm.samples import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_text, read_rows

AWKWARD = [
    " ",
    "a ",
    "a  ",
    "  a   b",
    "a\n b",
    "a\u00a0 \u2003b",
    "a \n\n b",
    "x▁y z",
    "<s> </s><unk>",
]


@pytest.fixture(scope="module")
def pair() -> tuple:
    return ByteLevelTokenizer.read(queries.BYTE_LEVEL_FILE), PieceTokenizer.read(
        queries.PIECES_FILE
    )


@pytest.fixture(scope="module")
def plain(vocabulary):
    """Return a single-text reference aligner. Tokenizer A's bytes come from its vocabulary's rank file."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    a_bytes = vocabulary.tokens.to_pylist()
    a_tokenizer = tokenizers.Tokenizer.from_file(
        f"{tokenizer_dir}/{queries.BYTE_LEVEL_FILE}"
    )
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/{queries.PIECES_FILE}"
    )
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(n)
            else piece.replace("▁", " ").encode()
        )
        for n, piece in enumerate(map(b_tokenizer.id_to_piece, range(len(b_tokenizer))))
    ]

    def align(text: str | None) -> dict:
        prefixed_text = f" {text or ''}"
        a_ids, b_ids = a_tokenizer.encode(
            prefixed_text, add_special_tokens=False
        ).ids, b_tokenizer.encode(text or "")
        token_bytes = [a_bytes[n] for n in a_ids], [b_bytes[n] for n in b_ids]
        if any(b"".join(tokens) != prefixed_text.encode() for tokens in token_bytes):
            a_ids, b_ids, token_bytes = [], [], ([], [])
        byte_to_token = (
            [index for index, token in enumerate(tokens) for _ in token]
            for tokens in token_bytes
        )
        links = Counter(zip(*byte_to_token))
        a_ends, b_ends = (
            {end: n for n, end in enumerate(accumulate(map(len, tokens)), 1)}
            for tokens in token_bytes
        )
        boundaries = [
            (0, 0),
            *((a_ends[end], b_ends[end]) for end in a_ends if end in b_ends),
        ]
        groups = [
            (range(i, k), range(j, m))
            for (i, j), (k, m) in zip(boundaries, boundaries[1:])
        ]
        group_links = [{"a": i, "b": j} for group in groups for i, j in product(*group)]
        serialized_groups = (
            [
                ",".join(str(ids[n]) for n in indices)
                for ids, indices in zip((a_ids, b_ids), group)
            ]
            for group in groups
        )
        return {
            **dict(
                zip(
                    token_links.COUNT_FIELDS,
                    map(len, (a_ids, b_ids, groups, links, group_links)),
                )
            ),
            "a_ids": a_ids,
            "b_ids": b_ids,
            "groups": ";".join(map("|".join, serialized_groups)),
            "links": [
                {"a": i, "b": j, "shared": overlap} for (i, j), overlap in links.items()
            ],
            "group_links": group_links,
            "id_pairs": Counter(a_ids[i] << 32 | b_ids[j] for i, j in links),
        }

    return align


def reference_support(alignments: list[dict]) -> list[tuple[int, int]]:
    doc_counts = Counter(
        key for alignment in alignments for key in alignment["id_pairs"]
    )
    max_counts = defaultdict(int)
    for key, count in doc_counts.items():
        max_counts[key >> 32] = max(max_counts[key >> 32], count)
    return [
        (
            sum(
                n
                for key, n in alignment["id_pairs"].items()
                if doc_counts[key] == max_counts[key >> 32]
            ),
            sum(n * doc_counts[key] for key, n in alignment["id_pairs"].items()),
        )
        for alignment in alignments
    ]


def test_sparse_matmul_matches_dense():
    def to_csr(dense: np.ndarray) -> Csr:
        indptr = np.append(0, np.cumsum((dense > 0).sum(axis=1)))
        return Csr(indptr, dense.nonzero()[1], dense[dense > 0], dense.shape[1])

    rng = np.random.default_rng(0)
    for density in (0, 0.1, 0.7):
        left, right = (
            rng.integers(1, 9, (n, 11)) * (rng.random((n, 11)) < density)
            for n in (7, 5)
        )
        actual = to_csr(left) @ to_csr(right).transposed()
        expected = to_csr(left @ right.T)
        np.testing.assert_equal(vars(actual), vars(expected))


@pytest.mark.parametrize("at_spaces", [True, False])
def test_splitting_at_spaces_preserves_tokens(pair, plain, at_spaces):
    rng, a_tokenizer = random.Random(0), copy(pair[0])
    assert a_tokenizer.splits_at_spaces and pair[1].splits_at_spaces
    a_tokenizer.splits_at_spaces = at_spaces
    whitespace = [char for char in map(chr, range(0x3001)) if char.isspace()] + [
        "\u180e",
        "\u200b",
    ]
    fragments = [*" " * 30, *whitespace, *"aaaaéàß中🙂1.;{\x00", "'s", "the", "\ufeff"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(4_000)
    ]
    chunks = token_links.align(
        pa.array(texts, pa.binary()), a_tokenizer, pair[1], token_links.DETAIL_TYPES
    )
    actual = pa.concat_arrays(list(chunks)).to_pylist(maps_as_pydicts="strict")
    assert actual == list(map(plain, texts))


def test_detail_columns_match_reference_for_edge_cases_and_long_texts(
    spark, pair, plain
):
    texts = [
        *EDGE_CASE_TEXTS,
        *AWKWARD,
        "x" * 900,
        generate_text(1, 2_000) * 100,
        "twice",
        "twice",
    ]
    documents_df = make_df(
        spark,
        [(None, text, "own", 1) for text in texts],
        f"{DOCUMENT_SCHEMA}, n_a string, row int",
    )
    aligned_table = align_tokens(
        documents_df, *pair, details=list(token_links.DETAIL_TYPES)
    ).toArrow()
    assert aligned_table["text"].to_pylist() == texts
    for row in aligned_table.to_pylist(maps_as_pydicts="strict"):
        assert row == {"doc_id": None, "text": row["text"], "row": 1} | plain(
            row["text"]
        )
    assert plain("x▁y z")["n_a"] == 0


@pytest.mark.parametrize("broadcast_rows", [skew.BROADCAST_ROWS, 0])
def test_support_counts_documents_and_keeps_ties(
    spark, pair, plain, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    texts = [
        None,
        "",
        "▁",
        "1234 1234",
        "1234 1234",
        *(generate_text(n, 30, "abé") for n in range(20)),
    ]
    documents_df = make_df(
        spark,
        [(7, text, n) for n, text in enumerate(texts)],
        f"{DOCUMENT_SCHEMA}, number int",
    )
    aligned_df = align_tokens(documents_df, *pair, details=["id_pairs"])
    expected = [
        (n, *support)
        for n, support in enumerate(reference_support(list(map(plain, texts))))
    ]
    assert (
        collect_sorted(with_corpus_support(aligned_df), "number", "n_best", "count_sum")
        == expected
    )
    digit_pairs_df = count_id_pairs(aligned_df.filter("text = '1234 1234'"))
    assert collect_sorted(digit_pairs_df, "count", "best") == [(2, True)] * 5


@pytest.mark.parametrize("texts", [[], [None], ["▁"]])
def test_handles_corpus_without_tokens(spark, pair, texts):
    documents_df = make_df(spark, [(1, text) for text in texts], DOCUMENT_SCHEMA)
    aligned_df = align_tokens(
        documents_df, *pair, details=list(token_links.DETAIL_TYPES)
    )
    assert collect_sorted(
        with_corpus_support(aligned_df), "n_a", "groups", "n_best"
    ) == [(0, "", 0)] * len(texts)


def test_query_matches_reference(spark, corpus, plain):
    documents = read_rows(corpus, "documents")
    alignments = [plain(row["text"]) for row in documents]
    expected = [
        (
            row["doc_id"],
            *(alignment[name] for name in ("n_a", "n_b", "n_groups", "n_links")),
            *support,
            alignment["groups"]
            and hashlib.sha256(alignment["groups"].encode()).hexdigest(),
            alignment["n_group_links"],
        )
        for row, alignment, support in zip(
            documents, alignments, reference_support(alignments)
        )
    ]
    assert collect_sorted(queries.token_alignments(spark, corpus)) == sorted(expected)
