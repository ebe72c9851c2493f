"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barloom.llm import bpe, queries
from barloom.llm.merge_trees import merge_piece
from barloom.llm.vocabulary import Vocabulary, compile_split_pattern
from tests.builders import make_df, collect_sorted
from tests.llm.samples import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_text, read_rows

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


def test_equal_ranks_merge_from_the_left():
    ranks = BYTE_VOCAB | {b"aa": 256, b"ab": 257}
    assert merge_piece(b"aaab", ranks) == [256, 257]
    assert merge_piece(b"baaaaa", ranks) == [98, 256, 256, 97]
    ids, _ = Vocabulary(ranks).encode_pieces(["baaaaa"] * 100)
    assert ids.tolist() == [98, 256, 256, 97] * 100


def test_pre_token_in_vocabulary_skips_merges():
    ids, counts = Vocabulary(BYTE_VOCAB | {b"abc": 256}).encode_pieces(["abc", "abcd"])
    assert (ids.tolist(), counts.tolist()) == ([256, 97, 98, 99, 100], [1, 4])


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.text("aeinstoé語", min_size=1, max_size=70), max_size=20), st.booleans()
)
def test_individual_and_batched_merges_match_tiktoken(
    vocabulary, tokenize, words, batched
):
    words = words * (30 if batched else 1)
    ids, counts = vocabulary.encode_pieces(words)
    assert ids.tolist() == [token for word in words for token in tokenize(word)]
    assert counts.tolist() == [len(tokenize(word)) for word in words]


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s", r"[^\s\p{L}\p{N}]"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    text = "".join(chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000)
    encoder = tiktoken.Encoding(
        "bytes", pat_str=kind, mergeable_ranks=BYTE_VOCAB, special_tokens={}
    )
    expected = set(bytes(encoder.encode_ordinary(text)).decode())
    assert not expected ^ set(compile_split_pattern(kind).findall(text))


def test_edge_case_and_long_texts_round_trip(spark, vocabulary, tokenize):
    texts = [
        *EDGE_CASE_TEXTS,
        "x",
        "ab" * 30_000,
        " " * 999 + "=" * 999,
        generate_text(1, 2_000) * 100,
    ]
    texts.append("\u088f's \U00011de0'll")
    rows = [(None, text, i, "own") for i, text in enumerate(texts)]
    docs_df = make_df(spark, rows, f"{DOCUMENT_SCHEMA}, encoded int, token_ids string")
    decoded_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    assert collect_sorted(decoded_df, "encoded", "token_ids", "decoded") == [
        (i, tokenize(text or ""), (text or "").encode()) for i, text in enumerate(texts)
    ]
    assert bpe.encode(make_df(spark, [], DOCUMENT_SCHEMA), vocabulary).isEmpty()


def test_packed_ids_round_trip_invalid_utf8(spark, vocabulary):
    # Synthetic text with intentionally invalid UTF-8.
    invalid_utf8 = b"caf\xc3 \xff\xfe ok"
    docs_df = spark.range(1).select(F.lit(invalid_utf8).cast("string").alias("text"))
    packed_df = bpe.encode(docs_df, vocabulary, packed=True)
    assert collect_sorted(bpe.decode(packed_df, vocabulary), "decoded") == [
        (invalid_utf8,)
    ]


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = enumerate([None, [], [64, 65], [64, None], [-1], [50_256]])
    decoded_df = bpe.decode(
        make_df(spark, rows, "row int, token_ids array<int>"), vocabulary
    )
    assert [row[-1] for row in collect_sorted(decoded_df)] == [
        None,
        b"",
        b"ab",
        None,
        None,
        None,
    ]


def test_round_trip_query_hashes_token_ids_and_bytes(spark, corpus, tokenize):
    def compute_digests(text: str) -> tuple:
        ids = np.array(tokenize(text), "<u4")
        return len(ids), *(
            hashlib.sha256(data).hexdigest() for data in (ids, text.encode())
        )

    expected = [
        (row["doc_id"], *compute_digests(row["text"]))
        for row in read_rows(corpus, "documents")
    ]
    assert collect_sorted(queries.bpe_round_trip(spark, corpus)) == sorted(expected)
