"""Tests for suffix-array deduplication against a brute-force index of all byte windows."""

import hashlib
import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import queries
from barloom.llm.anchors import anchor_runs
from barloom.llm.repeated_spans import remove_repeats
from barloom.llm.suffix_arrays import longest_previous_factors
from tests.builders import make_df
from tests.llm.samples import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_text, read_rows


def reference_span_removal(
    rows: list[tuple], length: int
) -> dict[tuple, tuple[list, bytes]]:
    """Return the removed byte ranges and the remaining bytes for each (doc_id, text)."""
    encoded_texts = {row: (row[1] or "").encode() for row in rows}
    first_doc_by_window = {}
    for doc_id, data in sorted(
        (row[0], data) for row, data in encoded_texts.items() if row[0] is not None
    ):
        for offset in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[offset : offset + length], doc_id)
    results = {}
    for (doc_id, text), data in encoded_texts.items():
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[offset : offset + length]] < doc_id:
                removal_mask[offset : offset + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[doc_id, text] = spans, bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
    return results


@settings(deadline=None)
@given(st.text("ab\0", min_size=21, max_size=150), st.integers(1, 20), st.randoms())
def test_longest_previous_factors_match_brute_force(text, depth, rng):
    data = text.encode()
    starts = np.arange(len(data) - depth + 1)
    ranks = np.array([rng.randrange(12) for _ in starts])
    prefixes = [data[start : start + depth] for start in starts]
    expected = [
        max(
            (
                len(os.path.commonprefix([prefix, prefixes[offset]]))
                for offset in starts[ranks < rank]
            ),
            default=0,
        )
        for prefix, rank in zip(prefixes, ranks)
    ]
    actual = longest_previous_factors(
        np.frombuffer(data, np.uint8), starts, ranks, depth
    )
    assert actual.tolist() == expected


def test_equal_windows_share_anchors_and_do_not_cross_text_boundaries():
    texts = [
        generate_text(1, 9000).encode(),
        b"short",
        (generate_text(2, 7) + generate_text(1, 9000)).encode(),
        b"",
    ]
    data = b"".join(texts)
    bounds = np.cumsum([0, *map(len, texts)])
    anchor_by_window, seen_offsets = {}, []
    for anchor, start, window_count, _ in zip(
        *anchor_runs(np.frombuffer(data, np.uint8), bounds, 50)
    ):
        for offset in range(start, start + window_count):
            assert (
                anchor_by_window.setdefault(data[offset : offset + 50], anchor)
                == anchor
            )
            seen_offsets.append(offset)
    assert seen_offsets == [
        offset
        for low, high in zip(bounds, bounds[1:])
        for offset in range(low, high - 49)
    ]


@pytest.mark.parametrize(
    "length, block_bytes", [(50, 8 << 20), (50, 20_000), (9, 20_000), (50, 5_000)]
)
def test_removes_duplicate_spans_and_keeps_first_occurrence(spark, length, block_bytes):
    passage = generate_text(1, 40)
    line = generate_text(2, 14) + "\n"
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, 9)} {passage} {generate_text(-seed, 9)}"
            for seed in range(100, 160)
        ),
        *[generate_text(3, 60)] * 30,
        *(
            "a" * 3000,
            line * 80,
            "ab" * 900 + line,
            line * 70,
            "b" + "a" * 50,
            "ba" * 700,
        ),
        *("7" * 49, "7" * 49, "8" * 50, "8" * 50),
        generate_text(4, 30) * 2,
        *(f"ĩ{generate_text(5, 20)}é", f"xé{generate_text(5, 20)}èx"),
        *(
            generate_text(6, 20_000),
            generate_text(7, 50) + generate_text(6, 20_000)[70_000:],
        ),
    ]
    rows = [((index - 20) * 10**12, text) for index, text in enumerate(texts)]
    rows += [rows[30], (rows[31][0], generate_text(3, 60)), (None, passage)]
    conflicting_schema = f"{DOCUMENT_SCHEMA}, cut string, kept int"
    documents_df = make_df(
        spark, [(*row, "own", 1) for row in rows], conflicting_schema
    )
    result = remove_repeats(documents_df, length, block_bytes).collect()

    reference = reference_span_removal(rows, length)
    expected = [(row[0], *reference[row], "own") for row in rows]
    actual = [
        (row.doc_id, list(map(tuple, row.removed)), row.kept, row.cut) for row in result
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    text_by_id = {row.doc_id: row.text for row in result}
    assert text_by_id[rows[0][0]] is None
    assert text_by_id[rows[len(texts) - 3][0]] == "xx"


def test_texts_with_same_doc_id_are_processed_independently(spark):
    passage = generate_text(1, 40)
    rows = [
        (1, f"{passage} plumless"),
        *((2, generate_text(seed, 20) + passage) for seed in range(2, 300)),
    ]
    # These two words have the same CRC-32, and still collide when given the same suffix.
    rows += [
        (2, f"plumless {passage}"),
        (2, f"buckeroo {passage}"),
        (0, f"plumless {passage}"),
    ]
    result_df = remove_repeats(
        make_df(spark, [*rows, (2, "short")], DOCUMENT_SCHEMA), 50, 20_000
    )
    expected = [
        (row[0], remaining)
        for row, (_, remaining) in reference_span_removal(
            [*rows, (2, "short")], 50
        ).items()
    ]
    assert sorted(result_df.select("doc_id", "kept").collect()) == sorted(expected)


def test_empty_input_and_input_without_duplicates(spark):
    assert remove_repeats(make_df(spark, [], DOCUMENT_SCHEMA)).isEmpty()
    (row,) = remove_repeats(
        make_df(spark, [(1, generate_text(1, 99))], DOCUMENT_SCHEMA)
    ).collect()
    assert (row.text, row.removed) == (generate_text(1, 99), [])


def test_query_returns_stats_and_hash_of_remaining_bytes(spark, corpus):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(corpus, "documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (doc_id, text), (spans, remaining) in reference_span_removal(
            rows, 50
        ).items()
        for size in [len(text.encode())]
    ]
    assert sorted(queries.repeated_passages(spark, corpus).collect()) == sorted(
        expected
    )
