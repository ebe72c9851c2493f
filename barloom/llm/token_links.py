"""Executor-side token alignment: link two tokenizations using incidence matrices.

If ``A`` and ``B`` mark the bytes each token covers, the nonzero entries of ``A @ B.T`` are the
overlapping token pairs, and their values are the shared byte counts. With token-to-group incidence
matrices, the same product gives the pairs that share a group.

When no token crosses the start of a word, these matrices are block diagonal, with one block per
space-delimited *chunk* of text. Each distinct chunk is then encoded and multiplied only once.
"""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm.arrays import (
    from_binary,
    batch_slices,
    runs,
    start_offsets,
    segment_sums,
    to_binary,
    to_lists,
)
from barloom.llm.incidence import Csr
from barloom.llm.tokenizer_files import Tokenizer

COUNT_FIELDS = ("n_a", "n_b", "n_groups", "n_links", "n_group_links")
DETAIL_TYPES = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "groups": "string",
    "links": "array<struct<a: int, b: int, shared: int>>",
    "group_links": "array<struct<a: int, b: int>>",
    "id_pairs": "map<long, int>",
}

_MULTIPLIED_BYTES = 256 << 10
_ASSEMBLED_BYTES = 1 << 20
_WHITE_SPACE = [char.encode() for char in map(chr, range(0x3001)) if char.isspace()]


def align(
    texts: pa.Array,
    tokenizer_a: Tokenizer,
    tokenizer_b: Tokenizer,
    details: Collection[str],
) -> Iterator[pa.StructArray]:
    """Yield the alignment counts and ``details`` of each binary text, in small batches."""
    split_at_spaces = tokenizer_a.splits_at_spaces and tokenizer_b.splits_at_spaces
    chunks, chunks_per_text = _split_into_chunks(texts, split_at_spaces)
    distinct_chunks = chunks.dictionary
    chunk_ids = np.asarray(chunks.indices)
    parts = list(
        batch_slices(np.asarray(pc.binary_length(distinct_chunks)), _MULTIPLIED_BYTES)
    ) or [slice(0)]
    alignments = pa.concat_batches(
        [
            _align_chunks(distinct_chunks[part], tokenizer_a, tokenizer_b, details)
            for part in parts
        ]
    )
    starts = start_offsets(chunks_per_text)
    for part in batch_slices(np.asarray(pc.binary_length(texts)), _ASSEMBLED_BYTES):
        batch_chunk_ids = chunk_ids[starts[part.start] :][: chunks_per_text[part].sum()]
        yield _merge_chunk_alignments(
            alignments, batch_chunk_ids, chunks_per_text[part], details
        )


def _split_into_chunks(
    texts: pa.Array, split_at_spaces: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Prepend a space to each non-empty text; return its chunks and the chunk count per text.

    If ``split_at_spaces`` is set, split before each interior space not preceded by whitespace.
    """
    prefixed = pc.binary_join_element_wise(b"", texts, b" ")
    data, sizes = from_binary(pc.if_else(pc.equal(texts, b""), texts, prefixed))
    stops = np.cumsum(sizes)
    is_chunk_start = np.zeros(len(data), bool)
    if split_at_spaces:
        space_offsets = np.flatnonzero(data == ord(" ")).astype(np.int32)
        is_chunk_start[space_offsets[~_follows_white_space(data, space_offsets)]] = True
    is_chunk_start[stops[sizes > 0] - 1] = False
    is_chunk_start[(stops - sizes)[sizes > 0]] = True
    starts = np.flatnonzero(is_chunk_start)
    chunks = to_binary(data, np.diff(starts, append=len(data))).dictionary_encode()
    return chunks, np.diff(np.searchsorted(starts, stops), prepend=0)


def _follows_white_space(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(offsets), bool)
    preceding_bytes = np.zeros(len(offsets), np.int32)
    for width in (1, 2, 3):
        preceding_bytes |= data.take(offsets - width, mode="clip").astype(
            np.int32
        ) << 8 * (width - 1)
        mask |= np.isin(
            preceding_bytes,
            [int.from_bytes(char) for char in _WHITE_SPACE if len(char) == width],
        )
    return mask


def _align_chunks(
    chunks: pa.Array,
    tokenizer_a: Tokenizer,
    tokenizer_b: Tokenizer,
    details: Collection[str],
) -> pa.RecordBatch:
    """Return one alignment row per chunk.

    A chunk that either tokenizer fails to round-trip has ``intact`` set to false and no tokens.
    """
    texts = [chunk.decode(errors="replace") for chunk in chunks.to_pylist()]
    encodings = [
        (tokenizer, *tokenizer.encode_spaced(texts))
        for tokenizer in (tokenizer_a, tokenizer_b)
    ]
    is_intact = np.ones(len(texts), bool)
    for tokenizer, ids, counts in encodings:
        decoded = pc.binary_join(to_lists(tokenizer.spellings.take(ids), counts), b"")
        is_intact &= np.asarray(pc.equal(decoded, chunks))

    def filter_intact(
        tokenizer: Tokenizer, ids: np.ndarray, counts: np.ndarray
    ) -> tuple:
        ids = ids[np.repeat(is_intact, counts)]
        return (
            ids,
            counts * is_intact,
            Csr.of_spans(from_binary(tokenizer.spellings)[1][ids]),
        )

    (a_ids, n_a, a_bytes), (b_ids, n_b, b_bytes) = (
        filter_intact(*encoding) for encoding in encodings
    )
    links = a_bytes @ b_bytes.transposed()

    a_ends = a_bytes.pointers[1:]
    b_ends = b_bytes.pointers[1:]
    is_group_end = np.isin(a_ends, b_ends)
    group_ends = a_ends[is_group_end]
    a_groups, b_groups = (
        Csr.of_members(np.searchsorted(group_ends, ends), len(group_ends))
        for ends in (a_ends, b_ends)
    )
    b_by_group = b_groups.transposed()

    columns = {
        "intact": is_intact,
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": segment_sums(is_group_end, n_a),
        "n_links": segment_sums(links.row_sizes, n_a),
        "n_group_links": segment_sums(b_by_group.row_sizes[a_groups.columns], n_a),
    }

    def format_groups() -> pa.Array:
        sides = (a_ids, a_groups.transposed()), (b_ids, b_by_group)
        id_lists = (
            to_lists(pa.array(ids).cast(pa.string()), matrix.row_sizes)
            for ids, matrix in sides
        )
        group_strings = pc.binary_join_element_wise(
            *(pc.binary_join(ids, ",") for ids in id_lists), "|"
        )
        return pc.binary_join(to_lists(group_strings, columns["n_groups"]), ";")

    def build_link_lists(product: Csr, **extra_fields: np.ndarray) -> pa.Array:
        counts = segment_sums(product.row_sizes, n_a)
        a = product.rows - np.repeat(start_offsets(n_a), counts)
        b = product.columns - np.repeat(start_offsets(n_b), counts)
        return to_lists(_integer_structs(a=a, b=b, **extra_fields), counts)

    def pack_id_pairs() -> pa.Array:
        return to_lists(
            a_ids[links.rows].astype(np.int64) << 32 | b_ids[links.columns],
            columns["n_links"],
        )

    builders = {
        "a_ids": lambda: to_lists(a_ids, n_a),
        "b_ids": lambda: to_lists(b_ids, n_b),
        "groups": format_groups,
        "links": lambda: build_link_lists(links, shared=links.values),
        "group_links": lambda: build_link_lists(a_groups @ b_by_group),
        "id_pairs": pack_id_pairs,
    }
    return pa.record_batch(columns | {name: builders[name]() for name in details})


def _merge_chunk_alignments(
    alignments: pa.RecordBatch,
    chunk_ids: np.ndarray,
    chunks_per_text: np.ndarray,
    details: Collection[str],
) -> pa.StructArray:
    """Merge chunk alignments into one row per text, left empty if any chunk is not ``intact``."""
    is_intact = (
        segment_sums(~np.asarray(alignments["intact"].take(chunk_ids)), chunks_per_text)
        == 0
    )
    chunks, chunks_per_text = (
        alignments.take(chunk_ids[np.repeat(is_intact, chunks_per_text)]),
        chunks_per_text * is_intact,
    )
    columns = {
        name: segment_sums(chunks[name].to_numpy(), chunks_per_text)
        for name in COUNT_FIELDS
    }

    def shift_link_positions(name: str) -> pa.Array:
        """Return the links with token positions relative to the text instead of the chunk."""
        entries = chunks[name].flatten()
        counts = chunks[f"n_{name}"].to_numpy()
        fields = {
            field.name: np.asarray(entries.field(field.name)) for field in entries.type
        }
        for side in "ab":
            chunk_offsets = start_offsets(chunks[f"n_{side}"].to_numpy())
            chunk_offsets -= np.repeat(
                start_offsets(columns[f"n_{side}"]), chunks_per_text
            )
            fields[side] = fields[side] + np.repeat(chunk_offsets, counts)
        return to_lists(_integer_structs(**fields), columns[f"n_{name}"])

    builders = {
        "a_ids": lambda: to_lists(chunks["a_ids"].flatten(), columns["n_a"]),
        "b_ids": lambda: to_lists(chunks["b_ids"].flatten(), columns["n_b"]),
        "groups": lambda: pc.binary_join(
            to_lists(chunks["groups"], chunks_per_text), ";"
        ),
        "links": lambda: shift_link_positions("links"),
        "group_links": lambda: shift_link_positions("group_links"),
        "id_pairs": lambda: _value_counts_per_row(
            chunks["id_pairs"].flatten(), columns["n_links"]
        ),
    }
    return pa.record_batch(
        columns | {name: builders[name]() for name in details}
    ).to_struct_array()


def _value_counts_per_row(values: pa.Array, row_sizes: np.ndarray) -> pa.MapArray:
    """Return a map from distinct value to count for each row of the flattened ``values``."""
    encoded = values.dictionary_encode()
    keys = np.sort(
        np.repeat(np.arange(len(row_sizes)) << 32, row_sizes)
        | np.asarray(encoded.indices)
    )
    run_starts, counts = runs(keys)
    offsets = np.searchsorted(
        keys[run_starts], np.arange(len(row_sizes) + 1) << 32
    ).astype(np.int32)
    distinct_values = encoded.dictionary.take(keys[run_starts] & 0xFFFFFFFF)
    return pa.MapArray.from_arrays(
        offsets, distinct_values, pa.array(counts.astype(np.int32))
    )


def _integer_structs(**fields: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [values.astype(np.int32) for values in fields.values()], list(fields)
    )
