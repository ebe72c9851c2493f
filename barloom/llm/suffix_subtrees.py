"""Executor-side phrase counting: group suffixes by their next word and build suffix subtrees.

A *branch* represents the occurrences of one word ``prefix`` in one batch of text. ``total`` is the
occurrence count, and ``tails`` has one line for each occurrence with a continuation: the words that
follow it within its segment, truncated to the depth of the tree.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm.arrays import from_binary, concat_ranges, runs, to_binary, to_lists

BRANCH_SCHEMA = "lang string, prefix binary, total long, tails binary"
COUNT_SCHEMA = "lang string, prefix binary, total long"

# Both sets of bytes delimit words; BREAKS also end a segment (a "piece").
SPACES, BREAKS = b" \t", b".,;:!?\n\v\f\r"
_LETTER, _SPACE, _BREAK = range(3)
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(SPACES)], _BYTE_CLASSES[list(BREAKS)] = _SPACE, _BREAK
_NO_WORD = -1


class _Words:
    """Flat per-word arrays: dictionary id, text index and number of words left in the segment."""

    def __init__(self, texts: pa.Array):
        data, text_sizes = from_binary(_concat_binary(texts, b"\n"))
        byte_classes = _BYTE_CLASSES[data]
        is_letter = byte_classes == _LETTER
        starts, stops = (
            np.flatnonzero(np.diff(is_letter, prepend=False)).reshape(-1, 2).T
        )
        encoded = to_binary(data[is_letter], stops - starts).dictionary_encode()
        self.spellings = encoded.dictionary
        self.numbers = np.asarray(encoded.indices)

        piece_stops = np.searchsorted(starts, np.flatnonzero(byte_classes == _BREAK))
        lengths = np.diff(piece_stops, prepend=0)
        self.piece_starts = (piece_stops - lengths)[lengths > 0]
        self.following = np.repeat(piece_stops - 1, lengths) - np.arange(len(starts))
        words_per_text = np.diff(
            np.searchsorted(starts, np.cumsum(text_sizes)), prepend=0
        )
        self.texts = np.repeat(
            np.arange(len(text_sizes), dtype=np.int32), words_per_text
        )


def first_branches(texts: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    """Group the suffixes of ``text``, truncated to ``depth`` words, by ``lang`` and first word."""
    words = _Words(pc.ascii_lower(texts["text"].view(pa.string())).view(pa.binary()))
    languages = texts["lang"].dictionary_encode()
    heads = np.arange(len(words.numbers))
    parents, *branches = _build_child_branches(
        words, heads, np.asarray(languages.indices), depth - 1
    )
    return _to_record_batch(
        BRANCH_SCHEMA, languages.dictionary.take(parents), *branches
    )


def longer_branches(branches: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    """Extend each prefix by one word, dropping occurrences that have no continuation."""
    words, (first_rows, prefix_ids) = _Words(branches["tails"]), _factorize_prefixes(
        branches
    )
    parents, next_words, *rest = _build_child_branches(
        words, words.piece_starts, prefix_ids, depth
    )
    parents = branches.select(["lang", "prefix"]).take(first_rows[parents])
    return _to_record_batch(
        BRANCH_SCHEMA,
        parents["lang"],
        _concat_binary(parents["prefix"], b" ", next_words),
        *rest
    )


def subtree_counts(group: pa.Table, min_count: int) -> pa.Table:
    """Count the phrases that start with a group's prefixes and occur at least ``min_count`` times.

    Sorting the tails orders the leaves of each prefix's subtree from left to right. A node is a run
    of leaves that share a path down to its depth, and its count is the sum of their totals.
    """
    (branches,) = group.combine_chunks().to_batches()
    first_rows, prefix_ids = _factorize_prefixes(branches)
    prefixes = branches.select(["lang", "prefix"]).take(first_rows)
    totals = np.zeros(len(first_rows), np.int64)
    np.add.at(totals, prefix_ids, branches["total"].to_numpy())
    is_frequent = totals >= min_count
    results = [
        _to_record_batch(
            COUNT_SCHEMA, *prefixes.filter(is_frequent).columns, totals[is_frequent]
        )
    ]

    words = _Words(branches["tails"].filter(is_frequent[prefix_ids]))
    starts = words.piece_starts
    n_following = words.following[starts]
    path = [prefix_ids[is_frequent[prefix_ids]][words.texts[starts]]]
    for level in range(n_following.max(initial=-1) + 1):
        word_ids = words.numbers.take(starts + level, mode="clip")
        path.append(np.where(n_following >= level, word_ids, _NO_WORD))
    order = _tree_sort_order(path)
    leaves, leaf_totals = runs(*(level[order] for level in path))
    path = [level[order[leaves]] for level in path]

    for depth in range(2, len(path) + 1):
        nodes, _ = runs(*path[:depth])
        counts = np.add.reduceat(leaf_totals, nodes)
        keep_mask = (counts >= min_count) & (path[depth - 1][nodes] != _NO_WORD)
        root, *edges = (level[nodes[keep_mask]] for level in path[:depth])
        lang, prefix = prefixes.take(root).columns
        phrases = pc.binary_join_element_wise(
            prefix, *map(words.spellings.take, edges), b" "
        )
        results.append(_to_record_batch(COUNT_SCHEMA, lang, phrases, counts[keep_mask]))
    return pa.Table.from_batches([pa.concat_batches(results)])


def _build_child_branches(
    words: _Words, heads: np.ndarray, parent_ids: np.ndarray, max_tail_words: int
) -> tuple:
    """Group the words at ``heads`` by parent and word; return parents, words, totals and tails."""
    keys = parent_ids[words.texts[heads]].astype(np.int64) << 32 | words.numbers[heads]
    order = np.argsort(keys, kind="stable")
    heads, keys = heads[order], keys[order]
    run_starts, totals = runs(keys)

    tail_lengths = np.minimum(words.following[heads], max_tail_words)
    tail_ends = np.cumsum(tail_lengths)
    delimited_words = pa.concat_arrays(
        [_concat_binary(words.spellings, sep) for sep in (b" ", b"\n")]
    )
    tail_word_ids = words.numbers[concat_ranges(heads + 1, tail_lengths)]
    tail_word_ids[tail_ends[tail_lengths > 0] - 1] += len(words.spellings)
    words_per_branch = np.diff(tail_ends[run_starts + totals - 1], prepend=0)
    tails = pc.binary_join(
        to_lists(delimited_words.take(tail_word_ids), words_per_branch), b""
    )
    return (
        keys[run_starts] >> 32,
        words.spellings.take(words.numbers[heads[run_starts]]),
        totals,
        tails,
    )


def _factorize_prefixes(branches: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row index of each distinct (lang, prefix) pair, and each row's pair id."""
    lang, prefix = (
        np.asarray(branches[n].dictionary_encode().indices) for n in ("lang", "prefix")
    )
    return np.unique(
        lang.astype(np.int64) << 32 | prefix, return_index=True, return_inverse=True
    )[1:]


def _tree_sort_order(path: list[np.ndarray]) -> np.ndarray:
    """Argsort the paths lexicographically, packing two levels per sort key to halve the passes."""
    levels = [*path, 0] if len(path) % 2 else path
    keys = [
        upper.astype(np.int64) << 32 | lower + 1
        for upper, lower in zip(levels[::2], levels[1::2])
    ]
    return np.lexsort(keys[::-1])


def _concat_binary(*parts: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def _to_record_batch(schema: str, *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns), [field.split()[0] for field in schema.split(", ")]
    )
