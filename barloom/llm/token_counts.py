"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document has a segment tree whose leaves are short runs of pre-tokens. A node stores the
character and token counts of its subtree, so the root gives the total and any offset can be found
by descending the tree. After an edit, the text is re-split from a leaf boundary before the edit
until the split realigns with an existing boundary after it. Only those pre-tokens are re-encoded,
and only their leaves and ancestors are updated.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import from_lists, batch_slices
from barloom.llm.frames import text_bytes, unwrap_rows, wrap_rows
from barloom.llm.pieces import as_bytes, as_text, factorize_pieces, split
from barloom.llm.tasks import BATCH_BYTES, map_texts
from barloom.llm.vocabulary import Vocabulary

EDITS_TYPE = "array<struct<start: long, deleted: long, inserted: string>>"

_TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"
_ARROW_TREE_TYPE = pa.struct(
    {"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}
)
_LEAF_PIECES, _FULL_LEAF_PIECES = 16, 64


def count_tokens(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens`` (0 for a null text) and the ``token_tree`` required by ``apply_edits``.

    Rows are counted independently, including duplicates. A text needs about 20 times its size in
    task memory.
    """

    def build_trees(texts: list[bytes]) -> pa.Array:
        return pa.array(_build_token_trees(texts, vocabulary), _ARROW_TREE_TYPE)

    indexed_df = documents_df.withColumn(
        "token_tree", map_texts(build_trees, _TREE_TYPE)
    )
    return _with_root_count(indexed_df)


def apply_edits(
    counted_df: DataFrame, vocabulary: Vocabulary, lookahead: int = 3
) -> DataFrame:
    """Apply each row's ``edits`` to its ``text``, ``token_tree`` and ``n_tokens``.

    ``counted_df`` is the output of ``count_tokens`` or of this function, plus an ``edits`` column
    of type ``EDITS_TYPE``. Edits apply in order, each to the result of the previous one:
    ``deleted`` characters at offset ``start`` are replaced with ``inserted``. Ranges are clipped to
    the text. An edit with a null start is skipped, and other nulls mean nothing is deleted or
    inserted; a null text stays null unless an edit applies. Adds ``n_reencoded``, the number of
    re-encoded characters. A null tree is built before the row's first edit; if the row has no
    edits, its count is null.

    ``lookahead`` must cover how far the split pattern looks past the end of a match, and the
    pattern must not use lookbehind. Both hold for the default pattern.
    """
    result_type = pa.struct(
        {"text": pa.binary(), "tree": _ARROW_TREE_TYPE, "reencoded": pa.int64()}
    )

    def create_buffer(text: bytes, tree: list[list[int]]) -> _EditBuffer:
        if not all(tree):
            tree = [
                list(map(int, nodes))
                for nodes in _build_token_trees([text], vocabulary)[0]
            ]
        return _EditBuffer(as_text(text), *tree)

    def edit_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, trees, edits in batches:
            for part in batch_slices(
                np.asarray(pc.binary_length(texts).fill_null(0)), BATCH_BYTES
            ):
                rows = zip(
                    texts[part].to_pylist(), *map(_as_lists, trees[part].flatten())
                )
                buffers = [
                    None if text is None else create_buffer(text, tree)
                    for text, *tree in rows
                ]
                _apply_edits_in_rounds(
                    zip(buffers, edits[part].to_pylist()), vocabulary, lookahead
                )
                yield pa.array(
                    [buffer and buffer.result() for buffer in buffers], result_type
                )

    edits = F.filter(
        F.col("edits").cast(EDITS_TYPE), lambda edit: edit["start"].isNotNull()
    )
    # Send the text and tree to Python only for rows that have edits.
    input_cols = (text_bytes(), F.col("token_tree"), edits)
    edit_result = F.arrow_udf(
        edit_batches, f"text binary, tree {_TREE_TYPE}, reencoded long"
    )(*(F.when(F.size(edits) > 0, column) for column in input_cols))
    updated_df = unwrap_rows(
        wrap_rows(counted_df, revised=edit_result),
        text=F.coalesce(F.col("revised.text").cast("string"), "row.text"),
        token_tree=F.coalesce("revised.tree", "row.token_tree"),
        n_reencoded=F.coalesce("revised.reencoded", F.lit(0)),
    )
    return _with_root_count(updated_df).drop("edits")


@dataclass
class _EditBuffer:
    """A mutable text and its trees. Node 1 is the root; ``n`` has children ``2n``, ``2n + 1``."""

    text: str
    chars: list[int]
    tokens: list[int]
    reencoded: int = 0

    def splice(
        self, edit: dict, vocabulary: Vocabulary, lookahead: int
    ) -> tuple[range, list[str]]:
        """Apply an edit to the text and return the stale leaves and their new pre-tokens."""
        start = min(max(edit["start"], 0), len(self.text))
        stop = min(start + max(edit["deleted"] or 0, 0), len(self.text))
        inserted = edit["inserted"] or ""
        first_leaf, span_start = self._leaf_at(start - lookahead)
        last_leaf, span_end = self._leaf_at(stop)
        span_end += self.chars[last_leaf] + len(inserted) - (stop - start)
        self.text = self.text[:start] + inserted + self.text[stop:]
        pieces = []
        for match in vocabulary.pattern.finditer(self.text, span_start):
            pieces.append(match[0])
            while span_end < match.end():
                last_leaf += 1
                span_end += self.chars[last_leaf]
            if span_end == match.end():
                break
        self.reencoded += span_end - span_start
        return range(first_leaf, last_leaf + 1), pieces

    def refill(
        self, stale_leaves: range, char_counts: np.ndarray, token_counts: np.ndarray
    ) -> None:
        """Distribute pre-token sizes across the stale leaves, rebuilding the trees on overflow."""
        pieces_per_leaf = max(1, -(-len(char_counts) // len(stale_leaves)))
        for tree, sizes in ((self.chars, char_counts), (self.tokens, token_counts)):
            if pieces_per_leaf > _FULL_LEAF_PIECES:
                before = tree[len(tree) // 2 : stale_leaves.start]
                after = tree[stale_leaves.stop :]
                tree[:] = _build_sum_tree(
                    before + _leaf_sums(sizes, _LEAF_PIECES) + after
                )
                continue
            for node, value in zip_longest(
                stale_leaves, _leaf_sums(sizes, pieces_per_leaf), fillvalue=0
            ):
                delta = value - tree[node]
                while node and delta:
                    tree[node] += delta
                    node >>= 1

    def result(self) -> tuple:
        return as_bytes(self.text), (self.chars, self.tokens), self.reencoded

    def _leaf_at(self, offset: int) -> tuple[int, int]:
        """Return the leaf containing ``offset`` (clipped to the text) and its start offset."""
        offset = min(max(offset, 0), len(self.text) - 1)
        node, node_start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if offset >= node_start + self.chars[node]:
                node, node_start = node + 1, node_start + self.chars[node]
        return node, node_start


def _build_token_trees(texts: list[bytes], vocabulary: Vocabulary) -> list[tuple]:
    pieces = (split(vocabulary.pattern, as_text(text)) for text in texts)
    return [
        tuple(_build_sum_tree(_leaf_sums(counts, _LEAF_PIECES)) for counts in sizes)
        for sizes in _piece_sizes(pieces, vocabulary)
    ]


def _apply_edits_in_rounds(
    buffer_edits: Iterable[tuple], vocabulary: Vocabulary, lookahead: int
) -> None:
    """Apply one edit per buffer in each round, encoding the round's pre-tokens as one batch."""
    pending = [(buffer, edits) for buffer, edits in buffer_edits if edits]
    edit_index = 0
    while pending:
        stale_leaves, pieces = zip(
            *(
                buffer.splice(edits[edit_index], vocabulary, lookahead)
                for buffer, edits in pending
            )
        )
        for (buffer, _), leaves, sizes in zip(
            pending, stale_leaves, _piece_sizes(pieces, vocabulary)
        ):
            buffer.refill(leaves, *sizes)
        edit_index += 1
        pending = [
            (buffer, edits) for buffer, edits in pending if len(edits) > edit_index
        ]


def _piece_sizes(
    split_texts: Iterable[Iterable[str]], vocabulary: Vocabulary
) -> Iterator[tuple]:
    """For each split text, yield the character and token counts of its pre-tokens."""
    pieces, ids_per_text = factorize_pieces(split_texts)
    char_counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
    _, token_counts = vocabulary.encode_pieces(pieces)
    return (
        (char_counts[piece_ids], token_counts[piece_ids]) for piece_ids in ids_per_text
    )


def _leaf_sums(sizes: np.ndarray, pieces_per_leaf: int) -> list[int]:
    return np.add.reduceat(sizes, np.arange(0, len(sizes), pieces_per_leaf)).tolist()


def _build_sum_tree(leaves: list[int]) -> list[int]:
    """Build an array-backed sum tree over the nonzero leaves, padded to a power of two."""
    level = [leaf for leaf in leaves if leaf] or [0]
    tree = level = level + [0] * ((1 << (len(level) - 1).bit_length()) - len(level))
    while len(level) > 1:
        level = [left + right for left, right in zip(level[::2], level[1::2])]
        tree = level + tree
    return [0, *tree]


def _as_lists(column: pa.ListArray) -> list[list[int]]:
    """Convert to lists, much faster than ``to_pylist``, which creates an Arrow scalar per node."""
    nodes, counts = from_lists(column)
    return [row_nodes.tolist() for row_nodes in np.split(nodes, np.cumsum(counts)[:-1])]


def _with_root_count(df: DataFrame) -> DataFrame:
    return df.withColumn("n_tokens", F.col("token_tree.tokens")[1].cast("long"))
