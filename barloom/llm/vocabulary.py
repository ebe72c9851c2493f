"""A byte-level BPE vocabulary with batched encoding of pre-tokens."""

import base64
import os
from collections.abc import Mapping
from re import Pattern

import numpy as np
import pandas as pd
import pyarrow as pa
import regex

from barloom.llm.arrays import (
    batch_slices,
    positions_by_value,
    concat_ranges,
    start_offsets,
)
from barloom.llm.merge_trees import NO_RANK, PADDING, merge_piece, merge_rows
from barloom.llm.pieces import as_bytes

# GPT-2 pre-tokenization: contractions, then letters, digits or symbols after an optional space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code point ranges of the letters and numbers added after Unicode 16.
_POST_UNICODE_16_RANGES = {
    r"\p{L}": """558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
        107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8
        16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191
        191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
        1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
        2CEA2-2CEAD 323B0-33479 3D000-3FC3F""",
    r"\p{N}": "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6",
}

_MIN_VECTORIZED_BATCH_SIZE = 24
_CACHED_BYTES = 1 << 15


def compile_split_pattern(pattern: str) -> Pattern:
    """Compile the pattern with letters and numbers restricted to Unicode 16, matching tiktoken.

    The ``regex`` package also recognizes newer characters, which would produce different token ids.
    """
    for category, hex_ranges in _POST_UNICODE_16_RANGES.items():
        excluded = regex.sub(
            r"(\w+)\s*", lambda match: chr(int(match[1], 16)), hex_ranges
        )
        # The single enclosing range lets common scripts skip the checks against each narrow range.
        pattern = pattern.replace(
            category, f"[{category}--[[{excluded[0]}-{excluded[-1]}]&&[{excluded}]]]"
        )
    return regex.compile(pattern, regex.VERSION1)


class Vocabulary:
    """BPE tokens, their ranks (which are also their ids) and the pre-tokenization pattern."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = dict(ranks)
        self.pattern = compile_split_pattern(pattern)
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs = pd.Index([pair for pair, _ in merges], np.int64)
        # The index returns -1 for a pair with no merge, which selects the trailing NO_RANK sentinel.
        self._merged = np.array([*(rank for _, rank in merges), NO_RANK])

    @classmethod
    def read(
        cls, filename: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file of base64 tokens and ranks from ``directory`` (default ``$TOKENIZER_DIR``)."""
        with open(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], filename), "rb"
        ) as lines:
            entries = [line.split() for line in lines if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode_pieces(self, pre_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pre-tokens and the token count of each.

        A pre-token in the vocabulary maps directly to its id, even if merges would not produce it.
        """
        pieces = list(map(as_bytes, pre_tokens))
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = start_offsets(lengths)
        exact_match_ids = np.array(
            [self.ranks.get(piece, PADDING) for piece in pieces], np.int64
        )
        byte_ids = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ids = np.full(len(byte_ids), PADDING, np.int32)
        ids[starts] = exact_match_ids
        unmatched = np.flatnonzero(exact_match_ids == PADDING)
        for levels, bucket in positions_by_value(np.frexp(lengths[unmatched])[1]):
            for batch in batch_slices(np.full(len(bucket), 1 << levels), _CACHED_BYTES):
                rows = unmatched[bucket[batch]]
                if len(rows) >= _MIN_VECTORIZED_BATCH_SIZE:
                    positions = concat_ranges(starts[rows], lengths[rows])
                    ids[positions] = self._merge_in_step(
                        byte_ids[positions], lengths[rows], 1 << levels
                    )
                    continue
                for row in rows:
                    merged = merge_piece(pieces[row], self.ranks)
                    ids[starts[row] : starts[row] + len(merged)] = merged
        token_positions = np.flatnonzero(ids != PADDING)
        return ids[token_positions], np.diff(
            np.searchsorted(token_positions, starts), append=len(token_positions)
        )

    def _merge_in_step(
        self, byte_ids: np.ndarray, lengths: np.ndarray, padded_length: int
    ) -> np.ndarray:
        valid_mask = np.arange(padded_length) < lengths[:, None]
        rows = np.full(valid_mask.shape, PADDING)
        rows[valid_mask] = byte_ids
        return merge_rows(rows, self._pair_ranks)[valid_mask]

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        return self._merged[self._pairs.get_indexer(pairs.ravel())].reshape(pairs.shape)
