"""Split a task's texts into pieces and deduplicate them, so each piece is processed only once."""

from collections import defaultdict
from collections.abc import Iterable
from itertools import count
from re import Pattern

import numpy as np

_SPLIT_CHUNK_SIZE = 1 << 20


def as_text(data: bytes) -> str:
    """Decode UTF-8 losslessly, so that ``as_bytes`` can restore even invalid bytes."""
    return data.decode("utf-8", "surrogateescape")


def as_bytes(text: str) -> bytes:
    """Encode text as UTF-8, reversing ``as_text``."""
    return text.encode("utf-8", "surrogateescape")


def split(pattern: Pattern, text: str) -> Iterable[str]:
    """Return all matches of ``pattern``, generating them lazily for very long texts."""
    if len(text) <= _SPLIT_CHUNK_SIZE and not pattern.groups:
        # Avoid the default of releasing and reacquiring the GIL for every match.
        return pattern.findall(text, concurrent=False)
    return (match[0] for match in pattern.finditer(text))


def factorize_pieces(
    texts: Iterable[Iterable[str]],
) -> tuple[list[str], list[np.ndarray]]:
    """Return the distinct pieces of the split texts, and each text as indices into that list."""
    piece_ids = defaultdict(count().__next__)
    encoded_texts = [
        np.fromiter(map(piece_ids.__getitem__, pieces), np.int32) for pieces in texts
    ]
    return list(piece_ids), encoded_texts
