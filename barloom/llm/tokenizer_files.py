"""Tokenizers of other libraries behind one interface: the ids of texts, and the bytes of each id.

A tokenizer travels to the tasks as the content of its file, so only the submitting machine needs
that. Special tokens are never added, and their strings in a text are plain text.
"""

import json
import os
import re
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

_PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


class Tokenizer(Protocol):
    """``spellings`` holds the bytes of each id.

    ``splits_at_spaces`` promises that a text gives the same tokens when it is cut before a space
    that follows something other than white space.
    """

    spellings: pa.Array
    splits_at_spaces: bool

    def encode_spaced(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts that begin with a space, laid end to end, and how many each text has."""


class ByteLevelTokenizer:
    """A byte-level tokenizer in the JSON format of the ``tokenizers`` library."""

    def __init__(self, definition: str):
        self._definition = definition
        settings = json.loads(definition)
        splitter = settings["pre_tokenizer"] or {}
        self.splits_at_spaces = (
            splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not settings["normalizer"]
            and all(token["special"] for token in settings["added_tokens"])
        )
        ids = tokenizers.Tokenizer.from_str(definition).get_vocab()
        spellings = [b""] * (max(ids.values()) + 1)
        byte_of = _unicode_to_bytes()
        for token, number in ids.items():
            spellings[number] = b"".join(
                byte_of.get(sign) or sign.encode() for sign in token
            )
        self.spellings = pa.array(spellings, pa.binary())

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "ByteLevelTokenizer":
        """From a file in ``folder``, by default ``$TOKENIZER_DIR``."""
        return cls(_read_file(name, folder).decode())

    def encode_spaced(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """See :class:`Tokenizer`."""
        encoded = self._engine.encode_batch_fast(texts, add_special_tokens=False)
        return _flatten_ids([encoding.ids for encoding in encoded])

    @cached_property
    def _engine(self) -> tokenizers.Tokenizer:
        # A task owns one core, and the library would start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        engine = tokenizers.Tokenizer.from_str(self._definition)
        engine.encode_special_tokens = True
        engine.no_truncation()
        engine.no_padding()
        return engine

    def __getstate__(self) -> dict:
        """A pickled engine would forget to read special tokens as text."""
        return {name: value for name, value in vars(self).items() if name != "_engine"}


class PieceTokenizer:
    """A SentencePiece model that puts a space before every text by itself."""

    def __init__(self, model: bytes):
        self._engine = engine = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [engine.id_to_piece(number) for number in range(len(engine))]

        def spelling(number: int, piece: str) -> bytes:
            if engine.is_byte(number):
                return bytes.fromhex(piece[3:-1])
            return piece.replace(_PIECE_SPACE, " ").encode()

        self.spellings = pa.array(
            map(spelling, range(len(pieces)), pieces), pa.binary()
        )
        inner_space = re.compile(f"[^{_PIECE_SPACE}]{_PIECE_SPACE}")
        self.splits_at_spaces = not any(map(inner_space.search, pieces))

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "PieceTokenizer":
        """From a file in ``folder``, by default ``$TOKENIZER_DIR``."""
        return cls(_read_file(name, folder))

    def encode_spaced(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """See :class:`Tokenizer`."""
        return _flatten_ids(
            self._engine.encode([text[1:] for text in texts], num_threads=1)
        )


def _read_file(name: str, folder: str | None) -> bytes:
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def _unicode_to_bytes() -> dict[str, bytes]:
    """A byte that prints in Latin-1 stands for itself. The others take code points from 256."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    hidden = [byte for byte in range(256) if byte not in visible]
    stand_ins = [*zip(visible, visible), *enumerate(hidden, 256)]
    return {chr(point): bytes([byte]) for point, byte in stand_ins}


def _flatten_ids(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.int32, counts.sum()), counts
