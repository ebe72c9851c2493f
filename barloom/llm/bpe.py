"""Byte-level BPE encoding and decoding of whole documents, without a shuffle.

Each task pre-tokenizes a few megabytes of text at a time and merges each distinct pre-token once,
using the segment trees in ``merge_trees``. Special tokens are treated as ordinary text.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import from_lists, concat_ranges, start_offsets, to_lists
from barloom.llm.frames import unwrap_rows, wrap_rows
from barloom.llm.pieces import as_text, factorize_pieces, split
from barloom.llm.tasks import map_texts
from barloom.llm.vocabulary import Vocabulary


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``; null or empty text has no tokens.

    The ids are an array or, if ``packed``, little-endian 32-bit integers in one binary value, the
    format that training data loaders memory-map. ``round_trip`` also adds ``decoded`` in the same
    pass. Rows are encoded independently, including duplicates. A task needs memory for roughly 20
    times the size of a text.
    """
    fields = {"n_tokens": "long", "token_ids": "binary" if packed else "array<int>"}
    fields |= {"decoded": "binary"} if round_trip else {}

    def encode_batch(texts: list[bytes]) -> pa.Array:
        rows = _encode(texts, vocabulary)
        counts = np.array([len(ids) for ids in rows])
        id_lists = to_lists(np.concatenate(rows), counts)
        ids = (
            pa.array([ids.astype("<u4").tobytes() for ids in rows])
            if packed
            else id_lists
        )
        decoded = [_decode(id_lists, vocabulary)] if round_trip else []
        return pa.StructArray.from_arrays([counts, ids, *decoded], list(fields))

    encoded = map_texts(encode_batch, ", ".join(map(" ".join, fields.items())))
    return unwrap_rows(
        wrap_rows(documents, encoded=encoded),
        **{name: F.col("encoded")[name] for name in fields}
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode packed or unpacked ``token_ids`` into a binary ``decoded`` column.

    The result is null if the ids are null or truncated, or if any id is out of vocabulary.
    """

    def decode_batch(ids: pa.Array) -> pa.Array:
        return _decode(ids if pa.types.is_list(ids.type) else _unpack(ids), vocabulary)

    return encoded.withColumn(
        "decoded", F.arrow_udf(decode_batch, "binary")("token_ids")
    )


def _encode(texts: list[bytes], vocabulary: Vocabulary) -> list[np.ndarray]:
    pieces, piece_indices = factorize_pieces(
        split(vocabulary.pattern, as_text(text)) for text in texts
    )
    ids, counts = vocabulary.encode_pieces(pieces)
    starts = start_offsets(counts)
    return [
        ids[concat_ranges(starts[indices], counts[indices])]
        for indices in piece_indices
    ]


def _decode(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    ids = id_lists.flatten()
    in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(vocabulary.tokens)))
    tokens = to_lists(
        vocabulary.tokens.take(pc.if_else(in_vocab, ids, None)), from_lists(id_lists)[1]
    )
    return pc.if_else(id_lists.is_valid(), pc.binary_join(tokens, b""), None)


def _unpack(packed: pa.Array) -> pa.ListArray:
    rows = [
        None if data is None or len(data) % 4 else np.frombuffer(data, "<u4")
        for data in packed.to_pylist()
    ]
    return pa.array(rows, pa.list_(pa.uint32()))
