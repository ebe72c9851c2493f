"""Content digests for validating formatted conversations against their source turns."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barloom.llm.chat_template import Template
from barloom.llm.chat_windows import parse_windows

_TEXT_FIELDS = ("turns", "loss")
_SUM_FIELDS = ("n_turns", "loss_chars", "formatted_chars", "n_windows", "n_tokens")
# Each row is a window with its raw text or, if ``hashed``, a whole conversation with its digests.
_PARTS_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "first_turn": pa.int64(), "hashed": pa.bool_()}
    | dict.fromkeys(_TEXT_FIELDS, pa.binary())
    | dict.fromkeys(_SUM_FIELDS, pa.int64())
)
_BATCH_ROWS = 10_000


def digest_conversations(
    windows: DataFrame, template: Template = Template()
) -> DataFrame:
    """Return one digest row per conversation, parsed solely from the text of its windows.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed, and
    ``loss_sha256`` covers all targets in order. Repeated turns count only towards
    ``formatted_chars`` and ``n_tokens``.

    Windows may arrive in any order. A conversation whose windows are still contiguous and in order
    is hashed map-side, so its text is not shuffled. Partial SHA-256 digests cannot be merged, so
    any other conversation is streamed in order through one task, without buffering all its windows.
    """
    lines = F.transform(
        "new_turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed = parse_windows(windows, template).select(
        "conv_id",
        "first_turn",
        "is_last",
        F.array_join(lines, "").cast("binary").alias("turns"),
        F.array_join("targets", "").alias("loss"),
        F.size("new_turns").alias("n_turns"),
        F.length("text").alias("formatted_chars"),
        F.lit(1).alias("n_windows"),
        F.size("token_ids").alias("n_tokens"),
    )
    parsed = parsed.withColumns(
        {"loss_chars": F.length("loss"), "loss": F.col("loss").cast("binary")}
    )
    schema = from_arrow_schema(_PARTS_SCHEMA)
    parts = parsed.mapInArrow(_hash_complete_conversations, schema).repartition(
        "conv_id"
    )
    hashed = parts.sortWithinPartitions("conv_id", "first_turn").mapInArrow(
        _hash_remaining_conversations, schema
    )
    turns_hash, loss_hash = (
        F.lower(F.hex(name)).alias(f"{name}_sha256") for name in _TEXT_FIELDS
    )
    return hashed.select(
        "conv_id",
        "n_turns",
        turns_hash,
        "loss_chars",
        loss_hash,
        "formatted_chars",
        "n_windows",
        "n_tokens",
    )


def _hash_complete_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = []
        for conv_id, group in groupby(batch.to_pylist(), itemgetter("conv_id")):
            windows = list(group)
            parts += (
                [_digest(conv_id, windows)]
                if _is_complete_conversation(windows)
                else windows
            )
        yield pa.RecordBatch.from_pylist(parts, _PARTS_SCHEMA)


def _hash_remaining_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (_digest(*group) for group in groupby(parts, itemgetter("conv_id")))
    while rows := list(islice(digests, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(rows, _PARTS_SCHEMA)


def _is_complete_conversation(windows: list[dict]) -> bool:
    """Return whether the windows cover the conversation contiguously from first turn to last."""
    starts = accumulate((window["n_turns"] for window in windows), initial=0)
    return windows[-1]["is_last"] and all(
        w["first_turn"] == start for w, start in zip(windows, starts)
    )


def _digest(conv_id: int | None, parts: Iterable[dict]) -> dict:
    sums = dict.fromkeys(_SUM_FIELDS, 0)
    hashers = {name: hashlib.sha256() for name in _TEXT_FIELDS}
    for part in parts:
        if part.get("hashed"):
            return part
        for name in sums:
            sums[name] += part[name]
        for name, hasher in hashers.items():
            hasher.update(part[name])
    digests = {name: hasher.digest() for name, hasher in hashers.items()}
    return {"conv_id": conv_id, "hashed": True} | sums | digests
