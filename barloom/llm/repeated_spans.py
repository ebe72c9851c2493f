"""Deduplicate exact substrings across documents using longest previous factors (LPF).

A corpus-wide suffix array is too large for one task, so it is sharded. A suffix's *window* is its
first ``min_bytes`` bytes. Equal windows have the same anchor and therefore go to the same shard.

1. Documents are partitioned into blocks, and their anchors are aggregated to find those shared by
   multiple documents. Only those windows can be duplicates, so most of the text is never sorted.
2. Runs of windows with a shared anchor are shuffled to that anchor's shard.
3. Each shard sorts its suffixes. The nearest suffix on either side with a smaller document id gives
   the LPF, and a window whose LPF equals the window length is marked as a duplicate.
4. The marks are shuffled back to their source blocks and merged into spans.

A very frequent anchor would cause shard skew, so its suffixes are first sorted within each block.
Only those with no earlier match in the block are shuffled, partitioned by the hash of the whole
window. Hashes are used only for partitioning; every match is verified on the actual bytes.
"""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barloom.llm.anchors import anchor_runs, window_hashes
from barloom.llm.arrays import (
    batch_slices,
    positions_by_value,
    concat_ranges,
    runs,
    start_offsets,
    to_lists,
)
from barloom.llm.frames import text_bytes, unwrap_rows, wrap_rows
from barloom.llm.parcels import pack_messages, message_schema, unpack_messages
from barloom.llm.suffix_arrays import longest_previous_factors, suffix_order
from barloom.session import materialize_as_table

SPANS_TYPE = "array<struct<start: long, stop: long>>"

_UNIQUE, _SHARED, _COMMON = range(3)
_SHARDS_PER_BLOCK = 32
_MIN_BLOCK_BYTES = 1 << 18
# A run of windows: document id, text checksum, byte offset within the text and window count.
_RUN_FIELDS = {
    "doc_id": pa.int64(),
    "checksum": pa.int64(),
    "offset": pa.int32(),
    "windows": pa.int32(),
}
_REPORT_SCHEMA = message_schema(
    anchor=pa.int32(), windows=pa.int32(), several=pa.bool_()
)
_VERDICT_SCHEMA = message_schema(verdict=pa.int8())
# A mark flags a run for removal, either unconditionally or only if the window at offset
# ``condition`` in the same text is removed.
_MARK_SCHEMA = message_schema(**_RUN_FIELDS, condition=pa.int32())
# Holds either runs for a shard, with their bytes concatenated in ``text``, or block-local marks.
_SUFFIX_SCHEMA = pa.schema(
    [*_MARK_SCHEMA, ("shard", pa.list_(pa.int8())), ("text", pa.binary())]
)
_UNCONDITIONAL = -1


def remove_repeats(
    documents: DataFrame, min_bytes: int = 50, block_bytes: int = 8 << 20
) -> DataFrame:
    """Remove spans of at least ``min_bytes`` bytes that also occur in a document with a smaller id.

    Adds ``removed``, the maximal byte ranges removed from the UTF-8 text, and ``kept``, the
    remaining bytes. ``text`` is replaced by those bytes, minus any character split by a removal.
    Matches are computed on the original input and never cross document boundaries. Spans repeated
    only within one id are kept, so duplicate rows get identical results. Rows with a null id are
    excluded from matching, and null texts stay null.

    ``block_bytes`` is the amount of text a task holds at once and does not affect the result. A
    longer text is never split, so it must fit in a task's memory together with its suffixes.
    """
    if min_bytes < 2:
        raise ValueError("a repeat needs at least 2 bytes")
    doc_id = F.col("doc_id").cast("long")
    total_bytes, has_unique_ids = documents.agg(
        F.sum(F.octet_length("text")), F.count("*") == F.count_distinct(doc_id)
    ).first()
    # The checksum distinguishes texts that share an id. A constant 0 adds no shuffle cost.
    checksum = F.lit(0).cast("long") if has_unique_ids else F.xxhash64(text_bytes())
    texts = documents.where(doc_id.isNotNull() & (F.octet_length("text") >= min_bytes))
    texts = texts.select(doc_id, checksum.alias("checksum"), text_bytes().alias("text"))
    total_bytes = total_bytes or 1
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        ceil(total_bytes / block_bytes),
        min(4 * parallelism, ceil(total_bytes / _MIN_BLOCK_BYTES)),
    )
    steps = _Steps(min_bytes, num_blocks, block_bytes)
    spans = materialize_as_table(
        _find_repeated_spans(texts if has_unique_ids else texts.distinct(), steps),
        "spans",
    )

    keyed = wrap_rows(documents, doc_id=doc_id, checksum=checksum)
    affected_text = F.when(F.col("removed").isNotNull(), text_bytes("row.text"))
    deduplicated = F.arrow_udf(_remove_spans, "kept binary, text string")(
        affected_text, "removed"
    )
    return unwrap_rows(
        keyed.join(spans, ["doc_id", "checksum"], "left").withColumn(
            "cut", deduplicated
        ),
        text=F.coalesce("cut.text", "row.text"),
        removed=F.coalesce("removed", F.array().cast(SPANS_TYPE)),
        kept=F.coalesce("cut.kept", text_bytes("row.text")),
    )


def _find_repeated_spans(texts: DataFrame, steps: "_Steps") -> DataFrame:
    """Return ``doc_id``, ``checksum`` and ``removed`` ranges for each text with duplicate spans."""
    texts = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "checksum"), F.lit(steps.blocks))
    )
    reports = _apply_per_group(texts, "block", steps.report_anchors, _REPORT_SCHEMA)
    anchor_statuses = _apply_per_group(
        reports, "receiver", steps.judge_anchors, _VERDICT_SCHEMA
    )
    cogrouped = texts.groupBy("block").cogroup(anchor_statuses.groupBy("receiver"))
    suffixes = cogrouped.applyInArrow(
        lambda rows, messages: steps.send_suffixes(rows, messages),
        from_arrow_schema(_SUFFIX_SCHEMA),
    )
    marks = _apply_per_group(suffixes, "receiver", steps.mark_copies, _MARK_SCHEMA)
    marks = marks.withColumn(
        "receiver", F.greatest("receiver", F.bitwise_not("receiver"))
    )
    spans_schema = f"doc_id long, checksum long, removed {SPANS_TYPE}"
    return _apply_per_group(marks, "receiver", steps.merge_marks, spans_schema)


def _apply_per_group(
    df: DataFrame, key: str, func: Callable, schema: pa.Schema | str
) -> DataFrame:
    output_schema = schema if isinstance(schema, str) else from_arrow_schema(schema)
    # Wrap in a lambda: Spark checks the parameter count and would include a bound method's ``self``.
    return df.groupBy(key).applyInArrow(lambda group: func(group), output_schema)


class _Block:
    """One block's texts, concatenated in an order that is deterministic across task retries."""

    def __init__(self, rows: pa.Table, length: int):
        rows = rows.sort_by([("doc_id", "ascending"), ("checksum", "ascending")])
        texts = rows["text"].to_pylist()
        self.number = rows["block"][0].as_py()
        self.doc_id = rows["doc_id"].to_numpy()
        self.checksum = rows["checksum"].to_numpy()
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.bounds = np.cumsum([0, *map(len, texts)])
        self.runs = anchor_runs(self.data, self.bounds, length)

    def describe(
        self, starts: np.ndarray, n_windows: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the columns that identify these runs of windows across tasks."""
        text_idx = np.searchsorted(self.bounds, starts, "right") - 1
        columns = (
            self.doc_id[text_idx],
            self.checksum[text_idx],
            starts - self.bounds[text_idx],
            n_windows,
        )
        return dict(zip(_RUN_FIELDS, columns))


class _Steps:
    """Grouped-map functions for each stage. Every stage has as many groups as there are blocks."""

    def __init__(self, length: int, num_blocks: int, block_bytes: int):
        self.length, self.blocks = length, num_blocks
        self.shard_windows = max(1, block_bytes // _SHARDS_PER_BLOCK)

    def report_anchors(self, rows: pa.Table) -> pa.Table:
        """Emit each distinct anchor in a block with its window count and a multi-document flag."""
        block = _Block(rows, self.length)
        order = np.argsort(block.runs.anchor)
        anchor = block.runs.anchor[order]
        doc_id = block.doc_id[block.runs.text[order]]
        first, _ = runs(anchor)
        is_multi_doc = np.minimum.reduceat(doc_id, first) < np.maximum.reduceat(
            doc_id, first
        )
        n_windows = np.add.reduceat(block.runs.windows[order], first)
        # Range-partition on the anchor's high 32 bits and send only the low 32 bits.
        receivers = (anchor[first] >> 32) * self.blocks >> 32
        low_bits = anchor[first].astype(np.int32)
        return pack_messages(
            _REPORT_SCHEMA,
            block.number,
            receivers,
            anchor=low_bits,
            windows=n_windows,
            several=is_multi_doc,
        )

    def judge_anchors(self, reports: pa.Table) -> pa.Table:
        """Classify anchors as unique, shared or common, and reply to each block in report order."""
        senders, anchor, n_windows, is_multi_doc = unpack_messages(
            reports, "anchor", "windows", "several"
        )
        _, anchor_idx = np.unique(anchor, return_inverse=True)
        is_shared = np.bincount(anchor_idx, 1 + is_multi_doc) > 1
        is_common = np.bincount(anchor_idx, n_windows) > self.shard_windows / 4
        statuses = np.where(is_shared, np.where(is_common, _COMMON, _SHARED), _UNIQUE)[
            anchor_idx
        ]
        return pack_messages(
            _VERDICT_SCHEMA, reports["receiver"][0].as_py(), senders, verdict=statuses
        )

    def send_suffixes(self, rows: pa.Table, status_messages: pa.Table) -> pa.Table:
        """Emit the block's candidate windows, which may also occur in another document."""
        block = _Block(rows, self.length)
        anchor, start, n_windows, _ = block.runs
        senders, statuses = unpack_messages(status_messages, "verdict")
        statuses = statuses[np.argsort(senders, kind="stable")]
        run_status = statuses[np.unique(anchor, return_inverse=True)[1]]
        is_shared = run_status == _SHARED
        common_idx = np.flatnonzero(run_status == _COMMON)
        messages = [
            self._to_shards(
                block, anchor[is_shared], start[is_shared], n_windows[is_shared]
            )
        ]
        common_idx = common_idx[np.argsort(anchor[common_idx], kind="stable")]
        for batch in batch_slices(n_windows[common_idx], self.shard_windows):
            messages += self._sorted_locally(
                block, start[common_idx[batch]], n_windows[common_idx[batch]]
            )
        return pa.concat_tables(messages)

    def mark_copies(self, messages: pa.Table) -> pa.Table:
        """Mark runs of windows with a full-length LPF and route them back to their blocks."""
        if (receiver := messages["receiver"][0].as_py()) < 0:
            return messages.select(_MARK_SCHEMA.names)
        senders, shard, doc_id, checksum, offset, n_windows = unpack_messages(
            messages, "shard", *_RUN_FIELDS
        )
        data = np.frombuffer(b"".join(messages["text"].to_pylist()), np.uint8)
        start = start_offsets(n_windows + self.length - 1)
        duplicate_ranges = []
        for _, indices in positions_by_value(shard):
            is_duplicate = self._copied(
                data, start[indices], n_windows[indices], doc_id[indices]
            )
            duplicate_ranges.append(
                _consecutive_ranges(
                    concat_ranges(start[indices], n_windows[indices])[is_duplicate]
                )
            )
        first, counts = map(np.concatenate, zip(*duplicate_ranges))
        run_idx = np.searchsorted(start, first, "right") - 1
        columns = (
            doc_id[run_idx],
            checksum[run_idx],
            offset[run_idx] + first - start[run_idx],
            counts,
        )
        return pack_messages(
            _MARK_SCHEMA,
            receiver,
            senders[run_idx],
            **_build_marks(dict(zip(_RUN_FIELDS, columns)), _UNCONDITIONAL),
        )

    def merge_marks(self, marks: pa.Table) -> pa.Table:
        """Merge each text's marked windows into maximal byte ranges."""
        doc_id, checksum, start, n_windows = _confirmed_runs(
            *unpack_messages(marks, *_RUN_FIELDS, "condition")[1:]
        )
        stop = start + n_windows + self.length - 1
        text_key = np.repeat(*runs(doc_id, checksum)) << 32
        stop = np.maximum.accumulate(text_key + stop) - text_key
        first, count = runs(text_key, np.cumsum(start > np.roll(stop, 1)))
        spans = pa.StructArray.from_arrays(
            [start[first], stop[first + count - 1]], ["start", "stop"]
        )
        first_span, span_counts = runs(text_key[first])
        key_columns = {
            "doc_id": doc_id[first[first_span]],
            "checksum": checksum[first[first_span]],
        }
        return pa.table(key_columns | {"removed": to_lists(spans, span_counts)})

    def _to_shards(
        self,
        block: _Block,
        hashes: np.ndarray,
        start: np.ndarray,
        n_windows: np.ndarray,
    ) -> pa.Table:
        receivers, shard = np.divmod(
            hashes % (self.blocks * _SHARDS_PER_BLOCK), _SHARDS_PER_BLOCK
        )
        messages = pack_messages(
            _SUFFIX_SCHEMA,
            block.number,
            receivers,
            shard=shard,
            **block.describe(start, n_windows),
        )
        sizes = n_windows + self.length - 1
        texts = [
            block.data[concat_ranges(start[indices], sizes[indices])].tobytes()
            for _, indices in positions_by_value(receivers)
        ]
        return messages.drop_columns("text").append_column(
            "text", pa.array(texts, pa.binary())
        )

    def _to_home(self, block: _Block, marks: dict[str, np.ndarray]) -> pa.Table:
        """Address block-local marks to ``~block.number`` so they pass through to the merge."""
        return pack_messages(
            _SUFFIX_SCHEMA,
            block.number,
            np.full(len(marks["doc_id"]), ~block.number),
            **marks,
        )

    def _sorted_locally(
        self, block: _Block, start: np.ndarray, n_windows: np.ndarray
    ) -> Iterator[pa.Table]:
        """Send each window's first occurrence to its shard and mark the others locally."""
        is_duplicate = self._copied(
            block.data, start, n_windows, block.describe(start, n_windows)["doc_id"]
        )
        positions = concat_ranges(start, n_windows)
        duplicate_runs = block.describe(*_consecutive_ranges(positions[is_duplicate]))
        yield self._to_home(block, _build_marks(duplicate_runs, _UNCONDITIONAL))

        data, suffixes = self._gather(block.data, start, n_windows)
        positions = positions[~is_duplicate]
        suffixes = suffixes[~is_duplicate]
        order, lcp = suffix_order(data, suffixes, self.length)
        window_id = np.cumsum(lcp < self.length)
        order = order[np.lexsort((positions[order], window_id))]
        positions = positions[order]
        text_idx = np.searchsorted(block.bounds, positions, "right") - 1
        first, repeats = runs(window_id, text_idx)
        hashes = window_hashes(data, suffixes[order[first]], self.length)
        yield self._to_shards(block, hashes, positions[first], np.ones_like(first))

        # Repeats of a window within one text are removed only if its first occurrence is removed.
        first_position = np.repeat(positions[first], repeats)
        run_start, count = runs(
            first_position, np.cumsum(np.diff(positions, prepend=0) > self.length)
        )
        covered_ranges = (
            positions[run_start],
            positions[run_start + count - 1] - positions[run_start] + 1,
        )
        condition = first_position[run_start] - block.bounds[text_idx[run_start]]
        yield self._to_home(
            block, _build_marks(block.describe(*covered_ranges), condition)
        )

    def _copied(
        self,
        data: np.ndarray,
        start: np.ndarray,
        n_windows: np.ndarray,
        doc_id: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the windows that also occur in these runs with a smaller document id."""
        window_doc_ids = np.repeat(doc_id, n_windows)
        lpf = longest_previous_factors(
            *self._gather(data, start, n_windows), window_doc_ids, self.length
        )
        return lpf == self.length

    def _gather(
        self, data: np.ndarray, start: np.ndarray, n_windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of these runs and each window's offset within them."""
        sizes = n_windows + self.length - 1
        return data[concat_ranges(start, sizes)], concat_ranges(
            start_offsets(sizes), n_windows
        )


def _build_marks(
    run_columns: dict[str, np.ndarray], condition: np.ndarray | int
) -> dict[str, np.ndarray]:
    return run_columns | {
        "condition": np.broadcast_to(condition, len(run_columns["doc_id"]))
    }


def _confirmed_runs(*marks: np.ndarray) -> Iterator[np.ndarray]:
    """Return runs whose mark is unconditional or has its condition met, by text and offset."""
    order = np.lexsort(marks[2::-1])
    doc_id, checksum, start, n_windows, condition = (column[order] for column in marks)
    text_key = np.repeat(*runs(doc_id, checksum)) << 32
    is_unconditional = condition == _UNCONDITIONAL
    bounds = np.column_stack(
        [
            (text_key + start)[is_unconditional],
            (text_key + start + n_windows)[is_unconditional],
        ]
    ).ravel()
    is_confirmed = is_unconditional | (
        np.searchsorted(bounds, text_key + condition, "right") % 2 == 1
    )
    return (
        column[is_confirmed].astype(np.int64)
        for column in (doc_id, checksum, start, n_windows)
    )


def _consecutive_ranges(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each range of consecutive positions."""
    first, counts = runs(positions - np.arange(len(positions)))
    return positions[first], counts


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, spans: list[dict]) -> tuple[bytes, str]:
        bounds = [0, *(bound for span in spans for bound in span.values()), len(text)]
        segments = [text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])]
        return b"".join(segments), "".join(
            segment.decode(errors="ignore") for segment in segments
        )

    rows = zip(texts.to_pylist(), removed.to_pylist())
    return pa.array(
        (
            remove_from_text(text, spans) if spans else (None, None)
            for text, spans in rows
        ),
        pa.struct({"kept": pa.binary(), "text": pa.string()}),
    )
