"""Split conversations into training windows of whole turns that fit a token budget.

Prefix sums of the per-turn token counts determine where a window ends and how much history the
next one repeats. Every window starts with the system turn. Each assistant response is a training
target only in the first window that contains it.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barloom.llm.arrays import concat_ranges, runs, start_offsets
from barloom.llm.chat_template import ASSISTANT, SYSTEM, Template
from barloom.llm.pieces import factorize_pieces, split
from barloom.llm.tasks import map_groups
from barloom.llm.vocabulary import Vocabulary
from barloom.operators.skew import join_lookup_table
from barloom.session import materialize_as_table

_CONVERSATION_KEYS = ["id", "unnamed"]
_SECTION_KEYS = [*_CONVERSATION_KEYS, "section"]
_TURN_PARTS = ("opening", "body", "closing")
_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "n_repeated": pa.int32(),
        "is_last": pa.bool_(),
        "over_budget": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "length": pa.int32()})),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)


class WindowSpan(NamedTuple):
    """Turn indices of a window: ``[history, start)`` is repeated and ``[start, stop)`` is new."""

    history: int
    start: int
    stop: int


@dataclass(frozen=True)
class WindowBudget:
    """Limits on window size (``max_tokens``) and overlap (``history_turns``, ``history_tokens``).

    A new window also starts every ``section_turns`` turns, so that a very long conversation can be
    split across tasks.
    """

    max_tokens: int = 2_048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 1_024

    def __post_init__(self):
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError("a section must have more turns than a window repeats")

    def spans(
        self, token_counts: Sequence[int], start: int, has_system: bool
    ) -> Iterator[WindowSpan]:
        """Yield the longest windows that fit from turn ``start`` on, given per-turn token counts.

        History is trimmed to make room for the first new turn, which is included even if it still
        exceeds the budget.
        """
        prefix_sums = [0, *accumulate(token_counts)]
        while start < len(token_counts):
            capacity = self.max_tokens - (
                token_counts[0] if has_system and start else 0
            )
            history_budget = min(self.history_tokens, capacity - token_counts[start])
            earliest = bisect_left(prefix_sums, prefix_sums[start] - history_budget)
            history = min(
                start, max(earliest, start - self.history_turns, int(has_system))
            )
            min_stop = min(max(start, has_system) + 1, len(token_counts))
            stop = max(
                min_stop, bisect_right(prefix_sums, prefix_sums[history] + capacity) - 1
            )
            yield WindowSpan(history, start, stop)
            start = stop


def format_conversations(
    conversations: DataFrame,
    vocabulary: Vocabulary,
    budget: WindowBudget = WindowBudget(),
    template: Template = Template(),
    learn_to_stop: bool = False,
) -> DataFrame:
    """Convert conversations with one row per ``conv_id`` and ``turn`` into one row per window.

    Each window has ``text`` and ``token_ids``. It starts with ``n_repeated`` turns from earlier
    windows: the system turn, if the conversation starts with one, and some history. ``first_turn``
    is the zero-based index of the first new turn, and ``is_last`` flags the conversation's final
    window. The training targets are the texts of new assistant turns, plus their closing markers
    if ``learn_to_stop`` is set. ``loss_spans`` locates them by zero-based code point offset, and
    ``loss_mask`` flags them per token.

    Turns are never truncated or dropped: an oversized turn gets a window flagged ``over_budget``,
    and a section's turns must fit in task memory. Null turn numbers sort last, ties are broken by
    role and text, and duplicate rows count as separate turns. A null role or text is treated as
    empty. All rows with a null id form one conversation. Other columns are ignored.
    """
    role = F.coalesce("role", F.lit(""))
    turns = conversations.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(0)).alias("id"),
        F.col("conv_id").isNull().cast("int").alias("unnamed"),
        "turn",
        F.make_valid_utf8(role).alias("role"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    )
    role = F.col("role")
    parts = (
        template.opening(role),
        template.escape(F.col("text")),
        template.closing(role),
    )
    input_cols = [
        *_SECTION_KEYS,
        "is_new",
        "ends",
        (F.col("may_lead") & (role == SYSTEM)).alias("is_system"),
        (role == ASSISTANT).alias("is_target"),
        *(part.alias(name) for part, name in zip(parts, _TURN_PARTS)),
    ]

    def format_batch(sections: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = sections.to_pylist()
        token_ids = _encode_texts(
            {row[part] for row in rows for part in _TURN_PARTS}, vocabulary
        )
        bounds = zip(*runs(*(sections[key].to_numpy() for key in _SECTION_KEYS)))
        section_windows = (
            _build_windows(rows[start : start + size], token_ids, budget, learn_to_stop)
            for start, size in bounds
        )
        yield pa.RecordBatch.from_pylist(
            [window for windows in section_windows for window in windows],
            _WINDOW_SCHEMA,
        )

    sort_cols = ["is_new", *_turn_order()]
    schema = from_arrow_schema(_WINDOW_SCHEMA)
    return map_groups(
        _assign_sections(turns, budget),
        _SECTION_KEYS,
        format_batch,
        schema,
        sort_cols,
        input_cols,
    )


def parse_windows(windows: DataFrame, template: Template = Template()) -> DataFrame:
    """Parse each window's text, adding its ``new_turns`` and the ``targets`` in its loss spans."""
    text = F.col("text")

    def extract_target(span: Column) -> Column:
        return template.unescape(text.substr(span["start"] + 1, span["length"]))

    new_turns = F.filter(
        template.parse(text), lambda _, index: index >= F.col("n_repeated")
    )
    return windows.withColumns(
        {"new_turns": new_turns, "targets": F.transform("loss_spans", extract_target)}
    )


def _turn_order() -> list[Column | str]:
    return [F.col("turn").asc_nulls_last(), "role", "text"]


def _assign_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn a ``section``, and replicate it to later sections that may repeat it.

    The copies have ``is_new`` set to false.
    """
    section_size = budget.section_turns
    single_section_cols = {"section": F.lit(0).cast("long")} | dict.fromkeys(
        ("is_new", "ends", "may_lead"), F.lit(True)
    )
    long_counts = (
        turns.groupBy(*_CONVERSATION_KEYS).count().where(F.col("count") > section_size)
    )
    if (
        long_counts := materialize_as_table(long_counts, "long-conversations")
    ).isEmpty():
        return turns.withColumns(single_section_cols)
    with_counts = join_lookup_table(turns, long_counts, _CONVERSATION_KEYS, "turn")

    turn_index = F.col("place")
    section = F.col("section")
    first_section = F.expr(f"place div {section_size}")
    last_section = F.expr(f"(count - 1) div {section_size}")
    is_history = turn_index % section_size >= section_size - budget.history_turns
    last_copy_section = F.when(
        (turn_index == 0) & (F.col("role") == SYSTEM), last_section
    ).otherwise(first_section + is_history.cast("int"))
    long_df = _number_turns(with_counts.where(F.col("count").isNotNull()))
    long_df = long_df.withColumn(
        "section",
        F.explode(F.sequence(first_section, F.least(last_copy_section, last_section))),
    )
    long_df = long_df.withColumns(
        {
            "is_new": section == first_section,
            "ends": section == last_section,
            "may_lead": turn_index == 0,
        }
    )
    short_df = with_counts.where(F.col("count").isNull()).withColumns(
        single_section_cols
    )
    return short_df.unionByName(long_df.drop("place")).drop("count")


def _number_turns(turns: DataFrame) -> DataFrame:
    """Add ``place``, each turn's index in its conversation, in parallel over range partitions."""
    partitioned = turns.repartitionByRange(*_CONVERSATION_KEYS, *_turn_order())
    partitioned = materialize_as_table(
        partitioned.withColumn("part", F.spark_partition_id()), "long-turns"
    )
    keys = [*_CONVERSATION_KEYS, "part"]
    sizes = partitioned.groupBy(*keys).agg(F.count("*").alias("size"))
    offset = F.sum("size").over(
        Window.partitionBy(*_CONVERSATION_KEYS).orderBy("part")
    ) - F.col("size")
    local_index = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*_turn_order())) - 1
    )
    with_offsets = join_lookup_table(
        partitioned, sizes.select(*keys, offset.alias("before")), keys, "turn"
    )
    return with_offsets.select(
        *turns.columns, (F.col("before") + local_index).alias("place")
    )


def _encode_texts(texts: set[str], vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """Tokenize markers and turn bodies separately, so no token crosses a loss mask boundary."""
    pieces, piece_indices = factorize_pieces(
        split(vocabulary.pattern, text) for text in texts
    )
    ids, counts = vocabulary.encode_pieces(pieces)
    starts = start_offsets(counts)
    return {
        text: ids[concat_ranges(starts[indices], counts[indices])]
        for text, indices in zip(texts, piece_indices)
    }


def _build_windows(
    turns: list[dict],
    token_ids: dict[str, np.ndarray],
    budget: WindowBudget,
    learn_to_stop: bool,
) -> Iterator[dict]:
    """Yield one section's windows. Turns replicated from earlier sections must come first."""
    first_row = turns[0]
    num_replicated = sum(not turn["is_new"] for turn in turns)
    token_counts = [
        sum(len(token_ids[turn[part]]) for part in _TURN_PARTS) for turn in turns
    ]
    target_parts = ("body", "closing") if learn_to_stop else ("body",)
    for history, start, stop in budget.spans(
        token_counts, num_replicated, first_row["is_system"]
    ):
        turn_indices = [0] * (first_row["is_system"] and start > 0) + list(
            range(history, stop)
        )
        texts = [turns[index][part] for index in turn_indices for part in _TURN_PARTS]
        is_target = [
            index >= start and turns[index]["is_target"] and part in target_parts
            for index in turn_indices
            for part in _TURN_PARTS
        ]
        spans = zip(accumulate(map(len, texts), initial=0), map(len, texts))
        yield {
            "conv_id": None if first_row["unnamed"] else first_row["id"],
            "first_turn": first_row["section"] * budget.section_turns
            + start
            - num_replicated,
            "n_repeated": len(turn_indices) - (stop - start),
            "is_last": first_row["ends"] and stop == len(turns),
            "over_budget": sum(token_counts[index] for index in turn_indices)
            > budget.max_tokens,
            "text": "".join(texts),
            "loss_spans": [span for span, in_loss in zip(spans, is_target) if in_loss],
            "token_ids": np.concatenate([token_ids[text] for text in texts]),
            "loss_mask": np.repeat(is_target, [len(token_ids[text]) for text in texts]),
        }
