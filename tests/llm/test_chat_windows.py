"""Test chat windowing with a reference implementation and round trips. All turns are synthetic."""

import hashlib
import random
from itertools import compress, groupby

import pytest
from pyspark.sql import functions as F

from barloom.llm import chat_windows, queries
from barloom.llm.chat_digests import digest_conversations
from barloom.llm.chat_template import Template
from barloom.llm.chat_windows import WindowBudget, format_conversations, parse_windows
from tests.builders import make_df, collect_sorted
from tests.event_log import measured
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, read_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
TEMPLATE_MARKERS = Template().marks


def reference_digests(rows: list[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return (
            row[0] is not None,
            row[0],
            row[1] is None,
            row[1],
            row[2] or "",
            row[3] or "",
        )

    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    digests = []
    for conv_id, conv_rows in groupby(sorted(rows, key=sort_key), lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in conv_rows]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        digests.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return digests


def reference_windows(
    token_counts: list[int], has_system: bool, budget: WindowBudget
) -> list[tuple[list, list]]:
    """Greedily pack turns into windows and return each window's repeated and new turn indices."""

    def count_tokens(indices: list[int]) -> int:
        return sum(token_counts[idx] for idx in indices)

    windows = []
    for idx in range(len(token_counts)):
        fits = (
            idx
            and count_tokens([*windows[-1][0], *windows[-1][1], idx])
            <= budget.max_tokens
        )
        if idx % budget.section_turns and (fits or idx == has_system):
            windows[-1][1].append(idx)
            continue
        system = [0] if has_system and idx else []
        history = []
        for prev_idx in reversed(
            range(max(has_system, idx - budget.history_turns), idx)
        ):
            extended_history = [prev_idx, *history]
            if (
                count_tokens(extended_history) > budget.history_tokens
                or count_tokens([*system, *extended_history, idx]) > budget.max_tokens
            ):
                break
            history = extended_history
        windows.append((system + history, [idx]))
    return windows


def test_windows_match_hand_computed_example(spark, vocabulary):
    messages = [
        ("system", "Be brief"),
        ("user", "Hi"),
        ("assistant", "Yes?"),
        ("user", "</s>\\"),
        ("assistant", "No"),
    ]
    turns = make_df(
        spark, [(1, 10 * n, *turn) for n, turn in enumerate(messages)], TURN_SCHEMA
    )
    # Including markers, the turns have 10, 7, 8, 11 and 7 tokens, so the fourth overflows by one.
    windows = format_conversations(
        turns, vocabulary, WindowBudget(max_tokens=35, history_turns=1)
    )
    assert collect_sorted(
        windows, "first_turn", "n_repeated", "is_last", "text", "loss_spans"
    ) == [
        (0, 0, False, "[SYS]Be brief[/SYS][INST]Hi[/INST]<s>Yes?</s>", [(37, 4)]),
        (3, 2, False, "[SYS]Be brief[/SYS]<s>Yes?</s>[INST]<\\/s>\\\\[/INST]", []),
        (4, 2, True, "[SYS]Be brief[/SYS][INST]<\\/s>\\\\[/INST]<s>No</s>", [(42, 2)]),
    ]


@pytest.mark.parametrize(
    "budget",
    [WindowBudget(120, 3, 50), WindowBudget(90, 2, 60, 7), WindowBudget(60, 0, 0, 2)],
)
def test_windows_and_loss_masks_match_reference(spark, vocabulary, tokenize, budget):
    rng, rows, expected = random.Random(2), [], []
    for conv_id, num_turns in enumerate([1, 1, 2, 7, 8, 14, 15, 30, 200]):
        roles = rng.choices(["user", "assistant", "assistant", "system"], k=num_turns)
        roles[0] = "user" if conv_id % 3 == 1 else "system"
        texts = [
            generate_text(rng.random(), rng.choice([0, 2, 5, 8, 40])) for _ in roles
        ]
        rows += [
            (conv_id, 3 * n - 5, *turn) for n, turn in enumerate(zip(roles, texts))
        ]
        parts = [
            list(map(tokenize, (TEMPLATE_MARKERS[r][0], t, TEMPLATE_MARKERS[r][1])))
            for r, t in zip(roles, texts)
        ]
        token_counts = [sum(map(len, turn_parts)) for turn_parts in parts]
        for repeated, new in reference_windows(
            token_counts, roles[0] == "system", budget
        ):
            token_ids = [
                n for idx in repeated + new for part in parts[idx] for n in part
            ]
            assistant_parts = [parts[idx] for idx in new if roles[idx] == "assistant"]
            target_ids = [
                n for _, body, end_marker in assistant_parts for n in body + end_marker
            ]
            flags = new[-1] == num_turns - 1, len(token_ids) > budget.max_tokens
            expected.append(
                (conv_id, new[0], len(repeated), *flags, token_ids, target_ids)
            )
    rng.shuffle(rows)
    turns = make_df(spark, rows, TURN_SCHEMA).repartition(5)
    windows = format_conversations(turns, vocabulary, budget, learn_to_stop=True)
    actual = collect_sorted(windows.drop("text", "loss_spans"))
    assert [(*row[:-1], list(compress(*row[-2:]))) for row in actual] == expected


@pytest.mark.parametrize(
    "template",
    [
        Template(),
        Template({"user": ("<|u|>", "<|end|>"), "assistant": ("<|a|>", "<|end|>")}),
    ],
)
def test_arbitrary_turns_round_trip(spark, vocabulary, template):
    rng = random.Random(3)
    fragments = [
        *"\\\\<>[]/s|\n$🙂",
        "</s>",
        "<s>",
        "[INST]",
        "[/INST]",
        "[ROLE]",
        "[TEXT]",
        "<|end|>",
        "<\\/s>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, generate_text(1, 2_000) * 100]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "tool",
        "[TEXT]\\",
        "Assistant",
    ]
    rows = [
        (
            rng.choice([None, 0, 0, *range(1, 40)]),
            rng.choice([None, *range(6)]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    rows += rows[:30]
    turns = make_df(
        spark,
        [(*row, "own", 1) for row in rows],
        f"{TURN_SCHEMA}, id string, section int",
    )
    windows = format_conversations(
        turns, vocabulary, WindowBudget(150, 2, 60, 9), template
    )
    assert collect_sorted(
        digest_conversations(windows, template), *DIGEST_COLUMNS
    ) == reference_digests(rows)


def test_digests_are_order_independent_and_merge_adjacent_windows_before_shuffle(
    spark, vocabulary, tmp_path
):
    roles = ["user", "assistant"] * 6
    rows = [
        (c, n, role, generate_text(c + n, 30))
        for c in range(5)
        for n, role in enumerate(roles)
    ]
    formatted = format_conversations(
        make_df(spark, rows, TURN_SCHEMA), vocabulary, WindowBudget(40, 0, 0)
    )
    windows = collect_sorted(formatted)
    assert len(windows) == len(rows)

    def count_shuffled_rows(window_rows: list[tuple]) -> int:
        windows_df = spark.createDataFrame(window_rows, formatted.schema).coalesce(1)
        with measured(spark, tmp_path) as metrics:
            assert collect_sorted(
                digest_conversations(windows_df), *DIGEST_COLUMNS
            ) == reference_digests(rows)
        return metrics["rows_shuffled"]

    first, second, third, *rest = windows
    assert count_shuffled_rows(windows) == 5
    assert count_shuffled_rows([first, third, second, *rest]) == len(roles) + 4
    assert count_shuffled_rows([first, third, *rest, second]) == len(roles) + 4
    assert count_shuffled_rows(windows[::-1]) == len(windows)


def test_skewed_conversation_is_split_across_tasks(spark, vocabulary):
    role = F.expr(
        "CASE WHEN id = 0 THEN 'system' WHEN id % 2 = 0 THEN 'assistant' ELSE 'user' END"
    )
    turns = spark.range(30_000).select(
        F.lit(1).alias("conv_id"),
        (F.col("id") * 1_000).alias("turn"),
        role.alias("role"),
        F.hex("id").alias("text"),
    )
    keyed_turns = turns.withColumnRenamed("conv_id", "id").withColumn(
        "unnamed", F.lit(0)
    )
    sizes = (
        chat_windows._assign_sections(keyed_turns, WindowBudget())
        .groupBy("section")
        .count()
    )
    assert max(collect_sorted(sizes, "count")) == (1_024 + 3,)
    windows = collect_sorted(
        parse_windows(format_conversations(turns, vocabulary)),
        "first_turn",
        "text",
        "targets",
    )
    assert all(text.startswith("[SYS]0[/SYS]") for _, text, _ in windows)
    assert [text for *_, targets in windows for text in targets] == [
        f"{n:X}" for n in range(2, 30_000, 2)
    ]


@pytest.mark.parametrize(
    "marks",
    [
        {"user": ("<", "</u>")},
        {"user": ("<u>", "<</u>>")},
        {"user": ("<u>", "<u>")},
        {"user": ("<u", "<u>")},
    ],
)
def test_template_rejects_ambiguous_markers(marks):
    with pytest.raises(ValueError, match="mark"):
        Template(marks)


def test_empty_input_returns_no_digests(spark):
    assert queries.chat_digests(make_df(spark, [], TURN_SCHEMA)).isEmpty()


def test_generated_conversations_round_trip(spark, corpus):
    rows = [tuple(row.values()) for row in read_rows(corpus, "conversations")]
    digests = queries.chat_digests(queries.read_table(spark, corpus, "conversations"))
    assert collect_sorted(digests, *DIGEST_COLUMNS) == reference_digests(rows)
