"""A reversible chat template that wraps turns in delimiters and escapes delimiters in their text."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"


def _instruction_delimiters() -> dict[str, tuple[str, str]]:
    return {
        SYSTEM: ("[SYS]", "[/SYS]"),
        USER: ("[INST]", "[/INST]"),
        ASSISTANT: ("<s>", "</s>"),
    }


@dataclass(frozen=True)
class Template:
    """A chat template whose ``marks`` map each role to its opening and closing delimiters.

    Any other role is written by name before its text, using the three delimiters in ``other``. In
    text and role names, backslashes are doubled and a backslash is inserted after the first
    character of any delimiter, so text cannot close its turn or inject another. Delimiters that
    could overlap, and so form accidentally at a text boundary, are rejected.
    """

    marks: Mapping[str, tuple[str, str]] = field(
        default_factory=_instruction_delimiters
    )
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")

    def __post_init__(self):
        delimiters = self._controls
        first_chars = {delimiter[:1] for delimiter in delimiters} | {"\\"}
        for delimiter in delimiters:
            prefix_matches = sum(
                other.startswith(delimiter) for other in set(delimiters)
            )
            if (
                len(delimiter) < 2
                or delimiter[0] == "\\"
                or first_chars & set(delimiter[1:])
                or prefix_matches > 1
            ):
                raise ValueError(
                    f"the mark {delimiter!r} could be confused with others or with text"
                )
        if any(delimiters.count(opener) > 1 for opener in self._openers):
            raise ValueError("every role needs an opening mark of its own")

    def escape(self, text: Column) -> Column:
        """Escape backslashes and delimiters so that the result contains no delimiter."""
        return F.regexp_replace(
            text, _delimiter_lookahead(["\\", *self._controls]) + "(?s:.)", r"$0\\"
        )

    @staticmethod
    def unescape(text: Column) -> Column:
        """Restore the original text from the output of ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def opening(self, role: Column) -> Column:
        """Return the prefix that opens a turn for ``role``."""
        fallback = F.concat(
            F.lit(self.other[0]), self.escape(role), F.lit(self.other[1])
        )
        return F.coalesce(
            *(F.when(role == name, pair[0]) for name, pair in self.marks.items()),
            fallback,
        )

    def closing(self, role: Column) -> Column:
        """Return the suffix that closes a turn for ``role``."""
        role_cases = (
            F.when(role == name, pair[1]) for name, pair in self.marks.items()
        )
        return F.coalesce(*role_cases, F.lit(self.other[2]))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each with a ``role`` and ``text``."""

        def build_turn(role: Column, text: Column) -> Column:
            return F.struct(role.alias("role"), self.unescape(text).alias("text"))

        def parse_turn(turn: Column) -> Column:
            def strip_delimiters(opener: str, closer: str) -> Column:
                return turn.substr(
                    F.lit(len(opener) + 1), F.length(turn) - len(opener + closer)
                )

            role_cases = (
                F.when(
                    turn.startswith(pair[0]),
                    build_turn(F.lit(name), strip_delimiters(*pair)),
                )
                for name, pair in self.marks.items()
            )
            parts = F.split(
                strip_delimiters(self.other[0], self.other[2]), re.escape(self.other[1])
            )
            return F.coalesce(
                *role_cases, build_turn(self.unescape(F.get(parts, 0)), F.get(parts, 1))
            )

        return F.transform(
            F.split(formatted, _delimiter_lookahead(self._openers)), parse_turn
        )

    @property
    def _openers(self) -> list[str]:
        return [*(opener for opener, _ in self.marks.values()), self.other[0]]

    @property
    def _controls(self) -> list[str]:
        return [
            *(delimiter for pair in self.marks.values() for delimiter in pair),
            *self.other,
        ]


def _delimiter_lookahead(delimiters: list[str]) -> str:
    """Build a regex lookahead that matches the position before any delimiter.

    The first-character check rules out most positions cheaply.
    """
    first_chars = "".join(sorted({re.escape(delimiter[0]) for delimiter in delimiters}))
    return f"(?=[{first_chars}])(?={'|'.join(map(re.escape, delimiters))})"
