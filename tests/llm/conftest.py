"""Fixtures for the corpus tests."""

import pytest
import tiktoken

from barloom.llm.queries import VOCABULARY_FILE
from barloom.llm.vocabulary import SPLIT_PATTERN, Vocabulary


@pytest.fixture(scope="session")
def corpus(data_root) -> str:
    """Return a data directory containing 1,000 documents."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.read(VOCABULARY_FILE)


@pytest.fixture(scope="session")
def tokenize(vocabulary):
    """Return a tiktoken reference encoder that uses the same vocabulary."""
    encoding = tiktoken.Encoding(
        "own",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary
