"""Fixtures for the sample corpus and the reference tokenizer used to validate the encoders."""

import pytest
import tiktoken

from ledgerloom.llm.vocabulary import SPLIT_PATTERN, Vocabulary
from tests.support import read_rows


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[dict]:
    return read_rows(corpus_dir, "documents")


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer(vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "tests",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
