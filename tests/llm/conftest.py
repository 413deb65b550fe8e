"""Shared vocabulary and tokenizer fixtures."""

import pytest

from offblock.llm.bpe import Tokenizer, read_ranks


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return read_ranks()


@pytest.fixture(scope="session")
def tokenizer(ranks) -> Tokenizer:
    return Tokenizer(ranks)
