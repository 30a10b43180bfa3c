"""Small made-up tables for the corpus operators, and the tokenizer files' folder."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, repeated, non-ASCII and long texts, made up for the tests."""
    passage = " ".join(f"word{i % 97}x{i % 13}" for i in range(120))
    return [None, "", " \n\t ", "one", "one", "It's  don't\n\n'll 's", "Éa ÀÉ ß İstanbul 日本 😀",
            "<|endoftext|> a <|endoftext|>", "Of " * 700, passage, passage + " end", "x " + passage,
            passage.replace("word5x5", "other"), "long" * 3000]
