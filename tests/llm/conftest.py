"""Helpers for tests of the training-data operators."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts with cases that are easy to get wrong."""
    return [
        None, "", "   ", "\n\n", "a", "Hello  world", "Hello world \n", "tab\tand   no-break   spaces", "It's we'll 'tis 12345",
        "ÉCOLE ΑΣ İstanbul ǅ", "é ̈x", "日本語 の テキスト  です", "한글 한", "a<|endoftext|> b <|startoftext|>", "x" * 5000, "word " * 3000,
        "\x1c\x85   end", "👍🏽 ok", "same text", "same text",
    ]
