"""Fixtures for tokenizers and tokenization edge cases."""

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from riskframe.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from riskframe.llm.vocabulary import Vocabulary

# Synthetic fragments whose combinations exercise every pre-tokenization rule.
FRAGMENTS = [
    *(
        "the",
        "ing",
        "a",
        "aaaa",
        "re",
        "ll",
        "s",
        "t",
        "I",
        "123",
        "٣",
        "²",
        "é",
        "e\u0301",
        "ΑΣ",
    ),
    *(
        "İ",
        "世界",
        "😀",
        "\U00016130",
        "'",
        "'",
        "''",
        "!",
        "...",
        "--",
        "\0",
        "\ufeff",
        "\x1c",
    ),
    *(" ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\xa0", "\x85", "\u2028", "\u3000"),
    *("<|endoftext|>", "<|endof", "|>", "<|startoftext|>"),
]


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def byte_tokenizer(tokenizer_dir):
    return Tokenizer.from_file(str(tokenizer_dir / BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def word_tokenizer(tokenizer_dir):
    return Tokenizer.from_file(str(tokenizer_dir / WORD_TOKENIZER))


@pytest.fixture(scope="session")
def vocabulary(spark, tokenizer_dir):
    return Vocabulary.load(spark, (tokenizer_dir / BYTE_TOKENIZER).as_uri())


@pytest.fixture(scope="session")
def tricky_texts():
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(1_500)]
