"""Fixtures for the tokenizer under test and a Hugging Face reference tokenizer with the same vocabulary."""

import os
from pathlib import Path

import pytest
import tokenizers

from driftmap.llm.tokens import DEFAULT_VOCABULARY, Tokenizer


@pytest.fixture(scope="session")
def tokenizer(spark):
    return Tokenizer(spark)


@pytest.fixture(scope="session")
def plain_tokenizer():
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
