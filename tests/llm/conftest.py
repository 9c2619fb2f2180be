import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from remitwatch.llm.tokens import DEFAULT_TOKENIZER_FILE, Encoder


@pytest.fixture(scope="session")
def encoder() -> Encoder:
    return Encoder.load()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """Load the encoder's vocabulary directly with the `tokenizers` library."""
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )
