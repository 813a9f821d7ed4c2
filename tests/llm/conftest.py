import os
import random

import pytest

from closebook.llm.tokens import TOKENIZER_DIR_ENV_VAR


@pytest.fixture
def choices() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        pytest.skip(f"{TOKENIZER_DIR_ENV_VAR} does not name the tokenizers")
    return os.environ[TOKENIZER_DIR_ENV_VAR]
