import random

import pytest
from tokenizers import Tokenizer

from creditloom.llm.queries import BYTE_TOKENIZER
from creditloom.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(scope="session")
def tokenizer_path():
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def ids_of(tokenizer_path):
    """Return a function that encodes a whole text with ``tokenizers`` and appends the EOS id."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
