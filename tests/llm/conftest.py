import pytest

from adtally.llm.tokenizer import Tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer()


@pytest.fixture(scope="session")
def encoding(tokenizer):
    return tokenizer.encoding()
