import pytest

from salestrata.llm.support.tokenizer import default_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return default_tokenizer_path()
