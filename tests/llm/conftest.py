from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from foldwise.llm.jobs import get_default_tokenizer_path


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return get_default_tokenizer_path()


@pytest.fixture(scope="session")
def tokenizer(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)
