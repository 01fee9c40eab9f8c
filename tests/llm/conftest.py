from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
