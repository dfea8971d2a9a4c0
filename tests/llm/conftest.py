import os

import pytest

from foldwise.llm import frames, texts


@pytest.fixture
def large_corpus(monkeypatch, many_partitions):
    """Force small tables through the large-table code paths: shuffle joins, many partitions and many chunks."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 400)
    monkeypatch.setattr(texts, "CHUNK_BYTES", 5000)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
