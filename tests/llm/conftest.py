"""Shared corpus fixtures for the operator tests."""

import os
from pathlib import Path

import pytest

from reelrank.llm import frames
from tests.llm.corpus import edge_case_rows, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> Path:
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), edge_case_rows())


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> Path:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture(scope="session")
def corpora(sample_dir, odd_corpus, empty_corpus) -> dict[str, Path]:
    return {"sample": sample_dir, "odd": odd_corpus, "empty": empty_corpus}


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch) -> None:
    """Run a test twice: with the default settings, and with broadcasting of intermediate tables disabled."""
    if request.param == "shuffled":
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
