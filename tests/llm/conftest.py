"""Fixtures providing small corpora with edge-case rows."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from tests.llm.corpora import Document, make_edge_case_documents, generate_text


@pytest.fixture(scope="session")
def sample_dir(data_dir: Path) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd_rows() -> list[Document]:
    """Return regular documents followed by the edge-case documents."""
    rng = random.Random(1)
    return [
        (doc_id, generate_text(rng, rng.randrange(1, 200))) for doc_id in range(20)
    ] + make_edge_case_documents(first_id=100)
