"""Fixture for the realistic base corpus that tests extend with edge-case rows."""

import pytest

from tests.llm.corpus import stored


@pytest.fixture(scope="session")
def realistic(data_root):
    return stored(data_root / "sf0.01", "documents", "doc_id", "text", "lang", "source")
