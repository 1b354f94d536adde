"""Fixtures for the corpus tests."""

import pytest

from cornerwise.llm.batches import BATCH_BYTES_SETTING
from cornerwise.llm.vocabulary import Vocabulary
from cornerwise.operators.skew import BROADCAST_ROWS_CONF
from cornerwise.session import configured
from tests.support.tables import LARGE_DATA_SETTINGS

LARGE_CORPUS_SETTINGS = LARGE_DATA_SETTINGS | {
    BROADCAST_ROWS_CONF: "1",
    BATCH_BYTES_SETTING: "4096",
}


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(params=["small", "large"])
def at_any_size(request, spark):
    """Run a test with the query plans for a small corpus, then with those for one too large for broadcast joins."""
    with configured(spark, {} if request.param == "small" else LARGE_CORPUS_SETTINGS):
        yield
