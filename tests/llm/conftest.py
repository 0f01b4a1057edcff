import random

import pyarrow.parquet as pq
import pytest

from promolake.llm.queries import DOCUMENTS
from promolake.session import create_local_dataframe


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a documents DataFrame from a list of texts or (doc_id, text) tuples."""

    def make_documents(texts):
        rows = [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(texts)
        ]
        return create_local_dataframe(spark, rows, "doc_id bigint, text string")

    return make_documents


@pytest.fixture(scope="session")
def sample_texts(medium_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(DOCUMENTS.path(medium_dir)).to_pylist()
    }


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def new_words(draw):
    """Return a factory that generates random words, unique across calls."""
    return lambda count: [f"w{draw.getrandbits(48):x}" for _ in range(count)]
