"""Fixtures for the corpus operators."""

import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lanecast.llm import queries


@pytest.fixture(scope="session")
def codec():
    return queries.load_default_codec()


@pytest.fixture(scope="session")
def tokenizer():
    """Load the codec's vocabulary with the reference ``tokenizers`` implementation."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Return the sample document texts, keyed by document ID."""
    columns = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"], strict=True))
