import os

import pyarrow.parquet as pq
import pytest

from clickwarden.llm.corpus import TOKENIZER_DIR_ENV_VAR


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Texts of the sample documents, sorted by ``doc_id``."""
    return (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="session")
def tokenizer_dir():
    path = os.environ.get(TOKENIZER_DIR_ENV_VAR)
    return path or pytest.skip(f"{TOKENIZER_DIR_ENV_VAR} is not set")
