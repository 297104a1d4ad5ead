import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def docs(frame):
    """Return a factory that builds a documents DataFrame from `(doc_id, text)` tuples."""
    return lambda rows: frame(list(rows), "doc_id bigint, text string")


@pytest.fixture(scope="session")
def samples(data_dir):
    """Return the directory containing the sample tables."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample(samples):
    """Return a function that reads a sample table as a list of dictionaries."""
    return lambda name: pq.read_table(f"{samples}/{name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])
