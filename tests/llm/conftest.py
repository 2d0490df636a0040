import os
from pathlib import Path

import pytest

from lapsewatch.llm.queries import load_corpus_tokenizer
from tests.llm.brute_force import TABLE_SCHEMAS
from tests.support import write_parquet


@pytest.fixture(scope="session")
def corpus():
    """Path to the sample corpus directory."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(corpus_dir / f"{name}.parquet", schema, [])
    return str(corpus_dir)


@pytest.fixture(scope="session")
def tokenizer():
    return load_corpus_tokenizer()
