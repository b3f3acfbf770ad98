import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def docs(spark):
    """Rows from (doc_id, text) pairs, with a column whose name the operators use themselves."""
    def make(rows):
        return spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, key int")
    return make
