import os

import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Build a small table from rows; columns as in a schema string."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
