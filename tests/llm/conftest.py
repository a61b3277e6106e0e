import os
from pathlib import Path

import pytest

from bounceback.sources.tables import read_all_columns


@pytest.fixture(scope="session")
def corpus_dir(data_dirs):
    return data_dirs["sf0.01"]


@pytest.fixture(scope="session")
def corpus(spark, corpus_dir):
    return read_all_columns(spark, corpus_dir, "documents")


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.exit(
            "Set TOKENIZER_DIR to the folder that holds the tokenizers' JSON files", 4
        )
    return Path(os.environ["TOKENIZER_DIR"])
