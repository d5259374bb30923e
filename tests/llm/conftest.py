import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    """Folder of the public tokenizer files."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def docs(spark):
    """Makes a table of documents, with columns whose names clash with helper columns."""

    def make(rows):
        full = [(i, text, "en", source, len(text or ""), 7, "x") for i, text, source in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars int, size int, slot string")

    return make
