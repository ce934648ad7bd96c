import os

import pytest

# Made up for the tests: texts with everything that a crawl may bring.
ODD_TEXTS = [
    None,
    "",
    "   \n\t ",
    "one",
    "!!! ### 123",
    "The quick brown fox jumps over the lazy dog. " * 3,
    "the quick brown FOX jumps over the lazy dog. " * 3,
    "Voilà été naïve <|endoftext|> 中文 \U0001f600‍ İΣ",
    "x" * 3000,
    "ab" * 40_000,
    "line\nline\n\nline\r\nother",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts twice each, with columns whose names operators use themselves."""
    rows = [(i, t, "en" if i % 3 else None, 1, 2) for i, t in enumerate(ODD_TEXTS * 2)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, _id int, score int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
