import os

import pytest

#: A row of odd documents, made up for the tests: null and empty texts, ties, copies, marks.
ODD_TEXTS = [
    None,
    "",
    "  \n\t ",
    "One two three four five six.\nAnd a second line here.\nAnd a third one.\nThe end.",
    "One two three four five six.\nAnd a second line here.\nAnd a third one.\nAnother end.",
    "One two three four five six.\nAnd a second line here.\nAnd a third one.\nThe end.",
    "a\na\na\na\na",
    "no no no no no no no no no no no no",
    "École d'été — $$$ ### 'tis <|endoftext|> İstanbul 漢字 \x1c 12,5",
    "x" * 40_000,
    "word " * 9_000,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd texts with a column whose name clashes with the operators' own."""
    rows = [(i, t, None if i == 2 else f"s{i % 3}", "clash") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, source string, lang string")


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("set TOKENIZER_DIR to the folder of tokenizer files")
    return folder
