"""Fixtures for the text operator tests."""

import os

import pytest
from tokenizers import Tokenizer

from panelkit.llm.queries import TOKENIZER_FILE, load_tokenizer

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = "id row found matches block score fingerprint n_tokens length piece own finding".split()


@pytest.fixture(scope="session")
def documents(table):
    """``documents((1, "text"), ...)`` builds a DataFrame with extra, conflicting column names."""

    def build_documents(*rows):
        extra_columns = [f"'other' AS {name}" for name in CONFLICTING_COLUMNS]
        return table("doc_id long, text string", *rows).selectExpr("*", *extra_columns)

    return build_documents


@pytest.fixture(scope="session")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="session")
def library_ids():
    """A function that returns a text's reference token IDs from the ``tokenizers`` library."""
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
