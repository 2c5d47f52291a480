import pytest

from orderstow.llm.vocabularies import PIECE_MODEL, WORD_TOKENIZER, vocabulary_path
from tests.support import read_rows


@pytest.fixture(scope="session")
def piece_model():
    return vocabulary_path(PIECE_MODEL)


@pytest.fixture(scope="session")
def word_tokenizer():
    return vocabulary_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def stored_texts(data_dir):
    return {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}
