import pytest
from sentencepiece import SentencePieceProcessor

from rxmirror.llm.vocabulary import (
    PIECE_MODEL_FILE,
    PieceVocabulary,
    resolve_tokenizer_path,
)


@pytest.fixture(scope="session")
def vocabulary():
    return PieceVocabulary.read()


@pytest.fixture(scope="session")
def processor():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(None, PIECE_MODEL_FILE))
    )


@pytest.fixture(scope="session")
def dataset(data_root):
    return str(data_root / "sf0.01")
