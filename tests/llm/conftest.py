import pytest
from tokenizers import Tokenizer

from linkatlas.llm.queries import BYTE_VOCABULARY
from linkatlas.llm.vocabulary import Vocabulary, get_tokenizer_path


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.from_file(get_tokenizer_path(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def library_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
