import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.bpe import Vocabulary
from tallyhouse.llm.frames import get_tokenizer_path


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary()


@pytest.fixture(scope="session")
def library():
    return Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))


@pytest.fixture(scope="session")
def library_ids(library):
    return lambda text: library.encode(text or "", add_special_tokens=False).ids
