import pytest
from tokenizers import Tokenizer

from tests.llm import corpora
from upledger.llm.queries import vocabulary_file


@pytest.fixture(scope="session", params=["supplied", "odd", "empty"])
def corpus_dir(request, tmp_path_factory) -> str:
    if request.param == "supplied":
        return request.getfixturevalue("small_dir")
    rows = corpora.make_edge_case_rows() if request.param == "odd" else []
    return corpora.write_data_dir(tmp_path_factory.mktemp(request.param), rows)


@pytest.fixture(scope="session")
def library_ids():
    """Return a factory that loads a reference ``tokenizers`` whole-text encoder by vocabulary name."""

    def load_encoder(vocab_name: str):
        tokenizer = Tokenizer.from_file(vocabulary_file(vocab_name))
        tokenizer.encode_special_tokens = True
        return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

    return load_encoder
