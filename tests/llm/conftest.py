import pytest

from tests.llm.support import EDGE_CASE_TEXTS, numbered, read_rows, write_corpus


@pytest.fixture(scope="session")
def corpus(sample_dir):
    """Sample documents, followed by edge cases and near-duplicates with negative IDs and no language or source."""
    docs = read_rows(sample_dir, "documents")
    base_text = next(doc["text"] for doc in docs if 5000 < doc["n_chars"] < 9000)
    return docs + numbered(
        [*EDGE_CASE_TEXTS, *(base_text[offset:] for offset in range(20, 400, 20))], -100
    )


@pytest.fixture(scope="session")
def corpus_dir(corpus, sample_dir, tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=corpus,
        labels=read_rows(sample_dir, "labels"),
    )


@pytest.fixture(scope="session")
def no_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no-corpus"))
