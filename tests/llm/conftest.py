import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_tables


def write_corpus(folder, texts):
    ids = range(len(texts))
    nullable_values = [None if n % 2 else "a" for n in range(len(texts))]
    return write_tables(
        folder,
        documents={
            "doc_id": ids,
            "text": texts,
            "source": nullable_values,
            "score": nullable_values,
        },
        pages={
            "page_id": ids,
            "url": nullable_values,
            "html": texts,
            "text": nullable_values,
        },
        labels={"doc_id": ids, "toxic": [None if n % 2 else 0 for n in ids]},
        benchmark={"item_id": [n or None for n in ids[:5]], "text": texts[:5]},
    )


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        None,
        "o n e",
        "ONE",
        generate_text(0, 3_000),
        generate_text(0, 2_990),
    ]
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), texts)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])
