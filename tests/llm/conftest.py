import math

import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text, write_corpus

EDGE_CASE_PAGES = [
    (3, "https://a.example/", "<p>é😀</p>"),
    (1, "https://a.example/\r\nWARC-Type: forged", "<p>é😀</p>"),
    (None, None, "<p>é😀</p>"),
    (5, "", None),
    (6, "https://b.example/", ""),
    (7, "https://c.example/", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (7, "https://c.example/", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (None, "https://d.example/", "alone"),
    (8, "https://e.example/", generate_text(8, 100_000)),
]
EDGE_CASE_EMBEDDINGS = [
    (0, [1.0, 0.0]),
    (1, [2.0, 2.0]),
    (1, [2.0, 2.0]),
    (2, [1.0, 1.0]),
    (3, [-1.0, 0.0]),
    (4, [1.0, 2.0, 3.0]),
    (5, [1.0, None]),
    (6, [math.nan, 1.0]),
    (7, [-math.inf, 1.0]),
    (8, []),
    (50, None),
    (100, [0.0, -0.0]),
    (-50, [0.0, 3.0]),
    (None, [1.0, 0.0]),
]


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    labels = [
        (7, 0),
        (7, 0),
        (8, 1),
        (8, 0),
        (4, None),
        (None, 1),
        (99, 1),
        (1, 0),
        (6, 1),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=EDGE_CASE_DOCUMENTS,
        labels=labels,
        pages=EDGE_CASE_PAGES,
        embeddings=EDGE_CASE_EMBEDDINGS,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def sample_corpus(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(params=["odd", "empty", "sample"])
def any_corpus(request) -> str:
    return request.getfixturevalue(f"{request.param}_corpus")
