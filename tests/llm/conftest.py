"""Fixtures for the corpus directories that every job is tested against."""

import pytest

from tests.helpers import get_shared_data_dir
from tests.llm.corpora import make_documents, make_edge_case_texts, write_tables

# Synthetic URLs.
EDGE_CASE_URLS = [
    *[
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://org/",
        "http://example.org?/es/",
        "x://a.com#/de/",
    ],
    *[
        "HTTP://WWW.Example.ORG/es/1",
        "http://example.org/ES/",
        "http://example.org/es",
        "http://notexample.org/es/",
    ],
    *[
        "http://example.org/en/1",
        "http://example.org/en/19/x?y",
        "http://example.org/en/21",
        "http://example.org./es/",
    ],
    *[
        "http://example.org:80/es/",
        "http://É.com/de/ü\n",
        "http://a.com//de/",
        "a://b.com/fr/?to=c://d.com/de/",
    ],
]


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    rows = make_documents(make_edge_case_texts())
    for row in rows[::5]:
        row |= {"lang": None, "source": None, "n_chars": None}
    labels = [
        {"doc_id": doc_id, "quality": quality}
        for doc_id, quality in [(0, 0), (12, 0), (14, 1), (15, None)]
    ]
    pages = [
        {"page_id": page_id, "url": url} for page_id, url in enumerate(EDGE_CASE_URLS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=rows,
        labels=labels,
        pages=pages,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["shared", "odd_corpus", "empty_corpus"])
def any_corpus(request) -> str:
    return (
        get_shared_data_dir("sf0.01")
        if request.param == "shared"
        else request.getfixturevalue(request.param)
    )
