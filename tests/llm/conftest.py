import pytest

from tests.llm.corpus import BENCHMARK_ITEMS, ROWS, write_corpus

PAGES = [
    (1, "http://a.example/", "<p>One<p>Two"),
    (2, None, None),
    (None, "x", ""),
    *[(3, "y", "<li>é")] * 2,
]


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Edge-case tables with nulls, empty and long texts, duplicate rows and IDs, and conflicting column names."""
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), ROWS, BENCHMARK_ITEMS, PAGES
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [], [], [])


@pytest.fixture
def documents(spark):
    """Return a factory that builds a documents DataFrame from texts, with `doc_id` starting at 0."""
    return lambda texts: spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(3)
