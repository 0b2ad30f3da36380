"""Fixtures for the corpora that every job is tested against."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an edge-case corpus with nulls in every column, empty and very long texts, and duplicate rows and ids."""
    return corpora.write_tables(
        tmp_path_factory.mktemp("odd"),
        corpora.EDGE_CASE_DOCUMENTS,
        corpora.BENCHMARK_ITEMS,
        corpora.LABELS,
    )


@pytest.fixture(scope="session")
def rowless(tmp_path_factory: pytest.TempPathFactory) -> str:
    return corpora.write_tables(tmp_path_factory.mktemp("rowless"), [], [], [])


@pytest.fixture(params=["ordinary", "odd", "rowless"])
def corpus(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the standard, edge-case and empty corpus directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def docs(table: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Return a factory that builds a documents DataFrame from texts, with ids starting at 0."""
    return lambda *texts: table("doc_id long, text string", *enumerate(texts))
