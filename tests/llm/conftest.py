"""Shared fixtures that provide directories of corpus tables."""

import pytest

from tests.llm.corpus import build_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd_corpus"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty_corpus"), {})
