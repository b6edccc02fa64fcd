"""Vocabulary and corpus fixtures for the corpus operator tests. All texts are synthetic."""

import pytest

from commentlens.llm.tokenization import Vocabulary
from tests.llm.corpora import EDGE_CASE_ROWS, with_clashing_columns


@pytest.fixture(scope="session")
def byte_vocabulary():
    return Vocabulary.load("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_vocabulary():
    return Vocabulary.load("word_bpe_49k.json")


@pytest.fixture
def odd_docs(spark):
    return with_clashing_columns(
        spark.createDataFrame(EDGE_CASE_ROWS, "doc_id bigint, text string")
    )
