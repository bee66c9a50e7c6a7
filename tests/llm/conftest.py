import random

import pytest

from tests.llm.prose import documents, make_edge_case_documents


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture(scope="session")
def odd(spark):
    return make_edge_case_documents(spark)


@pytest.fixture(scope="session")
def empty(spark):
    return documents(spark, [])
