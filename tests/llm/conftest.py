import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA, edge_case_documents


@pytest.fixture
def documents(table):
    """Return a factory that builds a documents DataFrame from (id, text) pairs."""
    return lambda rows: table(DOCUMENT_SCHEMA, rows)


@pytest.fixture
def odd(documents):
    """Edge-case documents in several partitions, with extra columns that collide with internal column names."""
    colliding_cols = "row key id words start hash block draw first kept root spans offset kind value `a.b`".split()
    return (
        documents(edge_case_documents())
        .repartition(3)
        .selectExpr("*", *(f"'mine' AS {name}" for name in colliding_cols))
    )
