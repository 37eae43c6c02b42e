import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, edge_case_rows


@pytest.fixture(scope="session")
def documents(table):
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return lambda rows: table(rows, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def odd_documents(table):
    """Return ``edge_case_rows`` plus columns that clash with operator output or internal names."""
    column_names = """
        score ids secrets notices n_tokens shard slot row place count first key start digest bytes
        words arc lane size
    """.split()
    extra_fields = ", ".join(f"{name} string" for name in [*column_names, "`a.b`"])
    rows = [
        (*row, *["kept"] * len(column_names), None, {"k": 1})
        for row in edge_case_rows()
    ]
    return table(rows, f"{DOCUMENTS_SCHEMA}, {extra_fields}, tags map<string, int>")
