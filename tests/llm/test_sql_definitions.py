"""Tests that corpus queries with an SQL definition match the result of running it in DuckDB."""

from collections import Counter

import duckdb
import pytest

from lotledger.definitions import load_sql_definition
from lotledger.llm.queries import exact_copies, similar_documents
from lotledger.sources.tables import table_path
from tests.llm.corpora import to_multiset


@pytest.mark.parametrize("query", [exact_copies, similar_documents])
def test_query_matches_sql_definition(spark, data, query):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data, "documents")).create_view("documents")
        expected = connection.execute(load_sql_definition(query.__name__)).fetchall()
    assert to_multiset(query(spark, data)) == Counter(expected)
