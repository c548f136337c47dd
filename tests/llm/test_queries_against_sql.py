"""Tests that corpus queries with a plain SQL equivalent return the same rows as that SQL in DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from monthwise.llm import queries
from monthwise.llm.corpus import SCHEMAS
from monthwise.plain_sql import load_sql
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "query", [queries.highest_inner_products, queries.benchmark_overlap]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
        )
    assert_same_rows(
        query(spark, sample_dir).toArrow(),
        pa.table(connection.sql(load_sql(query.__name__))),
    )
