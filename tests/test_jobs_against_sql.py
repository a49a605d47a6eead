"""Test that every job with a reference SQL query returns the same schema and rows as that query."""

import pyarrow as pa
import pytest

from listingloom.cli import JOBS
from listingloom.plans.sql import load_duckdb_sql, list_statement_names
from tests.support.tables import assert_same_rows, run_sql


def columns(table):
    return [
        (field.name, "timestamp" if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]


@pytest.mark.parametrize(
    "job", [name for name in list_statement_names() if name in JOBS]
)
def test_job_matches_reference_sql(results, data_dir, job):
    expected = run_sql(data_dir, load_duckdb_sql(job))
    actual = results[job].result()
    assert expected.num_rows > 0
    assert columns(actual) == columns(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
