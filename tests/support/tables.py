"""Helpers for writing small input tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from listingloom.sources.tables import SCHEMAS, table_path

BASE_URL = "https://listings.example"
START_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def at(**offset: float) -> datetime:
    return START_TIME + timedelta(**offset)


def make_arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_dataframe(
    spark: SparkSession, name: str, rows: Sequence[Mapping]
) -> DataFrame:
    """Create a DataFrame from the rows using the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write every input table as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which lists each operator after its inputs."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(conn.sql(query))


def make_saved_record(
    record_id: int,
    listing_id: str,
    labels: Mapping[str, str] | None = None,
    **overrides: object,
) -> dict:
    """Build a saved listing record with defaults for unspecified fields."""
    return {
        "record_id": record_id,
        "crawl_id": 1,
        "page_start": 0,
        "card_pos": record_id,
        "seen_at": START_TIME,
        "listing_id": listing_id,
        "url": f"{BASE_URL}/flat-{listing_id}.html",
        "title": "North r.",
        "category": "Flat",
        "price": "100 Azn",
        "attrs": (
            None
            if labels is None
            else [{"key": key, "value": value} for key, value in labels.items()]
        ),
        **overrides,
    }


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats within a tolerance."""
    actual, expected = (
        sorted(map(_convert_timestamps_to_utc, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert (
            not mismatches
        ), f"(got, wanted) {mismatches!r:.1500} in {expected_row!r:.1500}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _convert_timestamps_to_utc(row: Mapping) -> dict:
    return {
        name: value.astimezone(UTC) if isinstance(value, datetime) else value
        for name, value in row.items()
    }


def _sort_key(row: Mapping) -> str:
    return repr(
        [value for _, value in sorted(row.items()) if not isinstance(value, float)]
    )


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected
