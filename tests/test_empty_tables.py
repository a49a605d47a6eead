"""Test that every job that reads the input tables handles empty input."""

import pytest

from listingloom.cli import JOBS
from tests.support.tables import assert_same_rows

ZERO_COUNTS = {"records": 0, "field_names": 0, "filled_values": 0}
EXPECTED_TOTALS = {
    "export_all": [
        {"format": export_format, **ZERO_COUNTS}
        for export_format in ("json", "csv", "xlsx")
    ],
    "total_listings": [{"runs": 0, "listings": 0}],
}


@pytest.fixture(scope="module")
def data_dir(empty_dir):
    return empty_dir


@pytest.mark.parametrize("job", [job for job in JOBS if job != "export_listings"])
def test_job_on_empty_tables(results, job):
    assert_same_rows(results[job].result().to_pylist(), EXPECTED_TOTALS.get(job, []))
