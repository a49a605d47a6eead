"""Test jobs that parse HTML, JSON or CSV against single-machine reference implementations."""

from functools import cache

import pytest

from tests.support.plain_crawl import ReferenceCrawlJobs, pick
from tests.support.plain_files import ReferenceFileJobs
from tests.support.tables import assert_same_rows

REFERENCE_MODELS = {
    job: model
    for model in (ReferenceCrawlJobs, ReferenceFileJobs)
    for job in vars(model)
    if not job.startswith("_")
}


@cache
def load(model, data_dir):
    return model(data_dir)


def compute_expected_rows(job, data_dir):
    rows = list(getattr(load(REFERENCE_MODELS[job], data_dir), job)())
    assert rows
    return rows


@pytest.mark.parametrize("job", REFERENCE_MODELS)
def test_job_matches_reference_implementation(results, data_dir, job):
    assert_same_rows(
        results[job].result().to_pylist(), compute_expected_rows(job, data_dir)
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("nonempty_details", ["capture_id", "has_article"]),
        ("detail_header", ["listing_code", "full_title"]),
        ("detail_description", ["description"]),
        ("detail_contact", ["contact_name"]),
        ("detail_date", ["date"]),
    ],
)
def test_individual_field_extraction_matches_full_extraction(
    results, data_dir, job, columns
):
    expected = [
        pick(row, "url", *columns)
        for row in compute_expected_rows("detail_fields", data_dir)
    ]
    assert_same_rows(results[job].result().to_pylist(), expected)
