"""Tests for the command-line interface."""

import json
import logging

import pytest

from listingloom.cli import JOBS, main
from tests.support.plain_crawl import ReferenceCrawlJobs
from tests.support.tables import read_table_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {job} " in help_text for job in JOBS)


def test_export_all_writes_all_formats_and_logs_record_count(
    spark, awkward_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "listingloom"):
        main(
            [
                "export_all",
                awkward_dir,
                "--out-dir",
                str(tmp_path),
                "--result",
                str(tmp_path / "counts"),
            ]
        )
    assert {entry.name for entry in tmp_path.iterdir()} == {
        "json",
        "csv",
        "xlsx",
        "counts",
    }
    (total,) = {
        row.records for row in spark.read.parquet(str(tmp_path / "counts")).collect()
    }
    assert f"{total} listings" in caplog.text


def read_json_export(folder):
    return [
        json.loads(line)
        for file in sorted((folder / "json").iterdir())
        for line in file.read_bytes().splitlines()
    ]


def test_selected_runs_are_built_once_and_exported_in_selected_formats(
    spark, sample_dir, tmp_path
):
    runs = sorted(
        read_table_rows(sample_dir, "crawl_runs"), key=lambda run: run["started_at"]
    )
    crawl_ids = {run["crawl_id"] for run in runs[5:12]}
    expected = [
        record
        for record in ReferenceCrawlJobs(sample_dir).build_listings()
        if record["crawl_id"] in crawl_ids
    ]
    since, until = (
        run["started_at"].replace(tzinfo=None).isoformat()
        for run in (runs[5], runs[12])
    )
    out_args = ["--out-dir", str(tmp_path)]

    main(
        [
            "build_listings",
            sample_dir,
            *out_args,
            "--since",
            since,
            "--until",
            until,
            "--keep-images",
        ]
    )
    main(["export_listings", str(tmp_path / "listings"), *out_args])
    exported = read_json_export(tmp_path)
    assert expected and sorted(record["url"] for record in exported) == sorted(
        record["url"] for record in expected
    )
    assert not any("images" in record for record in exported)

    main(["export_listings", str(tmp_path / "listings"), *out_args, "--keep-images"])
    main(
        [
            "export_listings",
            str(tmp_path / "listings"),
            *out_args,
            "--export-format",
            "xlsx",
        ]
    )
    assert {entry.name for entry in tmp_path.iterdir()} == {
        "listings",
        "rejected_rows",
        "json",
        "xlsx",
        "_replaced",
    }
    assert any(record.get("images") for record in read_json_export(tmp_path))

    main(
        [
            "export_all",
            sample_dir,
            "--out-dir",
            str(tmp_path / "all"),
            "--keep-images",
            "--runs",
            *map(str, crawl_ids),
        ]
    )
    assert read_json_export(tmp_path / "all") == read_json_export(tmp_path)


def test_loads_site_profile_from_file(spark, awkward_dir, tmp_path, capsys):
    profile_path = tmp_path / "site.json"
    profile_path.write_text('{"text_fields": {"first_item": ["li"]}}')
    main(["profile_extract_pages", awkward_dir, "--profile", str(profile_path)])
    assert "first_item" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["export_all", "in"], "needs --out-dir"),
        (["market_rollup", "in", "--batches", "2"], "does not take --batches"),
        (["detail_fields", "in", "--profile", "absent.json"], "No such file"),
    ],
)
def test_rejects_invalid_job_options(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err
