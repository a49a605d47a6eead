"""Run one job from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from listingloom.plans import (
    crawl,
    exports,
    extraction,
    learning,
    loading,
    market,
    monitoring,
    records,
    steps,
    streams,
)
from listingloom.session import get_session
from listingloom.sinks.exports import FORMATS
from listingloom.sinks.tables import replace_table
from listingloom.site_profile import SiteProfile
from listingloom.storage import Folder

_JOB_MODULES = (
    crawl,
    exports,
    extraction,
    loading,
    streams,
    monitoring,
    records,
    market,
    learning,
    steps,
)
# All other options are forwarded to the job.
_COMMON_OPTIONS = ("job", "data_dir", "result", "master")

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job with the options it accepts and show the first rows of its result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    job = JOBS[options.job]
    job_params = inspect.signature(job).parameters

    job_kwargs = {
        name: value
        for name, value in vars(options).items()
        if value and name not in _COMMON_OPTIONS
    }
    if unsupported := sorted(job_kwargs.keys() - job_params.keys()):
        parser.error(
            f"{options.job} does not take --{unsupported[0].replace('_', '-')}"
        )
    if "out_dir" in job_params and not options.out_dir:
        parser.error(f"{options.job} writes files and needs --out-dir")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("listingloom").setLevel(logging.INFO)
    spark = get_session(options.master)
    result = job(spark, options.data_dir, **job_kwargs)
    if options.result:
        result = replace_table(result, Folder(spark, options.result))
    result.show()


def _build_parser() -> argparse.ArgumentParser:
    job_summaries = "\n".join(
        f"  {name:26}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="listingloom",
        epilog=f"jobs:\n{job_summaries}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument(
        "--out-dir", help="where a job that writes puts its tables and files"
    )
    parser.add_argument(
        "--result", help="also store the job's result as a Parquet table here"
    )
    parser.add_argument(
        "--profile", type=_read_profile, help="a JSON file with site settings"
    )
    parser.add_argument(
        "--batches",
        type=int,
        help="the number of batches of a streaming or merging job",
    )
    parser.add_argument(
        "--runs",
        type=int,
        nargs="+",
        metavar="ID",
        help="build only the runs with these ids",
    )
    parser.add_argument(
        "--since",
        type=_utc_time,
        help="build only the runs that started then or later (ISO, UTC)",
    )
    parser.add_argument(
        "--until",
        type=_utc_time,
        help="build only the runs that started before then (ISO, UTC)",
    )
    parser.add_argument(
        "--export-format",
        choices=FORMATS,
        help="the format in which to export a stored table",
    )
    parser.add_argument(
        "--max-columns", type=int, help="the most columns that a flat table may have"
    )
    parser.add_argument(
        "--keep-images",
        action="store_true",
        help="keep picture URLs in the listings and in JSON",
    )
    parser.add_argument(
        "--keep-after-stop",
        action="store_true",
        help="go on past a run's first empty page",
    )
    parser.add_argument(
        "--json-arrays",
        action="store_true",
        help="export JSON arrays rather than JSON Lines",
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set one"
    )
    return parser


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _read_profile(path: str) -> SiteProfile:
    try:
        return SiteProfile.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
