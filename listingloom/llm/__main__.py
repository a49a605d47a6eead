"""Command-line entry point for corpus jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from listingloom.llm import jobs
from listingloom.session import get_session
from listingloom.sinks.tables import replace_table
from listingloom.storage import Folder

JOBS = {
    name: job
    for name, job in vars(jobs).items()
    if inspect.isfunction(job)
    and job.__module__ == jobs.__name__
    and not name.startswith("_")
}
_FOLDER_OPTIONS = {
    "out_dir": "where the token files go",
    "ledger_dir": "the ledger that secret scans keep from run to run",
    "tokenizer_dir": "the folder of the tokenizer files, if not TOKENIZER_DIR",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, write its result table and show the first rows."""
    job_help = "\n".join(
        f"  {name:26}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="listingloom.llm",
        epilog=f"jobs:\n{job_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument(
        "result", help="where to store the job's result as a Parquet table"
    )
    for name, help_text in _FOLDER_OPTIONS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", help=help_text)
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    job_kwargs = {
        name: value for name in _FOLDER_OPTIONS if (value := getattr(args, name))
    }
    if unsupported_options := sorted(
        job_kwargs.keys() - inspect.signature(job).parameters.keys()
    ):
        parser.error(
            f"{args.job} does not take --{unsupported_options[0].replace('_', '-')}"
        )
    spark = get_session()
    replace_table(
        job(spark, args.data_dir, **job_kwargs), Folder(spark, args.result)
    ).show()


if __name__ == "__main__":
    main()
