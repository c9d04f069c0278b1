"""Command-line interface: ``python -m loanscope JOB --data DIR --out DIR``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from loanscope import jobs
from loanscope.reporting import DataQualityError
from loanscope.settings import DEFAULT_SETTINGS, Settings
from loanscope.sources.scorecards import ScorecardNotFoundError
from loanscope.sources.tables import TABLE_SCHEMAS
from loanscope.sources.workspace import Workspace

# Defaults for local runs; ``spark-submit`` supplies its own configuration.
_LOCAL_SPARK = "--driver-memory 4g --conf spark.ui.enabled=false pyspark-shell"

# Errors with self-explanatory messages, reported without a traceback.
_INPUT_ERRORS = (
    AnalysisException,
    DataQualityError,
    FileExistsError,
    FileNotFoundError,
    ScorecardNotFoundError,
)


def _load_settings(path: str) -> Settings:
    try:
        return DEFAULT_SETTINGS.with_overrides(
            json.loads(Path(path).read_text(encoding="utf-8"))
        )
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


# Options added to a job's subcommand when the job has a parameter of the same name.
_JOB_OPTIONS = {
    "settings": {
        "type": _load_settings,
        "default": argparse.SUPPRESS,
        "metavar": "FILE",
        "help": 'JSON with settings to change, such as {"forest": {"trees": 50}}',
    },
    "poll_seconds": {
        "type": int,
        "metavar": "N",
        "help": "keep running, and look for new files every N seconds",
    },
    "refresh": {
        "action": "store_true",
        "help": "replace the stored copy of the raw loans",
    },
    "csv_path": {
        "required": True,
        "metavar": "PATH",
        "help": "a CSV file, folder or pattern",
    },
    "table": {
        "choices": list(TABLE_SCHEMAS),
        "default": "loans",
        "help": "the input table to make",
    },
    "multi_line": {"action": "store_true", "help": "allow line breaks in quoted text"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="loanscope", description="Run a loan analytics job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in jobs.__all__:
        job = getattr(jobs, name)
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        job_params = inspect.signature(job).parameters
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="the input tables"
        )
        subparser.add_argument(
            "--out",
            dest="out_dir",
            required="out_dir" in job_params,
            help="where results are kept",
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        subparser.add_argument(
            "--no-copy",
            action="store_true",
            help="keep only what the job writes, no results/JOB",
        )
        for option in job_params:
            if option in _JOB_OPTIONS:
                subparser.add_argument(
                    f"--{option.replace('_', '-')}", **_JOB_OPTIONS[option]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print its first rows.

    With ``--out``, the full result is written to ``results/JOB`` unless ``--no-copy`` is set.
    """
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loanscope").setLevel(logging.INFO)
    os.environ.setdefault("PYSPARK_SUBMIT_ARGS", _LOCAL_SPARK)
    spark = SparkSession.builder.appName(f"loanscope {args.job}").getOrCreate()
    job = getattr(jobs, args.job)
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in job_params
    }
    try:
        result_df = job(spark, **job_kwargs)
    except _INPUT_ERRORS as error:
        sys.exit(f"loanscope {args.job}: {error}")
    if args.out_dir and not args.no_copy:
        result_df = Workspace(spark, args.out_dir).write_table(
            f"results/{args.job}", result_df
        )
    result_df.show(args.show, truncate=40)
