"""Command-line interface. See ``python -m riskloom --help``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

from riskloom.jobs import JOBS
from riskloom.plans.build import (
    CsvOptions,
    build_features,
    run_application_job,
    run_history_job,
)
from riskloom.session import build_session
from riskloom.sources.csv_fields import MISSING_TOKENS
from riskloom.sources.stored import overwrite_table
from riskloom.streaming.feeds import Pace

_CSV_CLI_OPTIONS = {
    "--single-line": {
        "action": "store_true",
        "help": "no application field holds a line break, so the files are read faster",
    },
    "--keep-case": {
        "action": "store_true",
        "help": "spell input columns in the outputs as the input header does",
    },
    "--missing": {
        "nargs": "*",
        "default": MISSING_TOKENS,
        "metavar": "TOKEN",
        "help": "all field texts that stand for a missing value (default: %(default)s)",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    settings = _parse_job_settings(parser, args) if args.command == "run" else {}
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        _run_command(spark, args, settings)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        parser.exit(1, f"riskloom: {error}\n")


def _run_command(
    spark: SparkSession, args: argparse.Namespace, settings: dict[str, Any]
) -> None:
    if args.command == "run":
        result_df = JOBS[args.job](spark, args.data_dir, **settings)
        if args.output_dir and "output_dir" not in settings:
            result_df = overwrite_table(result_df, f"{args.output_dir}/{args.job}")
        result_df.show(truncate=40)
        return
    csv_options = CsvOptions(not args.single_line, args.keep_case, tuple(args.missing))
    if args.command == "build":
        build_features(
            spark, args.input_dir, args.output_dir, args.resume, csv_options
        ).show()
    elif args.command == "applications":
        run_application_job(
            spark, args.train_csv, args.test_csv, args.output, csv_options
        )
    else:
        input_paths = (args.applications_csv, args.bureau_csv, args.balance_csv)
        run_history_job(spark, *input_paths, args.output, csv_options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "riskloom", description="Credit-risk features on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, description: str, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        for flag, kwargs in _CSV_CLI_OPTIONS.items() if path_args else ():
            subparser.add_argument(flag, **kwargs)
        return subparser

    build_parser = add_command(
        "build", "run both feature jobs on CSV files", "input_dir", "output_dir"
    )
    build_parser.add_argument(
        "--resume", action="store_true", help="skip the first job if it is done"
    )
    add_command(
        "applications", "run the application job", "train_csv", "test_csv", "output"
    )
    history_path_args = ("applications_csv", "bureau_csv", "balance_csv", "output")
    add_command("history", "run the history job", *history_path_args)
    add_command("list", "list the jobs on Parquet tables")

    run_parser = add_command(
        "run", "run one of the listed jobs and show its first rows"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument("output_dir", nargs="?", help="where to store the result")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="NAME=VALUE",
        help="a parameter of the job, as JSON or plain text",
    )
    run_parser.add_argument(
        "--every", help="keep a streaming job polling, such as every '1 minute'"
    )
    run_parser.add_argument(
        "--files-per-batch", type=int, help="limit a streaming job's micro-batches"
    )
    return parser


def _parse_setting(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _parse_job_settings(
    parser: argparse.ArgumentParser, args: argparse.Namespace
) -> dict[str, Any]:
    job_params = list(inspect.signature(JOBS[args.job]).parameters)[2:]
    settings = dict(args.set)
    if args.every or args.files_per_batch:
        settings["pace"] = Pace(args.files_per_batch, args.every)
    if "output_dir" in job_params:
        settings["output_dir"] = args.output_dir
    unknown_params = [name for name in settings if name not in job_params]
    if unknown_params:
        parser.error(
            f"{args.job} has no parameter {', '.join(unknown_params)}; it has {job_params}"
        )
    return settings
