"""Command-line interface to list jobs, run a job, or run a flow defined in YAML."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from terrace.jobs import Job, discover_jobs
from terrace.operators.checks import ChecksFailedError
from terrace.plans.config import run_flow_file
from terrace.plans.flow import FlowFailed
from terrace.session import build_session
from terrace.sources.files import Sink

logger = logging.getLogger(__name__)

# argparse settings by job parameter type. Parameters of other types keep their defaults.
_OPTION_TYPES: dict[Any, dict[str, Any]] = {
    str: {"type": str},
    str | None: {"type": str},
    int: {"type": int},
    float: {"type": float},
    Path: {"type": Path},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, or 1 if a flow or check failed."""
    jobs = discover_jobs()
    args = _build_parser(jobs).parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:32}{_get_job_summary(job)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("terrace").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        if args.command == "flow":
            variables = dict(args.variable)
            run_flow_file(spark, args.file, args.lake_dir, args.batch_id, variables)
        else:
            _run_and_output_job(spark, jobs[args.job], args)
    except (FlowFailed, ChecksFailedError) as error:
        logger.error("%s", error)
        return 1
    return 0


def _run_and_output_job(
    spark: SparkSession, job: Job, args: argparse.Namespace
) -> None:
    result = job(
        spark,
        **{option.name: getattr(args, option.name) for option in _get_job_options(job)},
    )
    if args.output:
        row_count = Sink(args.output, args.output_format, mode="error").write(result)
        logger.info("wrote %d rows to %s", row_count, args.output)
    else:
        result.show(args.show)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("terrace", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    flow_parser = subparsers.add_parser("flow", help="run a flow described in YAML")
    flow_parser.add_argument("file", type=Path)
    flow_parser.add_argument(
        "--lake-dir", required=True, help="base folder of the tables and the run log"
    )
    flow_parser.add_argument(
        "--batch-id", help="repeat a failed batch's id to resume it"
    )
    flow_parser.add_argument(
        "--variable",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )

    run_parser = subparsers.add_parser("run", help="run a job")
    job_subparsers = run_parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        job_parser = job_subparsers.add_parser(name, description=inspect.getdoc(job))
        for option in _get_job_options(job):
            required = option.default is inspect.Parameter.empty
            job_parser.add_argument(
                f"--{option.name.replace('_', '-')}",
                required=required,
                default=option.default,
                help=(
                    None
                    if required or option.default is None
                    else "default: %(default)s"
                ),
                **_OPTION_TYPES[option.annotation],
            )
        job_parser.add_argument(
            "--output", help="a new folder for the result, which is otherwise shown"
        )
        job_parser.add_argument("--output-format", default="parquet")
        job_parser.add_argument("--show", type=int, default=20, metavar="ROWS")
    return parser


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter for parameter in parameters if parameter.annotation in _OPTION_TYPES
    ]


def _get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value
