"""Command-line interface: one subcommand per job, with its keyword-only arguments as options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from typing import Literal, get_args, get_origin

from growthlens.jobs.catalog import Job, discover_jobs
from growthlens.session import build_session

_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    bool: {"action": argparse.BooleanOptionalAction},
    float: {"type": float},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[date]: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD", "nargs": "+"},
    str | None: {"metavar": "FOLDER"},
}


def _get_argparse_kwargs(annotation) -> dict:
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    return _ARGPARSE_KWARGS_BY_TYPE[annotation]


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("data_dir", help="the folder that holds the raw tables")
    common_parser.add_argument(
        "--master", help="the Spark master, if not given to spark-submit"
    )
    common_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    output_group = common_parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new folder"
    )
    output_group.add_argument(
        "--explain", action="store_true", help="print the result's plan"
    )
    common_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "csv", "json"]
    )

    parser = argparse.ArgumentParser(
        prog="growthlens",
        description="Run a job and show the start of its result, or save it.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        summary = doc.partition("\n")[0].replace("%", "%%")
        job_parser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=doc
        )
        for option in _get_job_options(job):
            job_parser.add_argument(
                f"--{option.name.replace('_', '-')}",
                default=option.default,
                help="default: %(default)s",
                **_get_argparse_kwargs(option.annotation),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    jobs = discover_jobs()
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("growthlens").setLevel(logging.INFO)

    job = jobs[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    result = job(build_session(args.master, spark_conf), args.data_dir, **options)
    if args.explain:
        result.explain("formatted")
    elif args.save:
        result.write.format(args.format).option("header", True).save(args.save)
    else:
        result.show(truncate=60)
