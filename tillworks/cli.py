"""Command-line interface: one subcommand per job, with arguments derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any, Literal, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillworks.errors import SettingsError, TargetExistsError
from tillworks.jobs import JOBS
from tillworks.session import build_session
from tillworks.sources.database import Database
from tillworks.sources.lines import LineSource
from tillworks.storage.folders import FORMAT_OPTIONS, SaveMode, write_folder

Job = Callable[..., DataFrame]

DATABASE = "database"
# Errors caused by invalid arguments or configuration, reported without a traceback.
USAGE_ERRORS = (
    AnalysisException,
    FileNotFoundError,
    SettingsError,
    TargetExistsError,
    ValueError,
)
# Help text for common job parameters.
HELP = {
    "source": "the input: a folder of text files or an archive",
    "target": "where to store the output; by default a new folder under spark.checkpoint.dir",
    "against": "the tables to compare with: an archive",
    "start_from": "the tables that a new target starts from: an archive",
    "mode": "what to do if the target exists",
    "strict": "fail on a missing or unreadable field",
    "count": "how many to list",
    "as_of": "the first day not to learn from, as yyyy-MM-dd",
    "every": "keep running, with a batch this often, such as '1 minute'",
    "files_per_batch": "the most files that one batch takes",
}


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = JOBS) -> None:
    """Run a job, then save its result, show the first rows or print the query plan."""
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    spark = build_session(args.job.__name__)
    try:
        result = args.job(spark, **_build_job_arguments(spark, args))
        if args.save:
            write_folder(result, args.save, args.save_format, args.save_mode)
        elif args.explain:
            result.explain("formatted")
        else:
            result.show(args.show, truncate=False)
    except USAGE_ERRORS as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def build_parser(jobs: Sequence[Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tillworks", description="Run a Tillworks job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in jobs:
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=docstring
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_argument(subparser, parameter)
        _add_output_arguments(subparser)
    return parser


def _add_output_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("result")
    group.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    group.add_argument(
        "--explain", action="store_true", help="print the result's plan instead"
    )
    group.add_argument("--save", metavar="FOLDER", help="write all rows there instead")
    group.add_argument("--save-format", default="parquet", choices=FORMAT_OPTIONS)
    group.add_argument("--save-mode", default="error", choices=get_args(SaveMode))


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return [p for p in inspect.signature(job).parameters.values() if p.name != "spark"]


def _takes_database(parameter: inspect.Parameter) -> bool:
    return Database in get_args(parameter.annotation)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    options: dict[str, Any] = {"help": _build_help(parameter)}
    if annotation is bool:
        options["action"] = "store_true"
    elif annotation in (int, int | None, float):
        options["type"] = float if annotation is float else int
    elif get_origin(annotation) is Literal:
        options["choices"] = get_args(annotation)
    elif annotation == LineSource:
        options["nargs"] = "+"
    elif get_origin(annotation) is Sequence:
        options.update(type=get_args(annotation)[0], nargs="+")
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **options)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(flag, default=parameter.default, **options)


def _build_help(parameter: inspect.Parameter) -> str:
    parts = [HELP.get(parameter.name)]
    if parameter.annotation == LineSource:
        parts = ["the input: one or several text files or folders, or an archive"]
    if _takes_database(parameter):
        description = (
            "the input: an archive" if parameter.name == "source" else parts[0]
        )
        parts = [description, f"or '{DATABASE}' for the database in the settings"]
    if parameter.default and parameter.default is not parameter.empty:
        parts.append("default: %(default)s")
    return "; ".join(filter(None, parts))


def _build_job_arguments(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, Any]:
    job_kwargs = {}
    for parameter in _get_job_parameters(args.job):
        value = getattr(args, parameter.name)
        if parameter.annotation == LineSource and len(value) == 1:
            (value,) = value
        use_database = value == DATABASE and _takes_database(parameter)
        job_kwargs[parameter.name] = (
            Database.from_settings(spark) if use_database else value
        )
    return job_kwargs
