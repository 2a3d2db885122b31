"""Run the refresh, one job or an SQL statement from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kerbline.analytics.views import run_sql
from kerbline.config import DEFAULTS
from kerbline.errors import KerblineError, RejectedDataError
from kerbline.plans import (
    estimates,
    factors,
    ingestion,
    places,
    priorities,
    publication,
    quality,
    trends,
    updates,
    warehousing,
)
from kerbline.plans.outcomes import Job
from kerbline.refresh import STAGES, RefreshPipeline
from kerbline.session import build_session
from kerbline.sources.stored import list_superseded_folders
from kerbline.warehouse.build import open_warehouse

_JOB_MODULES = (
    ingestion,
    warehousing,
    quality,
    trends,
    priorities,
    factors,
    places,
    estimates,
    updates,
    publication,
)
# Boolean result columns that indicate whether a quality gate passed.
_PASS_FAIL_COLUMNS = {"overall_passed", "published", "accepted"}
# Options of the 'run' command that are forwarded to jobs with a parameter of the same name.
_JOB_OPTIONS = ("output", "retrieval_id", "expected_rows", "lga", "k")


def find_jobs() -> dict[str, Job]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _settings_file(path: str) -> dict[str, Any]:
    try:
        overrides = json.loads(Path(path).read_text(encoding="utf-8"))
        DEFAULTS.updated(overrides)
        return overrides
    except (OSError, TypeError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--settings",
        type=_settings_file,
        default={},
        help="JSON file of changed settings",
    )
    session_parser.add_argument(
        "--master", help="Spark master, unless spark-submit gives one"
    )
    release_parser = argparse.ArgumentParser(add_help=False)
    release_parser.add_argument(
        "--retrieval-id", help="use this retrieval instead of the latest good one"
    )
    release_parser.add_argument(
        "--expected-rows",
        type=int,
        help="the number of crashes that the publisher announced",
    )
    result_parser = argparse.ArgumentParser(add_help=False)
    result_parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    result_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    parser = argparse.ArgumentParser(prog="kerbline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    refresh = subparsers.add_parser(
        "refresh",
        parents=[session_parser, release_parser],
        help="go from downloads to published outputs",
    )
    refresh.add_argument("--data", required=True, help="folder of download tables")
    refresh.add_argument(
        "--root", required=True, help="folder for snapshots, warehouse and outputs"
    )
    refresh.add_argument(
        "--stage",
        action="append",
        choices=STAGES,
        help="run only this stage; may be repeated",
    )
    refresh.set_defaults(handler=_refresh)

    run = subparsers.add_parser(
        "run",
        parents=[session_parser, release_parser, result_parser],
        help="run one job",
    )
    run.add_argument(
        "job", choices=find_jobs(), metavar="JOB", help="a name from 'kerbline jobs'"
    )
    run.add_argument("--data", required=True, help="folder of source tables")
    run.add_argument("--output", help="where a job that writes files puts them")
    run.add_argument("--lga", help="the one area for top_contexts")
    run.add_argument("--k", type=int, help="how many contexts top_contexts gives")
    run.set_defaults(handler=_run)

    sql = subparsers.add_parser(
        "sql",
        parents=[session_parser, result_parser],
        help="query the current warehouse and its views",
    )
    sql.add_argument("statement")
    sql.add_argument("--warehouse", required=True, help="the warehouse root")
    sql.set_defaults(handler=_sql)

    superseded = subparsers.add_parser(
        "superseded",
        parents=[session_parser],
        help="list versions that are no longer in use",
    )
    superseded.add_argument(
        "root", help="the root of a warehouse, an export or a stored table"
    )
    superseded.set_defaults(handler=_superseded)
    return parser


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = DEFAULTS.updated(options.settings)
    pipeline = RefreshPipeline(
        spark,
        options.data,
        options.root,
        settings,
        options.retrieval_id,
        options.expected_rows,
    )
    pipeline.run(options.stage or STAGES)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job = find_jobs()[options.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(options, name)) is not None
    }
    if unsupported := job_kwargs.keys() - parameters.keys():
        raise KerblineError(
            f"{options.job} has no use for {', '.join(sorted(unsupported))}"
        )
    if "settings" in parameters:
        job_kwargs["settings"] = parameters["settings"].default.updated(
            options.settings
        )

    result = job(spark, options.data, **job_kwargs)
    _save_or_show(result, options)
    for column in _PASS_FAIL_COLUMNS.intersection(result.columns):
        if not result.filter(~result[column]).isEmpty():
            raise RejectedDataError(f"{options.job} reports that {column} is false")


def _superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    for folder in list_superseded_folders(spark, options.root):
        print(folder)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = open_warehouse(spark, options.warehouse)
    try:
        result = run_sql(
            warehouse, options.statement, settings=DEFAULTS.updated(options.settings)
        )
    except AnalysisException as exc:
        raise KerblineError(str(exc).strip().splitlines()[0]) from exc
    _save_or_show(result, options)


def _save_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code: 1 if a job rejected its input or a quality gate failed, else 0."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in find_jobs().items():
            print(f"{name:30}{inspect.getdoc(job)}")
        return 0
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("kerbline").setLevel(logging.INFO)
    try:
        options.handler(build_session(options.master), options)
    except KerblineError as exc:
        print(f"kerbline: {exc}", file=sys.stderr)
        return 1
    return 0
