"""Command-line interface: ``python -m firmlake list | run JOB ... | land ...``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from firmlake.jobs import JOBS
from firmlake.plans.landing.fetch import land_release
from firmlake.session import build_session
from firmlake.sinks.external import save_as
from firmlake.sinks.published import publish
from firmlake.sources.lake import Lake, Location
from firmlake.sources.schemas import SCHEMAS
from firmlake.workspace import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Any failure exits the process with an error."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("firmlake").setLevel(logging.INFO)
    options.command(options)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    lake = _build_lake(options)
    job = JOBS[options.job]
    parameters = inspect.signature(job).parameters
    format_kwargs = {"format": options.format} if options.format else {}
    if format_kwargs and "output" in parameters and "format" not in parameters:
        raise SystemExit(f"{options.job} stores its tables as Parquet only")
    with scratch_scope(spark):
        if "output" in parameters:
            result = job(spark, lake, output=options.output, **format_kwargs)
        else:
            result = publish(
                job(spark, lake),
                f"{options.output}/results/{options.job}",
                **format_kwargs,
            )
        if options.save:
            save_as(result, options.save.path, options.save.format)
        if options.show:
            result.show(options.show, truncate=40)


def _run_landing(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    lake = _build_lake(options)
    with scratch_scope(spark):
        landing_kwargs = {
            "selection": options.select,
            "force": options.force,
            "resume": options.resume,
        }
        print(
            land_release(
                spark,
                lake,
                options.page,
                options.area,
                options.output,
                **landing_kwargs,
            )
        )


def _build_lake(options: argparse.Namespace) -> Lake:
    return Lake(options.lake, dict(options.table))


def _parse_location(text: str) -> Location:
    format, _, path = text.partition(":")
    if not (format and path):
        raise argparse.ArgumentTypeError(f"expected FORMAT:PATH, not {text!r}")
    return Location(path, format)


def _parse_named_location(text: str) -> tuple[str, Location]:
    name, _, location = text.partition("=")
    if name not in SCHEMAS:
        raise argparse.ArgumentTypeError(
            f"{name!r} is none of the tables {', '.join(SCHEMAS)}"
        )
    return name, _parse_location(location)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--lake", required=True, help="the folder with the input tables as NAME.parquet"
    )
    common.add_argument(
        "--table",
        type=_parse_named_location,
        action="append",
        default=[],
        metavar="NAME=FORMAT:PATH",
        help="an input table that lies elsewhere or has another format",
    )
    common.add_argument(
        "--output", required=True, help="the folder for the tables that are written"
    )
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )

    parser = argparse.ArgumentParser(
        prog="firmlake", description="Spark jobs over a company registry."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run = subparsers.add_parser(
        "run", parents=[common], help="run a job and store its result"
    )
    run.add_argument("job", choices=JOBS, metavar="JOB", help="a name from the list")
    run.add_argument(
        "--format", help="the file format of gold tables and results, such as orc"
    )
    run.add_argument(
        "--save",
        type=_parse_location,
        metavar="FORMAT:PATH",
        help="also write the result there",
    )
    run.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print this many rows of the result",
    )
    run.set_defaults(command=_run_job)

    land = subparsers.add_parser(
        "land",
        parents=[common],
        help="download a new release and print the gate message",
    )
    land.add_argument("--page", required=True, help="the URL of the publication page")
    land.add_argument(
        "--area", required=True, help="the landing area, which holds RAW/<folder>"
    )
    land.add_argument(
        "--select",
        default="*",
        help="comma-separated parts of folder or dimension names",
    )
    mode = land.add_mutually_exclusive_group()
    mode.add_argument(
        "--force",
        action="store_true",
        help="download even into folders that look fresh",
    )
    mode.add_argument(
        "--resume",
        action="store_true",
        help="download just the missing, empty and outdated files",
    )
    land.set_defaults(command=_run_landing)
    return parser
