"""Command-line interface: ``reeltone <job> --input <folder> [--output <folder>]``."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from reeltone.registry import Job, get_all_jobs
from reeltone.session import start_session
from reeltone.sources.outputs import open_output

# Batch jobs write to ``output``; recurring jobs persist their tables in ``store``.
_LOCATION_PARAMETERS = ("output", "store")


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    _, _, *extra_parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in extra_parameters
        if parameter.name not in _LOCATION_PARAMETERS
    ]


def build_parser(program: str, jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using its docstring as help and its extra parameters as options."""
    parser = argparse.ArgumentParser(program, description="Run a job on Apache Spark.")
    subparsers = parser.add_subparsers(title="jobs", metavar="<job>", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input",
            required=True,
            help="the folder of input tables or review folders",
        )
        subparser.add_argument(
            "--output", help="where to write; without it nothing is kept"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=10,
            metavar="ROWS",
            help="how many result rows to print",
        )
        for option in _get_job_options(job):
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=(
                    type(option.default)
                    if isinstance(option.default, int | float)
                    else str
                ),
                nargs="*" if isinstance(option.default, tuple) else None,
                default=option.default,
                help="default: %(default)s",
            )
    return parser


def run(
    spark: SparkSession,
    job: Job,
    source: str,
    output: str | None = None,
    **options: object,
) -> DataFrame:
    """Run a job. If ``output`` is set and the job does not write its own, save the result to ``<output>/result``."""
    for name in _LOCATION_PARAMETERS:
        if name in inspect.signature(job).parameters:
            return job(spark, source, **{name: output}, **options)
    if output is None:
        return job(spark, source, **options)
    out = open_output(spark, source, output, job.__name__, settings=options)
    return out.stage("result", lambda: job(spark, source, **options))


def main(
    argv: Sequence[str] | None = None,
    program: str = "reeltone",
    jobs: Mapping[str, Job] | None = None,
) -> None:
    """Parse the command line and run the selected job. ``jobs`` defaults to all registered jobs."""
    parser = build_parser(program, jobs or get_all_jobs())
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reeltone").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    spark = start_session(f"reeltone {args.job.__name__}", args.master, spark_conf)
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(args.job)
    }
    try:
        result = run(spark, args.job, args.input, args.output, **options)
    except (FileExistsError, FileNotFoundError) as error:
        parser.exit(1, f"reeltone: {error}\n")
    if args.show:
        result.show(args.show, truncate=60)
