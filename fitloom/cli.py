"""Command-line interface. See `python -m fitloom --help`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fitloom.plans.catalog import JobFunction, all_jobs
from fitloom.plans.files import (
    convert_car_folder,
    count_folder_terms,
    infer_folder_schema,
)
from fitloom.plans.ratings import load_rating_files
from fitloom.session import build_session
from fitloom.sources.outputs import Outputs

FOLDER_JOBS = (
    convert_car_folder,
    count_folder_terms,
    infer_folder_schema,
    load_rating_files,
)


def _build_parser(jobs: dict[str, JobFunction]) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name:<30}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="fitloom",
        description="Run one job. Its main result goes to OUTPUT/result, and its reports beside that.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "input",
        metavar="INPUT",
        help="the folder with the job's Parquet tables or text files",
    )
    parser.add_argument(
        "output", metavar="OUTPUT", help="the folder for the result and the reports"
    )
    parser.add_argument(
        "--master",
        help="a Spark master such as local[8]; by default that of spark-submit",
    )
    return parser


def run_job(
    spark: SparkSession, job: JobFunction, input_dir: str, output_dir: str
) -> DataFrame:
    """Run a job, passing `output_dir` for its reports if it accepts that parameter."""
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    return (
        job(spark, input_dir, output_dir)
        if accepts_output_dir
        else job(spark, input_dir)
    )


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, JobFunction] | None = None
) -> None:
    """Parse the arguments, run the selected job and write its result. `jobs` defaults to the built-in jobs."""
    jobs = jobs or all_jobs() | {job.__name__: job for job in FOLDER_JOBS}
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fitloom").setLevel(logging.INFO)
    spark = build_session(args.master)
    Outputs(spark, args.output).tables(
        result=run_job(spark, jobs[args.job], args.input, args.output)
    )
