"""Run a job from the command line: ``python -m quarterbook JOB --input DIR [--output DIR]``."""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence

from quarterbook.core.workspace import scratch_scope
from quarterbook.jobs import JOBS, writes_output
from quarterbook.session import build_session
from quarterbook.sources.store import OutputStore


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quarterbook", description="Spark jobs for quarterly accounting filings."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        subparser.add_argument(
            "--input", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--output",
            required=writes_output(job),
            help="folder for the job's tables and reports",
        )
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit doesn't set one"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quarterbook").setLevel(logging.INFO)
    spark = build_session(args.master)
    job = jobs[args.job]
    with scratch_scope():
        if writes_output(job):
            result_df = job(spark, args.input, args.output)
        elif args.output:
            result_df = (
                OutputStore(spark, args.output)
                .table(args.job)
                .replace(job(spark, args.input))
            )
        else:
            result_df = job(spark, args.input)
        if args.show:
            result_df.show(args.show, truncate=40)


if __name__ == "__main__":
    main()
