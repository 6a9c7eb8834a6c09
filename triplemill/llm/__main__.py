"""Command-line entry point for the corpus jobs."""

import argparse
import inspect
from collections.abc import Sequence

from triplemill import folders, settings
from triplemill.llm import queries

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__ and job is not queries.read_table
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m triplemill.llm",
        epilog="\n".join(
            f"{name}: {inspect.getdoc(job).splitlines()[0]}"
            for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of those listed below"
    )
    parser.add_argument("--input", required=True, help="folder of the input tables")
    parser.add_argument(
        "--result", required=True, help="new folder for the result as Parquet"
    )
    args = parser.parse_args(argv)
    spark = settings.build_session(args.job)
    with folders.scratch_scope(spark):
        JOBS[args.job](spark, args.input).write.parquet(args.result)


if __name__ == "__main__":
    main()
