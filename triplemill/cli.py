"""Command-line interface: ``build`` the inferred graph, ``run`` a job, or ``list`` the jobs."""

import argparse
import ast
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from triplemill import folders, settings
from triplemill.namespaces import PREFIX_SETS
from triplemill.plans import (
    classes,
    dumps,
    exports,
    feeds,
    inference,
    models,
    profiling,
    publications,
    store,
    topics,
)
from triplemill.reasoning.profiles import OWL_HORST, PROFILES
from triplemill.sinks.text import MAX_NTRIPLES_FILES

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        dumps,
        classes,
        publications,
        topics,
        profiling,
        inference,
        exports,
        store,
        feeds,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--input",
        required=True,
        help="folder of the input tables, or root of the dump files",
    )
    shared.add_argument(
        "--namespaces",
        choices=PREFIX_SETS,
        help="which IRIs the data uses (default: example)",
    )
    shared.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_assignment,
        metavar="NAME=VALUE",
        help="for Spark",
    )
    shared.add_argument("--verbose", action="store_true", help="log progress")

    parser = argparse.ArgumentParser(
        prog="triplemill", description="Knowledge-graph analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    build = commands.add_parser(
        "build", parents=[shared], help="load the dumps, reason and save N-Triples"
    )
    build.add_argument(
        "--output",
        required=True,
        help="folder for graph.nt and quarantine; both are replaced",
    )
    build.add_argument("--rules", choices=PROFILES, default=OWL_HORST.name)
    build.add_argument("--max-files", type=int, default=MAX_NTRIPLES_FILES)
    build.add_argument(
        "--latest",
        action="store_true",
        help="read each source's latest release, not the manifest's",
    )
    build.add_argument(
        "--release",
        action="append",
        default=[],
        type=_assignment,
        metavar="SOURCE=RELEASE",
    )

    run = commands.add_parser("run", parents=[shared], help="run one job")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        type=_assignment,
        metavar="NAME=VALUE",
        help="for the job",
    )
    run.add_argument(
        "--result",
        help="new folder for the result as Parquet; without it, a few rows are shown",
    )
    return parser


def _parse_job_parameters(
    job: Callable[..., DataFrame], assignments: Sequence[tuple[str, str]]
) -> dict[str, object]:
    """Parse values as Python literals, leaving them as strings if the parameter's default is a string or ``None``."""
    defaults = {
        name: p.default
        for name, p in inspect.signature(job).parameters.items()
        if p.default is not p.empty
    }
    parameters = {}
    for name, value in assignments:
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no parameter {name!r}; it has {', '.join(defaults) or 'none'}"
            )
        try:
            parameters[name] = (
                value
                if isinstance(defaults[name], str | None)
                else ast.literal_eval(value)
            )
        except (SyntaxError, ValueError) as error:
            raise ValueError(
                f"{name} needs a value like {defaults[name]!r}, not {value!r}"
            ) from error
    return parameters


def execute(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.namespaces:
        spark.conf.set(settings.NAMESPACES, options.namespaces)
    if options.command == "build":
        release_kwargs = {
            "source_releases": dict(options.release),
            "latest": options.latest,
        }
        dumps.build_inferred_graph(
            spark,
            options.input,
            options.output,
            options.rules,
            options.max_files,
            **release_kwargs,
        )
        return
    job = JOBS[options.job]
    result = job(spark, options.input, **_parse_job_parameters(job, options.set))
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(truncate=80)


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("triplemill").setLevel(
        logging.INFO if options.verbose else logging.WARNING
    )
    spark = SparkSession.getActiveSession() or settings.build_session(
        options=dict(options.conf)
    )
    try:
        with folders.scratch_scope(spark):
            execute(spark, options)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        print(f"triplemill: error: {error}", file=sys.stderr)
        return 2
    return 0
