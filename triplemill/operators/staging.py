"""Truncate lineage by writing intermediate results to the shared scratch folder, collecting metrics on write."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass, replace
from functools import wraps
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from triplemill import folders, settings

_ROW_OVERHEAD_BYTES = 16
_FIELD_BYTES = 8
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Staged:
    """A materialized table with its row count, uncompressed size and any other observed metrics."""

    frame: DataFrame
    paths: tuple[str, ...]
    rows: int
    size: int
    measures: Mapping[str, Any]

    @property
    def is_small(self) -> bool:
        return self.size <= settings.broadcast_bytes(self.frame.sparkSession)

    def side(self, derived: DataFrame | None = None) -> DataFrame:
        """Return the table as a join side, with a broadcast hint if it is within the broadcast threshold.

        If given, ``derived`` is used in place of the table; it must have at most two rows per row of the table.
        """
        frame = self.frame if derived is None else derived
        return F.broadcast(frame) if self.is_small else frame

    def reduced_side(self, derived: DataFrame) -> DataFrame:
        """Like :meth:`side`, but stage and measure ``derived`` separately if the table is too large to broadcast."""
        return self.side(derived) if self.is_small else stage(derived, "lookup").side()

    def select(self, *columns: str) -> "Staged":
        """Select columns from the table. The recorded size is kept as an upper bound."""
        return replace(self, frame=self.frame.select(*columns))

    def where(self, condition: str) -> "Staged":
        """Filter the table. The recorded row count and size are kept as upper bounds."""
        return replace(self, frame=self.frame.where(condition))

    def drop(self) -> None:
        """Delete the table's files. Call this only once nothing reads the table any more."""
        for path in self.paths:
            folders.remove_scratch_folder(self.frame.sparkSession, path)


def _row_size_sql(frame: DataFrame) -> str:
    """Build a SQL expression that estimates a row's in-memory size in bytes."""
    widths = [
        f"coalesce(octet_length(`{name}`), 0L)"
        for name, dtype in frame.dtypes
        if dtype in ("string", "binary")
    ]
    return " + ".join(
        [*widths, str(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(frame.columns))]
    )


def stage(frame: DataFrame, label: str, **measures: str) -> Staged:
    """Write ``frame`` as Parquet and read it back.

    Each keyword argument is a SQL aggregate evaluated during the write, so a loop can check for convergence
    without running a second job.
    """
    spark = frame.sparkSession
    path = folders.allocate_scratch_folder(spark, label)
    aggregates = {
        "_rows": "count(1)",
        "_size": f"coalesce(sum({_row_size_sql(frame)}), 0L)",
        **measures,
    }
    observation = Observation()
    observed = frame.observe(
        observation, *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    observed.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    metrics = observation.get
    materialized = spark.read.schema(frame.schema).parquet(path)
    return Staged(
        materialized,
        (path,),
        metrics["_rows"],
        metrics["_size"],
        {name: metrics[name] for name in measures},
    )


def keeps_only_result(step: Callable[..., Staged]) -> Callable[..., Staged]:
    """Decorate a ``DataFrame -> Staged`` function to delete every table it stages, except its result, on exit."""

    @wraps(step)
    def wrapper(frame: DataFrame, *args: Any, **kwargs: Any) -> Staged:
        with folders.scratch_scope(frame.sparkSession) as retained_paths:
            result = step(frame, *args, **kwargs)
            retained_paths.update(result.paths)
        return result

    return wrapper


@contextmanager
def shuffles_freed_early(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each write, unless the caller has already configured it."""
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results.

    Loops of small jobs otherwise leave most cores idle. The steps inherit the caller's scratch scope and job group.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def union_staged(tables: Sequence[Staged]) -> Staged:
    """Union staged tables that share a schema by reading them in a single scan."""
    if len(tables) == 1:
        return tables[0]
    first = tables[0].frame
    paths = tuple(path for table in tables for path in table.paths)
    frame = first.sparkSession.read.schema(first.schema).parquet(*paths)
    return Staged(
        frame,
        paths,
        sum(table.rows for table in tables),
        sum(table.size for table in tables),
        {},
    )


def cluster_by_predicate(triples: DataFrame) -> DataFrame:
    """Cluster rows by RDF predicate within each partition to enable data skipping on the written table."""
    return triples.sortWithinPartitions(F.hash("p"))


def ensure_parallelism(frame: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work, but only if it would leave at least half the cores idle."""
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(parallelism)
        if 2 * frame.rdd.getNumPartitions() <= parallelism
        else frame
    )
