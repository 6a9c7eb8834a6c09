"""Text writers for N-Triples, plain result lines, and documents with a header and footer."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill import settings
from triplemill.functions import terms
from triplemill.graph import TRIPLE
from triplemill.sources.ntriples import is_valid_triple

MAX_NTRIPLES_FILES = 64


def write_ntriples(
    triples: DataFrame,
    path: str,
    overwrite: bool = False,
    max_files: int | None = MAX_NTRIPLES_FILES,
) -> None:
    """Write one N-Triples line per row, skipping rows that are not valid RDF triples.

    Fails if the folder exists, unless ``overwrite`` is set. ``max_files`` limits the number of write tasks; ``None``
    disables the limit. If the session has more shuffle partitions, an extra shuffle preserves upstream parallelism.
    """
    lines = triples.where(is_valid_triple()).select(
        F.concat_ws(" ", *TRIPLE, F.lit(".")).alias("line")
    )
    if max_files is not None:
        needs_shuffle = settings.shuffle_partitions(triples.sparkSession) > max_files
        # Hash partition by line, since round-robin partitioning would make Spark sort all lines first.
        lines = (
            lines.repartition(max_files, "line")
            if needs_shuffle
            else lines.coalesce(max_files)
        )
    writer = lines.write.option("maxRecordsPerFile", 0)
    writer.mode("overwrite" if overwrite else "errorifexists").text(path)


def write_first_column(solutions: DataFrame, path: str) -> None:
    """Write a result's first column as text lines with IRI brackets stripped, overwriting existing output."""
    first_column = solutions[0].cast("string")
    solutions.select(terms.display_text(first_column)).write.mode("overwrite").text(
        path
    )


def write_documents(
    df: DataFrame,
    path: str,
    header: str,
    footer: str,
    to_lines: Callable[[pa.RecordBatch], pa.Array],
) -> None:
    """Write each partition as one file with a header and footer, preserving row order."""

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"line": [header]})
        yield from (pa.record_batch({"line": to_lines(batch)}) for batch in batches)
        yield pa.record_batch({"line": [footer]})

    df.mapInArrow(serialize_partition, "line string").write.option(
        "maxRecordsPerFile", 0
    ).mode("overwrite").text(path)
