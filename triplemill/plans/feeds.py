"""Streaming jobs that process all available input and then stop.

Each job stores its tables and checkpoint in ``output``. Rerunning with the same folder resumes from the
checkpoint. If ``output`` is omitted, the job starts from the beginning in a new scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from triplemill import folders
from triplemill.sources.tables import read_graph, stream_table
from triplemill.streaming.class_counts import ClassCounts
from triplemill.streaming.deliveries import DailyLinks, MergedGraph
from triplemill.streaming.ingest import LineIngest
from triplemill.streaming.memberships import NewMemberships


def stream_ingest_ntriples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest N-Triples lines incrementally, quarantine invalid lines and track counts per file."""
    job = LineIngest(spark, output or folders.allocate_scratch_folder(spark, "ingest"))
    return job.catch_up(stream_table(spark, data_dir, "ntriples_lines"))


def stream_merge_triples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed into the stored graph, deduplicating triples and tracking their delivery history."""
    job = MergedGraph(
        spark,
        output or folders.allocate_scratch_folder(spark, "merged"),
        read_graph(spark, data_dir).triples,
    )
    return job.catch_up(stream_table(spark, data_dir, "triple_feed"))


def stream_class_publication_count(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    active_by_value: bool = False,
) -> DataFrame:
    """Update the publication count per chemical class as links, types and subject terms arrive."""
    output = output or folders.allocate_scratch_folder(spark, "class-counts")
    job = ClassCounts(spark, output, read_graph(spark, data_dir), active_by_value)
    return job.catch_up(stream_table(spark, data_dir, "triple_feed"))


def stream_inherited_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the class memberships that the feed's type and subclass links add to the stored graph."""
    job = NewMemberships(
        spark,
        output or folders.allocate_scratch_folder(spark, "memberships"),
        read_graph(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "triple_feed"))


def stream_daily_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the feed's publication links by compound and day, including late-arriving statements."""
    job = DailyLinks(
        spark, output or folders.allocate_scratch_folder(spark, "daily-links")
    )
    return job.catch_up(stream_table(spark, data_dir, "triple_feed"))
