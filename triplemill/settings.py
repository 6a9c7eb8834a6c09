"""Library settings, stored as Spark configuration entries, and a SparkSession builder with suitable defaults."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from triplemill.namespaces import PREFIX_SETS

NAMESPACES = "spark.triplemill.namespaces"
BROADCAST_BYTES = "spark.triplemill.broadcastBytes"
TILE_ROWS = "spark.triplemill.tileRows"
TASK_ROWS = "spark.triplemill.taskRows"
BLOCK_BYTES = "spark.triplemill.blockBytes"
BUCKET_BYTES = "spark.triplemill.bucketBytes"
MERGE_BATCHES = "spark.triplemill.mergeBatches"

# Options that must be set before Spark starts.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Spark regenerates the plan description after every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs repeat the same plans; a larger cache avoids recompiling the generated code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Every aggregate and hash join allocates at least one memory page, and late iterations have only a few rows.
    "spark.buffer.pageSize": "2m",
    # Recording the Python call site of every column expression triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "triplemill", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, applying ``options`` on top of ``STARTUP_DEFAULTS``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_DEFAULTS, **(options or {})}
    )
    return builder.getOrCreate()


def prefixes(spark: SparkSession) -> Mapping[str, str]:
    """Return the prefix map used to expand names such as ``chebi:24431``: ``example`` (default) or ``public``."""
    name = spark.conf.get(NAMESPACES, "example")
    if name not in PREFIX_SETS:
        raise ValueError(
            f"{NAMESPACES} must be one of {', '.join(PREFIX_SETS)}, not {name!r}"
        )
    return PREFIX_SETS[name]


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for staged tables, in measured, uncompressed bytes."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def tile_rows(spark: SparkSession) -> int:
    """Return the number of rows per join key and side that a task processes in a many-to-many join."""
    return int(spark.conf.get(TILE_ROWS, "1000"))


def task_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task for aggregations with nearly as many groups as rows."""
    return max(1, int(spark.conf.get(TASK_ROWS, "500000")))


def block_bytes(spark: SparkSession) -> int:
    """Return the size above which a Turtle or RDF/XML document is split and parsed in parallel."""
    return int(spark.conf.get(BLOCK_BYTES, str(4 << 20)))


def bucket_bytes(spark: SparkSession) -> int:
    """Return the target maximum uncompressed size of a key bucket in a maintained table."""
    return int(spark.conf.get(BUCKET_BYTES, str(16 << 20)))


def merge_batches(spark: SparkSession) -> int:
    """Return how many batches of a maintained table, or earlier merge outputs, are compacted into one."""
    return max(2, int(spark.conf.get(MERGE_BATCHES, "8")))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, used to parallelize expensive steps with small inputs."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
