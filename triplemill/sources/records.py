"""Output schema shared by all RDF readers.

A *record* is a row ``(file_path, line_no, s, p, o, reason, raw_text)``. It is a parsed statement if ``s`` is set and
a rejected record if ``reason`` is set. Otherwise it represents a blank line, a comment or a document without triples.
``line_no`` is 0 for whole documents. A large rejected file produces one rejected record per text block, ordered by
``line_no``.
"""

from pyspark.sql import DataFrame

RECORD_SCHEMA = "file_path string, line_no bigint, s string, p string, o string, reason string, raw_text string"


def statements(records: DataFrame) -> DataFrame:
    """Return the parsed triples with their source file and line number."""
    return records.where("s IS NOT NULL").drop("reason", "raw_text")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the lines and documents that failed to parse, with the rejection reason and raw text."""
    return records.where("reason IS NOT NULL").drop("s", "p", "o")


def quarantine(records: DataFrame, path: str) -> DataFrame:
    """Overwrite the quarantine table at ``path`` with the rejected records and return that table."""
    rejected = get_rejected_records(records)
    rejected.write.mode("overwrite").parquet(path)
    return records.sparkSession.read.schema(rejected.schema).parquet(path)
