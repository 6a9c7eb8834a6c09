"""Streaming ingestion of N-Triples lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill.graph import TRIPLE
from triplemill.operators.staging import stage, ensure_parallelism
from triplemill.sinks.tables import BatchTable
from triplemill.sources.ntriples import parse_lines
from triplemill.sources.records import get_rejected_records, statements
from triplemill.streaming.maintained import MaintainedTables

_COUNT_EXPRESSIONS = {
    "statement_count": "count(s)",
    "skipped_count": "count_if(s IS NULL AND reason IS NULL)",
    "rejected_count": "count(reason)",
}


class LineIngest(MaintainedTables):
    """Parse ``(file_path, line_no, line_text)`` rows, append triples with provenance and quarantine invalid lines."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        provenance_schema = "file_path string, line_no long"
        self.statements = BatchTable(
            spark,
            f"{path}/statements",
            f"{provenance_schema}, s string, p string, o string",
        )
        self.quarantine = BatchTable(
            spark,
            f"{path}/quarantine",
            f"{provenance_schema}, reason string, raw_text string",
        )
        count_schema = ", ".join(f"{name} long" for name in _COUNT_EXPRESSIONS)
        self.tallies = BatchTable(
            spark, f"{path}/tallies", f"file_path string, {count_schema}"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        records = stage(parse_lines(ensure_parallelism(batch_df)), "records").frame
        self.statements.write(batch_id, statements(records))
        self.quarantine.write(batch_id, get_rejected_records(records))
        aggregations = (
            F.expr(expression).alias(name)
            for name, expression in _COUNT_EXPRESSIONS.items()
        )
        self.tallies.write(batch_id, records.groupBy("file_path").agg(*aggregations))

    def result(self) -> DataFrame:
        """Return per-file counts of parsed, skipped and rejected lines and of distinct triples."""
        batch_id = self.tallies.next_batch()
        line_counts = (
            self.tallies.read(batch_id)
            .groupBy("file_path")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_EXPRESSIONS))
        )
        triple_counts = (
            self.statements.read(batch_id)
            .groupBy("file_path")
            .agg(F.count_distinct(*TRIPLE).alias("triple_count"))
        )
        return line_counts.join(triple_counts, "file_path", "left").fillna(0)
