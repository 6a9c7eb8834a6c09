"""Deduplicate and aggregate triple feed messages. A message may be redelivered at any time but is counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill import settings
from triplemill.graph import TRIPLE
from triplemill.namespaces import expand
from triplemill.operators.joins import union_all, anti_join_changes
from triplemill.operators.sizing import distinct_rows
from triplemill.operators.staging import stage
from triplemill.sinks.tables import BatchTable, KeyedTable
from triplemill.streaming.maintained import BASE_BATCH, MaintainedTables

_MICROSECONDS_PER_DAY = 86_400_000_000


def _deduplicate_across_batches(
    batch_df: DataFrame, state_table: BatchTable, batch_id: int
) -> DataFrame:
    """Record and return the rows whose key is in no earlier batch. Assumes rows with the same key are identical."""
    incoming = stage(batch_df.distinct(), "offered")
    unseen = stage(
        anti_join_changes(
            incoming, state_table.near(incoming.frame, batch_id), list(state_table.keys)
        ),
        "first-seen",
    )
    state_table.write(batch_id, unseen.frame)
    return unseen.frame


class MergedGraph(MaintainedTables):
    """Maintain a deduplicated graph table of base and streamed triples, with each triple's delivery history."""

    def __init__(self, spark: SparkSession, path: str, base_triples: DataFrame):
        """``base_triples`` is the initial snapshot; it is read only when the tables are first created."""
        super().__init__(spark, path)
        self.messages = BatchTable(
            spark, f"{path}/messages", "feed_id long", ("feed_id",)
        )
        self.graph = KeyedTable(
            spark,
            f"{path}/graph",
            "s string, p string, o string, message_count long, first_arrived_at timestamp, "
            "last struct<arrived_at: timestamp, feed_id: long, g: string>, was_known boolean",
            keys=tuple(TRIPLE),
        )
        if not self.graph.has(BASE_BATCH):
            base_rows = distinct_rows(base_triples.select(TRIPLE)).selectExpr(
                "*", "0L AS message_count", "true AS was_known"
            )
            self.graph.write(
                BASE_BATCH, union_all(self.graph.read(BASE_BATCH), base_rows)
            )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = _deduplicate_across_batches(
            batch_df, self.messages, batch_id
        ).selectExpr(
            *TRIPLE,
            "1L AS message_count",
            "arrived_at AS first_arrived_at",
            "struct(arrived_at, feed_id, g) AS last",
            "false AS was_known",
        )
        self.graph.upsert(
            batch_id,
            changes,
            message_count=F.sum("message_count"),
            first_arrived_at=F.min("first_arrived_at"),
            last=F.max("last"),
            was_known=F.bool_or("was_known"),
        )

    def result(self) -> DataFrame:
        """Return the delivered triples with their history. ``was_known`` flags those in the initial snapshot."""
        return self.graph.changed_after(BASE_BATCH).selectExpr(
            *TRIPLE,
            "message_count",
            "first_arrived_at",
            "last.arrived_at AS last_arrived_at",
            "last.g AS last_g",
            "was_known",
        )


class DailyLinks(MaintainedTables):
    """Count linked publications per UTC event date and compound. Late messages update their original event date."""

    _DAY = ("link_day", "compound")
    _COUNTS = ("publication_count", "message_count", "late_count")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        key_schema = "link_day date, compound string"
        self.messages = BatchTable(
            spark, f"{path}/messages", "feed_id long", ("feed_id",)
        )
        self.links = BatchTable(
            spark,
            f"{path}/links",
            f"{key_schema}, publication string",
            (*self._DAY, "publication"),
        )
        count_schema = ", ".join(f"{name} long" for name in self._COUNTS)
        self.counts = KeyedTable(
            spark, f"{path}/counts", f"{key_schema}, {count_schema}", keys=self._DAY
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Use days since the epoch so the result does not depend on the session time zone.
        event_micros = "unix_micros(coalesce(stated_at, arrived_at))"
        epoch_day = f"({event_micros} - pmod({event_micros}, {_MICROSECONDS_PER_DAY})) div {_MICROSECONDS_PER_DAY}"
        links = batch_df.where(
            F.col("p") == expand("cito:isDiscussedBy", settings.prefixes(self.spark))
        ).selectExpr(
            "feed_id",
            f"date_from_unix_date(int({epoch_day})) AS link_day",
            "s AS compound",
            "o AS publication",
            f"unix_micros(arrived_at) - {event_micros} > {_MICROSECONDS_PER_DAY} AS is_late",
        )
        new_messages = _deduplicate_across_batches(links, self.messages, batch_id)
        new_links = _deduplicate_across_batches(
            new_messages.select(self.links.columns), self.links, batch_id
        )
        changes = union_all(
            new_links.selectExpr(*self._DAY, "1L AS publication_count"),
            new_messages.selectExpr(
                *self._DAY, "1L AS message_count", "bigint(is_late) AS late_count"
            ),
        )
        self.counts.upsert(
            batch_id, changes.fillna(0), **{name: F.sum(name) for name in self._COUNTS}
        )

    def result(self) -> DataFrame:
        return self.counts.current()
