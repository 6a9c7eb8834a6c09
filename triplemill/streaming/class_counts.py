"""Incrementally count accepted publications per chemical class from a stream of triples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill.analytics import class_counts, literature
from triplemill.analytics.thesaurus import Thesaurus, get_thesaurus_triples
from triplemill.graph import Graph
from triplemill.operators.joins import (
    semi_join_changes,
    semi_join,
    skew_join,
    union_all,
    anti_join_changes,
)
from triplemill.operators.staging import Staged, stage
from triplemill.sinks.tables import BatchTable, KeyedTable
from triplemill.streaming.maintained import BASE_BATCH, MaintainedTables

_KEY_COLUMNS = ["class_term", "publication"]


class ClassCounts(MaintainedTables):
    """Incrementally maintain the result of :func:`triplemill.analytics.class_counts.count_class_publications`.

    Triples are append-only, so a counted (class, publication) pair is never retracted. Each batch looks up only
    the publications its triples affect and appends their uncounted pairs. The thesaurus is recomputed only if the
    batch adds to it, and headings are scanned only for newly accepted terms.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        base_graph: Graph,
        active_by_value: bool = False,
    ):
        """``base_graph`` is the initial snapshot; it is read only when the tables are first created."""

        def create_table(
            name: str, columns: list[str], num_key_columns: int = 1
        ) -> BatchTable:
            schema = ", ".join(f"{column} string" for column in columns)
            return BatchTable(
                spark, f"{path}/{name}", schema, tuple(columns[:num_key_columns])
            )

        super().__init__(spark, path)
        self._stored = base_graph
        self._active_by_value = active_by_value
        self.thesaurus = create_table("thesaurus", ["s", "p", "o"])
        self.terms = create_table("accepted_terms", ["subject_term"])
        self.headings = create_table("headings", ["publication", "subject_term"])
        self.links_to = create_table(
            "links_by_publication", ["publication", "compound"]
        )
        self.links_from = create_table("links_by_compound", ["compound", "publication"])
        self.types = create_table("types", ["compound", "class_term"])
        self.pairs = create_table("pairs", _KEY_COLUMNS, num_key_columns=2)
        self.counts = KeyedTable(
            spark,
            f"{path}/counts",
            "class_term string, publication_count long",
            ("class_term",),
        )
        if not self.counts.has(BASE_BATCH):
            self.apply(base_graph.triples, BASE_BATCH)

    def _record(self, batch_graph: Graph, batch_id: int) -> None:
        self.headings.write(batch_id, literature.get_subject_headings(batch_graph))
        self.links_to.write(batch_id, literature.get_discussions(batch_graph))
        self.links_from.write(batch_id, literature.get_discussions(batch_graph))
        self.types.write(batch_id, class_counts.get_compound_classes(batch_graph))
        self.thesaurus.write(batch_id, get_thesaurus_triples(batch_graph))
        new_terms = self.terms.read(batch_id).limit(0)
        if not self.thesaurus.batch(batch_id).isEmpty():
            thesaurus = Thesaurus(
                batch_graph.with_triples(self.thesaurus.read(batch_id + 1)),
                self._active_by_value,
            )
            new_terms = anti_join_changes(
                stage(thesaurus.accepted_terms(), "accepted"),
                self.terms.read(batch_id),
                "subject_term",
            )
        self.terms.write(batch_id, new_terms)

    def _affected_publications(self, batch_id: int) -> Staged:
        new_types = stage(self.types.batch(batch_id), "typed")
        new_terms = stage(self.terms.batch(batch_id), "new-terms")
        affected = [
            self.links_to.batch(batch_id),
            self.headings.batch(batch_id),
            self.links_from.look_up(new_types, batch_id),
        ]
        if new_terms.rows:
            affected.append(
                semi_join_changes(
                    self.headings.read(batch_id), new_terms, "subject_term"
                )
            )
        return stage(union_all(*affected).select("publication").distinct(), "affected")

    def _first_pairs(self) -> DataFrame:
        accepted = semi_join(
            self.headings.batch(BASE_BATCH),
            self.terms.batch(BASE_BATCH),
            "subject_term",
        )
        links = semi_join(self.links_to.batch(BASE_BATCH), accepted, "publication")
        return (
            skew_join(links, self.types.batch(BASE_BATCH), "compound")
            .select(_KEY_COLUMNS)
            .distinct()
        )

    def _new_pairs(self, batch_id: int) -> DataFrame:
        headings = stage(
            self.headings.look_up(self._affected_publications(batch_id), batch_id + 1),
            "headings",
        )
        accepted = stage(
            semi_join(
                headings.frame,
                self.terms.near(headings.frame, batch_id + 1),
                "subject_term",
            ),
            "valid",
        )
        links = stage(
            self.links_to.look_up(accepted, batch_id + 1).drop("batch").distinct(),
            "links",
        )
        types = self.types.look_up(links, batch_id + 1).drop("batch").distinct()
        pairs = stage(
            skew_join(links.frame, types, "compound").select(_KEY_COLUMNS).distinct(),
            "pairs",
        )
        return anti_join_changes(
            pairs, self.pairs.near(pairs.frame, batch_id), _KEY_COLUMNS
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._record(self._stored.with_triples(batch_df), batch_id)
        self.pairs.write(
            batch_id,
            (
                self._first_pairs()
                if batch_id == BASE_BATCH
                else self._new_pairs(batch_id)
            ),
        )
        count_deltas = (
            self.pairs.batch(batch_id)
            .groupBy("class_term")
            .agg(F.count("*").alias("publication_count"))
        )
        self.counts.upsert(
            batch_id, count_deltas, publication_count=F.sum("publication_count")
        )

    def result(self) -> DataFrame:
        return self.counts.current().select(
            class_counts.extract_class_id(self._stored), "publication_count"
        )
