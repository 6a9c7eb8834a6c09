"""Incrementally maintain inherited class memberships from a stream of type and subclass edges."""

from pyspark.sql import DataFrame, SparkSession

from triplemill.graph import Graph
from triplemill.operators.joins import skew_join, union_all
from triplemill.operators.paths import closure_delta, compose, transitive_closure
from triplemill.operators.staging import Staged, stage
from triplemill.sinks.tables import BatchTable
from triplemill.streaming.maintained import BASE_BATCH, MaintainedTables


class NewMemberships(MaintainedTables):
    """Appends each membership, asserted or inherited, that is not already in the stored graph.

    State holds only asserted types and the transitive closure of the class hierarchy. The far larger table of all
    memberships is never materialized: a batch recomputes existing memberships only for the terms it assigns a class
    to. Only a batch that extends the hierarchy requires full table scans.
    """

    def __init__(self, spark: SparkSession, path: str, base_graph: Graph):
        """``base_graph`` is the initial snapshot; it is read only when the tables are first created."""
        super().__init__(spark, path)
        self.types = BatchTable(spark, f"{path}/types", "s string, o string", ("s",))
        self.superclasses = BatchTable(
            spark, f"{path}/superclasses", "s string, o string", ("s",)
        )
        self.gained = BatchTable(
            spark, f"{path}/memberships", "member string, class_term string"
        )
        if not self.superclasses.has(BASE_BATCH):
            self.types.write(BASE_BATCH, base_graph.stated("a"))
            self.superclasses.write(
                BASE_BATCH,
                transitive_closure(base_graph.stated("rdfs:subClassOf")).frame,
            )

    def _with_inherited(self, types: Staged, before_batch_id: int) -> DataFrame:
        superclasses = self.superclasses.look_up(
            types, before_batch_id, types.frame.selectExpr("o AS s")
        )
        return union_all(
            types.frame, compose(types.frame, stage(superclasses, "superclasses"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        types, subclass_delta = (
            stage(Graph(batch_df).edges(name), "delivered")
            for name in ("a", "rdfs:subClassOf")
        )
        self.types.write(batch_id, types.frame)
        if subclass_delta.rows:
            subclass_delta = closure_delta(
                self.superclasses.read(batch_id).drop("batch"), subclass_delta.frame
            )
        self.superclasses.write(batch_id, subclass_delta.frame)

        memberships_df = self._with_inherited(types, batch_id + 1)
        if subclass_delta.rows:
            memberships_df = union_all(
                memberships_df, compose(self.types.read(batch_id), subclass_delta)
            )
        candidates = stage(memberships_df.distinct(), "candidates")
        existing_types = stage(
            self.types.look_up(candidates, batch_id).drop("batch").distinct(),
            "earlier-types",
        )
        existing_memberships_df = self._with_inherited(existing_types, batch_id)
        new_memberships_df = skew_join(
            candidates.frame, existing_memberships_df, ["s", "o"], "left_anti"
        )
        self.gained.write(batch_id, new_memberships_df.toDF("member", "class_term"))

    def result(self) -> DataFrame:
        return self.gained.read().drop("batch")
