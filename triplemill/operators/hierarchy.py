"""Propagate rows to all ancestors in a hierarchy using its precomputed transitive closure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.operators.joins import lookup_join, semi_join, skew_join
from triplemill.operators.paths import single_node, transitive_closure
from triplemill.operators.sizing import distinct_rows, repartition_for_grouping
from triplemill.operators.staging import stage


class Hierarchy:
    """The transitive closure of edges ``(s, o)`` directed from a narrower to a broader term."""

    def __init__(self, edges: DataFrame):
        self._closure = transitive_closure(edges)

    @property
    def pairs(self) -> DataFrame:
        """The closure as ``(s, o, steps)`` rows. A term is paired with itself only if it is part of a cycle."""
        return self._closure.frame

    def descendants(self, root: str) -> DataFrame:
        """Return the terms ``s`` that reach ``root`` in one or more steps."""
        return self.pairs.where(F.col("o") == root).select("s")

    def subtree(self, root: str) -> DataFrame:
        """Return ``root`` and its descendants."""
        return (
            self.descendants(root)
            .union(single_node(self.pairs.sparkSession, root))
            .distinct()
        )

    def copy_upwards(
        self, rows: DataFrame, column: str, targets: DataFrame | None = None
    ) -> DataFrame:
        """Replicate each row for the term in ``column`` and for each of its ancestors.

        The added ``is_direct`` column flags the row with the original term. ``targets``, a single-column
        DataFrame, restricts the output to the given terms.
        """
        if targets is None:
            ancestors = self.pairs.selectExpr(
                "s", "explode(if(steps = 1, array(s, o), array(o)))"
            ).distinct()
            joined = skew_join(
                rows,
                self._closure.side(ancestors.toDF(column, "_ancestor")),
                column,
                "left",
            )
        else:
            terms = targets.toDF("o").distinct()
            ancestors = semi_join(
                self.pairs.where("s != o").select("s", "o"), terms, "o"
            ).union(terms.select("o", "o"))
            joined = lookup_join(rows, ancestors.toDF(column, "_ancestor"), column)
        ancestor_sql = f"coalesce(_ancestor, {column})"
        projection = (
            f"{ancestor_sql} AS {column}" if name == column else name
            for name in rows.columns
        )
        return joined.selectExpr(*projection, f"{ancestor_sql} = {column} AS is_direct")

    def _most_copies(self, rows: DataFrame, column: str) -> int:
        """Compute an upper bound on the row count of :meth:`copy_upwards` from per-term counts."""
        row_counts = rows.groupBy(F.col(column).alias("s")).agg(
            F.count("*").alias("held")
        )
        ancestor_counts = self.pairs.groupBy("s").agg(F.count("*").alias("above"))
        counts = skew_join(row_counts, self._closure.side(ancestor_counts), "s", "left")
        return counts.selectExpr(
            "coalesce(sum(held * (1 + coalesce(above, 0))), 0)"
        ).first()[0]

    def lift(
        self,
        rows: DataFrame,
        column: str,
        targets: DataFrame | None = None,
        count: int | None = None,
    ) -> DataFrame:
        """Return the deduplicated rows of :meth:`copy_upwards`, with ``is_direct`` set if any duplicate is direct.

        If the closure can be broadcast, rows that differ only in their term (at most one per term) are co-located
        first. They are then replicated and deduplicated within each partition, so the fan-out is never shuffled.
        Either way, the partition count scales with the number of replicated rows. Pass ``count``, the approximate
        number of input rows, to avoid counting them.
        """
        deduped = stage(distinct_rows(rows, count), "to-lift").frame
        max_rows = self._most_copies(deduped, column)
        other_cols = [name for name in rows.columns if name != column]
        if self._closure.is_small:
            replicated = self.copy_upwards(
                repartition_for_grouping(deduped, other_cols, max_rows), column, targets
            )
        else:
            replicated = repartition_for_grouping(
                self.copy_upwards(deduped, column, targets), rows.columns, max_rows
            )
        return replicated.groupBy(rows.columns).agg(
            F.bool_or("is_direct").alias("is_direct")
        )
