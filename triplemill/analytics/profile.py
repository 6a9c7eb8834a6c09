"""Data profiling for triple tables: duplicates, cardinalities, frequent terms and the term dictionary."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.functions import terms
from triplemill.graph import TRIPLE, Graph
from triplemill.operators.sizing import repartition_for_grouping

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
SKETCH_PRECISION = 15

# The error of the frequent-items sketch is at most this factor * row count / number of counters.
_FREQUENT_ITEMS_ERROR = 3.5


def count_triple_origins(triples: DataFrame) -> DataFrame:
    """Count the rows and named graphs in which each distinct triple occurs."""
    return (
        repartition_for_grouping(triples, TRIPLE)
        .groupBy(TRIPLE)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("g").alias("graph_count"),
            F.bool_or(F.col("g").isNull()).alias("in_default_graph"),
        )
    )


def summarise_ignoring_blank_labels(
    triples: DataFrame, *group_cols: str, rows: int = 0
) -> DataFrame:
    """Group distinct triples, ignoring blank-node labels; ``n`` is the number of triples in each group.

    ``rows`` is the triple count, if known, and is used to size the partitions.
    """
    unlabelled_cols = [
        terms.strip_blank_label("s").alias("s"),
        "p",
        terms.strip_blank_label("o").alias("o"),
    ]
    grouped = repartition_for_grouping(
        triples.select(*group_cols, *unlabelled_cols), TRIPLE, rows
    ).groupBy(*group_cols, *TRIPLE)
    return grouped.agg(F.count("*").alias("n"))


def compute_graph_sizes(quads: DataFrame) -> DataFrame:
    """Count triples and subjects per named graph and predicate. Expects distinct ``(s, p, o, g)`` rows."""
    grouped = repartition_for_grouping(quads, TRIPLE).groupBy("g", "p")
    return grouped.agg(
        F.count("*").alias("triple_count"), F.count_distinct("s").alias("subject_count")
    )


def compute_exact_statistics(triples: DataFrame) -> DataFrame:
    """Compute row, distinct and term-kind counts and maximum fan-out per named graph and predicate, in one scan."""
    triple_counts = (
        repartition_for_grouping(triples, TRIPLE)
        .groupBy("g", *TRIPLE)
        .agg(F.count("*").alias("copies"))
    )
    unpivoted = triple_counts.select(
        "g",
        "p",
        "copies",
        terms.is_literal("o").alias("has_literal"),
        (terms.is_blank("s") | terms.is_blank("o")).alias("has_blank"),
        F.expr("stack(2, true, s, false, o) AS (is_subject, term)"),
    )
    term_stats = unpivoted.groupBy("g", "p", "is_subject", "term").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("triples"),
        F.count_if("has_literal").alias("literals"),
        F.count_if("has_blank").alias("blanks"),
    )
    return term_stats.groupBy("g", "p").agg(
        F.expr("sum(copies) FILTER (WHERE is_subject) AS row_count"),
        F.expr("sum(triples) FILTER (WHERE is_subject) AS triple_count"),
        F.expr("count_if(is_subject) AS subject_count"),
        F.expr("count_if(NOT is_subject) AS object_count"),
        F.expr("sum(literals) FILTER (WHERE is_subject) AS literal_count"),
        F.expr("sum(blanks) FILTER (WHERE is_subject) AS blank_count"),
        F.expr("max(triples) FILTER (WHERE is_subject) AS max_fanout"),
    )


def estimate_statistics(
    triples: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Estimate distinct triples, subjects and objects per predicate. Only sketches are shuffled."""
    metric_columns = {
        "triple_estimate": ("s", "o"),
        "subject_estimate": ("s",),
        "object_estimate": ("o",),
    }
    estimates = (
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*columns), precision)).alias(
            name
        )
        for name, columns in metric_columns.items()
    )
    return triples.groupBy("p").agg(F.count("*").alias("row_count"), *estimates)


def find_frequent_terms(
    triples: DataFrame, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find the terms that are the subject, or the object, of at least ``share`` of rows, using fixed-size sketches.

    Terms up to ``tolerance`` below the threshold may be included. Count error is under ``tolerance`` * row count.
    """
    if not 0 < tolerance < share:
        raise ValueError("tolerance must lie between 0 and share")
    num_candidates = math.ceil(1 / (share - tolerance))
    num_counters = max(
        num_candidates, math.ceil(_FREQUENT_ITEMS_ERROR / (tolerance / 2))
    )
    sketches = triples.agg(
        F.count("*").alias("total"),
        *(
            F.expr(
                f"approx_top_k({side}, {num_candidates}, {num_counters}) AS top_{side}"
            )
            for side in ("s", "o")
        ),
    )
    return (
        sketches.selectExpr("total", "stack(2, 's', top_s, 'o', top_o) AS (side, top)")
        .selectExpr("total", "side", "inline(top) AS (term, row_estimate)")
        .where(F.col("row_estimate") >= F.col("total") * (share - tolerance / 2))
        .drop("total")
    )


def build_term_dictionary(graph: Graph) -> DataFrame:
    """Return each distinct term with its kind, text, language, datatype and ChEBI class ID."""
    decoded = (
        graph.triples.selectExpr("stack(3, s, p, o) AS term")
        .distinct()
        .select(
            "term",
            terms.kind("term").alias("kind"),
            terms.text("term").alias("term_text"),
            terms.language("term").alias("lang"),
            terms.iri_text(terms.datatype("term")).alias("datatype_iri"),
        )
    )
    return decoded.withColumn(
        "class_id", terms.str_after("term_text", graph.prefixes["chebi"])
    )
