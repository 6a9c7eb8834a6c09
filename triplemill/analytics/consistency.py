"""Consistency checks across a graph's sources, using asserted triples only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill import namespaces as ns
from triplemill.functions import terms
from triplemill.graph import TRIPLE, Graph
from triplemill.operators.joins import (
    anti_join,
    lookup_join,
    semi_join_changes,
    union_all,
)
from triplemill.operators.keys import aggregate_by
from triplemill.operators.paths import single_node
from triplemill.operators.staging import stage


def _get_subjects_with_value(
    graph: Graph, predicate: str, value: str, output_col: str
) -> DataFrame:
    return (
        graph.stated(predicate, output_col, "value")
        .where(F.col("value") == value)
        .select(output_col)
        .distinct()
    )


def find_violations(graph: Graph) -> DataFrame:
    """Return distinct ``(s, p, o, problem)`` violations. A *link* is a type, subclass or object property triple.

    - ``literal_object``: the object of a link or an ``owl:sameAs`` triple is a literal.
    - ``conflicting_value``: a functional property has multiple literal values for one subject.
    - ``undescribed_object``: a link's object is outside the standard vocabularies and never appears as a subject.
    - ``deprecated_object``: a link's object is marked as deprecated.
    """
    triples = graph.triples.select(TRIPLE)
    is_literal = terms.is_literal("o")
    builtin_properties = (
        single_node(triples.sparkSession, p).toDF("p")
        for p in (ns.RDF_TYPE, ns.SUBCLASS_OF)
    )
    object_properties = _get_subjects_with_value(
        graph, "a", graph.term("owl:ObjectProperty"), "p"
    )
    links = semi_join_changes(
        triples,
        stage(union_all(object_properties, *builtin_properties), "link-properties"),
        "p",
    )

    functional_values = lookup_join(
        triples.where(is_literal),
        _get_subjects_with_value(graph, "a", ns.FUNCTIONAL, "p"),
        "p",
        "left_semi",
    )
    conflicts = aggregate_by(
        functional_values, ["s", "p"], F.expr("min(o) != max(o) AS differs")
    ).where("differs")

    is_standard = F.lit(False)
    for prefix in ("rdf", "rdfs", "owl", "xsd"):
        is_standard |= terms.in_namespace("o", graph.prefixes[prefix])
    targets = links.where(~is_literal & ~is_standard).select("o").distinct()
    undescribed = anti_join(targets, triples.selectExpr("s AS o"), "o")
    deprecated = _get_subjects_with_value(
        graph, "owl:deprecated", f'"true"^^{ns.XSD_BOOLEAN}', "o"
    )

    # Find the invalid terms first. They are usually few enough to broadcast, which avoids shuffling the triples.
    violations = {
        "literal_object": union_all(
            links, triples.where(F.col("p") == ns.SAME_AS)
        ).where(is_literal),
        "conflicting_value": lookup_join(
            functional_values, conflicts, ["s", "p"], "left_semi"
        ),
        "undescribed_object": lookup_join(links, undescribed, "o", "left_semi"),
        "deprecated_object": lookup_join(links, deprecated, "o", "left_semi"),
    }
    return union_all(
        *(
            df.select(*TRIPLE, F.lit(name).alias("problem"))
            for name, df in violations.items()
        )
    ).distinct()
