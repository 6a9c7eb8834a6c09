"""Apply each family of entailment rules in isolation to show what it contributes to a graph.

Rule names follow ter Horst, "Completeness, decidability and complexity of entailment for RDF Schema and a
semantic extension involving the OWL vocabulary" (2005). Rules are not iterated to a fixed point here; for that, use
:class:`triplemill.reasoning.reasoner.Reasoner`. ``is_new`` is true for conclusions not asserted in the graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill import namespaces as ns
from triplemill.analytics import ontology
from triplemill.functions import terms
from triplemill.graph import TRIPLE, Graph
from triplemill.operators.joins import (
    lookup_join,
    semi_join_changes,
    semi_join,
    skew_join,
    tiled_join,
    union_all,
)
from triplemill.operators.keys import aggregate_by
from triplemill.operators.paths import transitive_closure
from triplemill.operators.staging import Staged, stage
from triplemill.reasoning.profiles import IS_TYPE, LITERAL_OBJECT, sql_in

_MEMBERSHIP = ["member", "class_term"]


def _flag_new_conclusions(
    conclusions: DataFrame, assertions: DataFrame, keys: list[str]
) -> DataFrame:
    """Deduplicate conclusions and flag those not already asserted, in one shuffle. Non-key columns are ORed."""
    flag_aggs = [
        F.bool_or(name).alias(name) for name in conclusions.columns if name not in keys
    ]
    combined = union_all(
        conclusions.selectExpr("*", "true AS derived"),
        assertions.selectExpr(*keys, "false AS derived"),
    )
    grouped = combined.groupBy(keys).agg(
        *flag_aggs,
        F.bool_and("derived").alias("is_new"),
        F.bool_or("derived").alias("derived"),
    )
    return grouped.where("derived").drop("derived")


def _properties_with_traits(graph: Graph, *traits: str) -> DataFrame:
    return (
        graph.stated("a", "p", "trait").where(F.col("trait").isin(*traits)).distinct()
    )


def _restrictions(graph: Graph, predicate: str, filler_col: str) -> Staged:
    matches = graph.match(
        ("?restriction", "owl:onProperty", "?p"),
        ("?restriction", predicate, f"?{filler_col}"),
    )
    return stage(matches, "restrictions")


def domain_and_range(graph: Graph) -> DataFrame:
    """Infer subject and object types from property domains and ranges (rdfs2, rdfs3)."""
    axioms = graph.triples.where(sql_in("p", (ns.DOMAIN, ns.RANGE)))
    type_lookup = axioms.selectExpr(
        "s AS p", "o AS class_term", f"p = '{ns.DOMAIN}' AS by_domain"
    ).distinct()
    typed_triples = lookup_join(graph.triples, type_lookup, "p").where(
        f"by_domain OR NOT {LITERAL_OBJECT}"
    )
    conclusions = typed_triples.selectExpr(
        "if(by_domain, s, o) AS member",
        "class_term",
        "by_domain",
        "NOT by_domain AS by_range",
    )
    return _flag_new_conclusions(
        conclusions, ontology.get_asserted_types(graph), _MEMBERSHIP
    )


def subproperties(graph: Graph) -> DataFrame:
    """Compute the property hierarchy's closure and propagate each triple to its superproperties (rdfs5, rdfs7)."""
    closure = transitive_closure(graph.stated("rdfs:subPropertyOf"))
    pairs = closure.frame.where("s != o")
    superproperties = pairs.where(terms.is_iri("o")).selectExpr(
        "s AS p", "o AS broader"
    )
    conclusions = union_all(
        pairs.selectExpr("s", f"'{ns.SUBPROPERTY_OF}' AS p", "o"),
        skew_join(graph.triples, closure.side(superproperties), "p").selectExpr(
            "s", "broader AS p", "o"
        ),
    )
    conclusion_predicates = pairs.selectExpr(f"stack(2, o, '{ns.SUBPROPERTY_OF}') AS p")
    return _flag_new_conclusions(
        conclusions,
        semi_join_changes(graph.triples, closure, "p", conclusion_predicates),
        TRIPLE,
    )


def inherited_types(graph: Graph) -> DataFrame:
    """Return each term's asserted types and all their superclasses (rdfs9, rdfs11)."""
    return ontology.get_memberships(graph).selectExpr(
        *_MEMBERSHIP, "NOT is_direct AS is_new"
    )


def identity_from_keys(graph: Graph) -> DataFrame:
    """Infer pairs of identical terms from functional and inverse functional properties (rdfp1, rdfp2)."""
    key_properties = _properties_with_traits(
        graph, ns.FUNCTIONAL, ns.INVERSE_FUNCTIONAL
    )
    keyed_terms = (
        lookup_join(
            graph.triples,
            key_properties.selectExpr("p", f"trait = '{ns.FUNCTIONAL}' AS functional"),
            "p",
        )
        .where(f"NOT (functional AND {LITERAL_OBJECT})")
        .selectExpr(
            "if(functional, s, o) AS holder",
            "p",
            "functional",
            "if(functional, o, s) AS term",
        )
    )
    key_cols = ["holder", "p", "functional"]
    shared_keys = aggregate_by(
        keyed_terms, key_cols, F.expr("min(term) != max(term) AS several")
    ).where("several")
    candidates = stage(
        semi_join(keyed_terms, shared_keys, key_cols).distinct(), "key-groups"
    ).frame
    left, right = (
        candidates.withColumnRenamed("term", name) for name in ("term_a", "term_b")
    )
    return (
        tiled_join(left, right, key_cols)
        .where("term_a < term_b")
        .groupBy("term_a", "term_b")
        .agg(
            F.expr("bool_or(functional) AS by_functional"),
            F.expr("bool_or(NOT functional) AS by_inverse_functional"),
        )
    )


def symmetric_and_inverse(graph: Graph) -> DataFrame:
    """Infer the reverse of each link whose property is symmetric or has an inverse (rdfp3, rdfp8)."""
    inverse_pairs = union_all(
        _properties_with_traits(graph, ns.SYMMETRIC).selectExpr("p", "p AS opposite"),
        graph.stated("owl:inverseOf", "p", "opposite"),
        graph.stated("owl:inverseOf", "opposite", "p"),
    )
    axioms = stage(
        inverse_pairs.where(terms.is_iri("opposite")).distinct(), "opposites"
    )
    links = graph.triples.where(f"NOT {LITERAL_OBJECT}")
    conclusions = skew_join(links, axioms.side(), "p").selectExpr(
        "o AS s", "opposite AS p", "s AS o"
    )
    return _flag_new_conclusions(
        conclusions,
        semi_join_changes(links, axioms, "p", axioms.frame.selectExpr("opposite AS p")),
        TRIPLE,
    )


def transitive_properties(graph: Graph) -> DataFrame:
    """Compute the closure of all properties declared transitive in one shared iterative loop (rdfp4)."""
    edges = lookup_join(
        graph.triples.select(TRIPLE),
        _properties_with_traits(graph, ns.TRANSITIVE),
        "p",
        "left_semi",
    )
    return transitive_closure(edges, by=["p"]).frame.selectExpr(
        *TRIPLE, "steps > 1 AS is_new"
    )


def _hierarchy_edges(
    graph: Graph, hierarchy_predicate: str, equivalence_predicate: str, node_type: str
) -> DataFrame:
    edges = union_all(
        graph.stated(hierarchy_predicate),
        graph.stated(equivalence_predicate).selectExpr(
            "stack(2, s, o, o, s) AS (s, o)"
        ),
        semi_join(graph.stated(ns.SAME_AS), graph.match(("?s", "a", node_type)), "s"),
    )
    return edges.selectExpr(
        f"'{hierarchy_predicate}' AS p",
        f"'{equivalence_predicate}' AS mutual_p",
        "s",
        "o",
    )


def equivalences(graph: Graph) -> DataFrame:
    """Return both hierarchies closed under equivalence and identity, and their equivalent pairs (rdfp9, 10, 12, 13)."""
    resource_graph = graph.with_triples(graph.triples.where(f"NOT {LITERAL_OBJECT}"))
    edges = union_all(
        _hierarchy_edges(
            resource_graph, ns.SUBCLASS_OF, ns.EQUIVALENT_CLASS, ns.OWL_CLASS
        ),
        _hierarchy_edges(
            resource_graph, ns.SUBPROPERTY_OF, ns.EQUIVALENT_PROPERTY, ns.RDF_PROPERTY
        ),
    )
    pairs = transitive_closure(
        stage(edges, "steps").frame, by=["p", "mutual_p"]
    ).frame.where("s != o")
    equivalent_pairs = skew_join(
        pairs, pairs.selectExpr("o AS s", "p", "s AS o"), TRIPLE, "left_semi"
    )
    conclusions = union_all(
        pairs.select(TRIPLE), equivalent_pairs.selectExpr("s", "mutual_p AS p", "o")
    )
    predicates = (
        ns.SUBCLASS_OF,
        ns.EQUIVALENT_CLASS,
        ns.SUBPROPERTY_OF,
        ns.EQUIVALENT_PROPERTY,
    )
    return _flag_new_conclusions(
        conclusions, graph.triples.where(sql_in("p", predicates)), TRIPLE
    )


def has_value(graph: Graph) -> DataFrame:
    """Apply ``owl:hasValue`` restrictions to infer types from values and values from types (rdfp14)."""
    restrictions = _restrictions(graph, "owl:hasValue", "o")
    asserted_values = semi_join_changes(
        graph.triples.select(TRIPLE), restrictions, ["o", "p"]
    )
    members = ontology.get_memberships(graph, restrictions.frame.select("restriction"))
    inferred_types = skew_join(asserted_values, restrictions.side(), ["o", "p"])
    restriction_members = members.selectExpr("member AS s", "class_term AS restriction")
    inferred_values = skew_join(restriction_members, restrictions.side(), "restriction")
    conclusions = union_all(
        inferred_types.selectExpr("s", f"'{ns.RDF_TYPE}' AS p", "restriction AS o"),
        inferred_values.where(terms.is_iri("p")).select(TRIPLE),
    )
    asserted_types = semi_join_changes(
        graph.triples.where(IS_TYPE),
        restrictions,
        "o",
        restrictions.frame.selectExpr("restriction AS o"),
    )
    return _flag_new_conclusions(
        conclusions, union_all(asserted_values, asserted_types), TRIPLE
    )


def _restricted_links(
    graph: Graph, restrictions: Staged, class_col: str, member_col: str
) -> DataFrame:
    """Return the links on each restriction's property whose ``member_col`` belongs to the class in ``class_col``.

    Members are joined to restrictions first. Joining links to restrictions on the property alone would fan out each
    link to all the restrictions on that property.
    """
    members = ontology.get_memberships(graph, restrictions.frame.select(class_col))
    member_restrictions = skew_join(
        members.selectExpr(f"member AS {member_col}", f"class_term AS {class_col}"),
        restrictions.side(),
        class_col,
    )
    links = semi_join_changes(graph.triples.select(TRIPLE), restrictions, "p").where(
        f"NOT {LITERAL_OBJECT}"
    )
    return skew_join(links, member_restrictions, [member_col, "p"])


def some_values(graph: Graph) -> DataFrame:
    """Find the terms that satisfy existential restrictions, with the number of distinct matching values (rdfp15)."""
    links = _restricted_links(
        graph, _restrictions(graph, "owl:someValuesFrom", "filler"), "filler", "o"
    )
    return links.groupBy(F.col("s").alias("member"), "restriction").agg(
        F.count_distinct("o").alias("witness_count")
    )


def all_values(graph: Graph) -> DataFrame:
    """Infer the types of property values from the universal restrictions on their subject (rdfp16)."""
    links = _restricted_links(
        graph, _restrictions(graph, "owl:allValuesFrom", "filler"), "restriction", "s"
    )
    return _flag_new_conclusions(
        links.selectExpr("o AS member", "filler AS class_term"),
        ontology.get_asserted_types(graph),
        _MEMBERSHIP,
    )
