"""Jobs that compute the entailments of a graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill import folders
from triplemill.analytics import class_counts
from triplemill.graph import TRIPLE
from triplemill.reasoning import identity, proofs, single_rules
from triplemill.reasoning.profiles import RDFS
from triplemill.reasoning.reasoner import Reasoner
from triplemill.reasoning.stored import InferredGraph
from triplemill.sources.tables import read_graph, read_table


def infer_owl_horst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph with all its OWL-Horst entailments."""
    return Reasoner(read_graph(spark, data_dir).triples).closure()


def infer_rdfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph with its RDFS entailments: domains, ranges, subproperties and subclasses."""
    return Reasoner(read_graph(spark, data_dir).triples, RDFS).closure()


def class_publication_count_inferred(
    spark: SparkSession, data_dir: str, active_by_value: bool = False
) -> DataFrame:
    """Count publications per chemical class after reasoning, to include inherited types, inverse links and aliases."""
    graph = read_graph(spark, data_dir)
    return class_counts.count_class_publications(
        graph.with_triples(Reasoner(graph.triples).triples()), active_by_value
    )


def explain_entailments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inferred triple with a rule and premises that derive it, for tracing back to asserted triples."""
    return proofs.explain(read_graph(spark, data_dir).triples)


def extend_inferred_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the graph's closure as a table in ``output``, extend it with the feed and return the added triples."""
    inferred_graph = InferredGraph(
        spark, output or folders.allocate_scratch_folder(spark, "inferred-graph")
    )
    inferred_graph.deliver(read_graph(spark, data_dir).triples)
    return inferred_graph.deliver(read_table(spark, data_dir, "triple_feed"))


def withdraw_source_entailments(
    spark: SparkSession, data_dir: str, source: str = "curated"
) -> DataFrame:
    """Return the asserted and inferred triples that removing one named graph would retract.

    These are the delta from adding that graph to the closure of the other graphs, so only one closure is computed.
    """
    triples = read_graph(spark, data_dir).triples
    is_withdrawn = F.col("g").eqNullSafe(source)
    retracted_triples = Reasoner(triples.where(~is_withdrawn)).extend(
        triples.where(is_withdrawn)
    )
    return retracted_triples.selectExpr(*TRIPLE, "NOT is_new AS was_stated")


def same_as_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of terms connected by ``owl:sameAs`` links."""
    return identity.alias_groups(read_graph(spark, data_dir))


def merge_identical_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the graph to use one canonical term for each group of aliases."""
    return identity.merge_aliases(read_graph(spark, data_dir))


def infer_same_as_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``owl:sameAs`` closure and copy every triple to the aliases of its subject and object."""
    return identity.alias_copies(read_graph(spark, data_dir))


def infer_identity_from_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which terms are identical from functional and inverse functional properties."""
    return single_rules.identity_from_keys(read_graph(spark, data_dir))


def infer_domain_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer types from property domains and ranges."""
    return single_rules.domain_and_range(read_graph(spark, data_dir))


def infer_subproperties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the closure of the property hierarchy and propagate every triple to its superproperties."""
    return single_rules.subproperties(read_graph(spark, data_dir))


def infer_inherited_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's asserted types and all their superclasses."""
    return single_rules.inherited_types(read_graph(spark, data_dir))


def infer_symmetric_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the reverse of each link whose property is symmetric or has an inverse."""
    return single_rules.symmetric_and_inverse(read_graph(spark, data_dir))


def infer_transitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the closure of every property that is declared transitive."""
    return single_rules.transitive_properties(read_graph(spark, data_dir))


def infer_equivalences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class and property hierarchies closed under equivalence and identity, with their equivalent pairs."""
    return single_rules.equivalences(read_graph(spark, data_dir))


def infer_has_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``owl:hasValue`` restrictions to infer types from values and values from types."""
    return single_rules.has_value(read_graph(spark, data_dir))


def infer_some_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms that satisfy existential restrictions, such as compounds discussed by some review."""
    return single_rules.some_values(read_graph(spark, data_dir))


def infer_all_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the types of property values from universal restrictions."""
    return single_rules.all_values(read_graph(spark, data_dir))
