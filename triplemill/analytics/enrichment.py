"""Descriptor enrichment analysis using Fisher's exact test with false discovery rate correction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.analytics import associations, class_counts, literature
from triplemill.functions import statistics
from triplemill.graph import Graph
from triplemill.operators import ranking
from triplemill.operators.joins import lookup_join, semi_join, skew_join
from triplemill.operators.staging import stage

_MARGINS = ["together", "entity_total", "descriptor_total"]


def _add_q_values(contingency_tables: DataFrame, num_tests: int) -> DataFrame:
    """Add the Benjamini-Hochberg ``q_value``. Each row represents ``copies`` tests with the same ``p_value``.

    Ranks are weighted by ``copies``. The two cumulative passes order ties oppositely, so tied rows share a q-value.
    """
    ranked = ranking.running_sum(
        contingency_tables.withColumnRenamed("copies", "rank"),
        "rank",
        ["p_value", *_MARGINS],
    )
    scaled = ranked.withColumn(
        "q_value", F.col("p_value") * (F.lit(num_tests) / F.col("rank"))
    )
    return ranking.running_min(scaled, "q_value", [F.desc("rank")]).drop("rank")


def _compute_pair_enrichment(
    pair_counts: DataFrame, mentions: DataFrame, descriptors: DataFrame, entity_col: str
) -> DataFrame:
    """Test ``(entity_col, descriptor, together)`` co-occurrence counts for enrichment in their source corpus.

    ``mentions`` holds the corpus's distinct ``(entity_col, publication)`` rows and ``descriptors`` its distinct
    ``(publication, descriptor)`` rows. Most pairs share their 2x2 contingency table with many others, so each
    distinct table is tested and ranked once.
    """
    corpus_total = mentions.select("publication").distinct().count()
    entity_totals = mentions.groupBy(entity_col).agg(F.count("*").alias("entity_total"))
    descriptor_totals = descriptors.groupBy("descriptor").agg(
        F.count("*").alias("descriptor_total")
    )
    staged_pairs = stage(
        skew_join(
            skew_join(pair_counts, entity_totals, entity_col),
            descriptor_totals,
            "descriptor",
        ),
        "pairs",
    )

    joint_count, entity_count, descriptor_count = map(F.col, _MARGINS)
    cells = (
        joint_count,
        entity_count - joint_count,
        descriptor_count - joint_count,
        corpus_total - entity_count - descriptor_count + joint_count,
    )
    contingency_tables = staged_pairs.frame.groupBy(_MARGINS).agg(
        F.count("*").alias("copies")
    )
    test_results = contingency_tables.withColumns(
        {
            "corpus_total": F.lit(corpus_total).cast("bigint"),
            "odds_ratio": statistics.odds_ratio(*cells),
            "p_value": statistics.fisher_greater(*cells),
        }
    )
    adjusted = lookup_join(
        staged_pairs.frame, _add_q_values(test_results, staged_pairs.rows), _MARGINS
    )
    result = adjusted.select(
        entity_col,
        "descriptor",
        *_MARGINS,
        "corpus_total",
        "odds_ratio",
        "p_value",
        "q_value",
    )
    return result.withColumnRenamed("entity_total", f"{entity_col}_total")


def _compute_mention_enrichment(
    mentions: DataFrame, descriptors: DataFrame, entity_col: str
) -> DataFrame:
    """Test each co-occurring entity and descriptor, using the publications in ``mentions`` as the corpus."""
    distinct_mentions = stage(
        mentions.select(entity_col, "publication").distinct(), "mentions"
    ).frame
    cooccurrences = skew_join(distinct_mentions, descriptors, "publication")
    pair_counts = cooccurrences.groupBy(entity_col, "descriptor").agg(
        F.count("*").alias("together")
    )
    return _compute_pair_enrichment(
        pair_counts,
        distinct_mentions,
        semi_join(descriptors, distinct_mentions, "publication"),
        entity_col,
    )


def compute_compound_enrichment(graph: Graph) -> DataFrame:
    """Compute descriptor enrichment per compound, over publications with both a compound and a descriptor."""
    return _compute_mention_enrichment(*associations.build_corpus(graph), "compound")


def compute_class_enrichment(graph: Graph) -> DataFrame:
    """Compute descriptor enrichment per chemical class, using its asserted members."""
    links, descriptors = associations.build_corpus(graph)
    return _compute_mention_enrichment(
        skew_join(links, class_counts.get_compound_classes(graph), "compound"),
        descriptors,
        "class_term",
    )


def compute_taxon_enrichment(graph: Graph) -> DataFrame:
    """Compute descriptor enrichment per chemical taxon, including descendant taxa."""
    links, descriptors = associations.build_corpus(graph)
    return _compute_mention_enrichment(
        skew_join(links, associations.get_compound_taxa(graph), "compound"),
        descriptors,
        "taxon",
    )


def compute_descriptor_pair_enrichment(graph: Graph) -> DataFrame:
    """Compute enrichment per unordered pair of distinct descriptors, over all publications with a descriptor."""
    descriptors = stage(
        literature.get_publication_descriptors(graph), "publication-descriptors"
    ).frame
    pair_counts = associations.count_cooccurrences(descriptors).toDF(
        "descriptor_a", "descriptor", "together"
    )
    mentions = descriptors.withColumnRenamed("descriptor", "descriptor_a")
    test_results = _compute_pair_enrichment(
        pair_counts, mentions, descriptors, "descriptor_a"
    )
    return test_results.withColumnsRenamed(
        {"descriptor": "descriptor_b", "descriptor_total": "descriptor_b_total"}
    )
