"""Write a graph as a folder of RDF/XML files."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.functions import terms
from triplemill.graph import TRIPLE
from triplemill.operators.components import connected_components
from triplemill.operators.joins import skew_join, union_all
from triplemill.operators.staging import stage
from triplemill.sinks.text import write_documents
from triplemill.sources.ntriples import is_valid_triple
from triplemill.sources.rdfxml import RDF, SYNTAX_NAMES

logger = logging.getLogger(__name__)

_HEADER = f'<?xml version="1.0" encoding="UTF-8"?>\n<rdf:RDF xmlns:rdf="{RDF}">'
_FOOTER = "</rdf:RDF>"
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\ufffe\uffff]"
_RESERVED_PREDICATES = [
    f"<{RDF}{name}>" for name in (*SYNTAX_NAMES, "Description", "li")
]

# Latin, Greek, Cyrillic, kana, Han and Hangul letters, which all editions of XML 1.0 allow in names.
_LETTERS = "A-Za-z_À-ÖØ-öø-ıΑ-ΡΣ-ώА-я" "ぁ-ゔァ-ヺ一-龥가-힣"
_QUALIFIED_NAME = rf"\A<(.+?)([{_LETTERS}][{_LETTERS}0-9.\-]*+)>\z"


def _escape_xml(text: Column) -> Column:
    return terms.replace_each(text, _XML_ESCAPES)


def _node_attribute(term: str, iri_attribute: str) -> Column:
    return F.when(
        terms.is_blank(term), F.format_string(' rdf:nodeID="b%s"', F.hex(term))
    ).when(
        terms.is_iri(term),
        F.format_string(
            f' rdf:{iri_attribute}="%s"', _escape_xml(terms.iri_text(term))
        ),
    )


def _description_element() -> Column:
    """Serialize a triple as an ``rdf:Description`` element with the predicate's namespace declared inline."""
    namespace, name = (
        F.regexp_extract("p", _QUALIFIED_NAME, group) for group in (1, 2)
    )
    attribute = F.coalesce(
        _node_attribute("o", "resource"),
        F.concat(F.lit(' xml:lang="'), terms.language("o"), F.lit('"')),
        F.concat(
            F.lit(' rdf:datatype="'),
            _escape_xml(terms.iri_text(terms.datatype("o"))),
            F.lit('"'),
        ),
        F.lit(""),
    )
    content = F.when(terms.is_literal("o"), _escape_xml(terms.text("o"))).otherwise("")
    template = '<rdf:Description%s><p:%s xmlns:p="%s"%s>%s</p:%s></rdf:Description>'
    return F.format_string(
        template,
        _node_attribute("s", "about"),
        name,
        _escape_xml(namespace),
        attribute,
        content,
        name,
    )


def _rejection_reason() -> Column:
    return (
        F.when(~is_valid_triple(), "not a valid RDF triple")
        .when(
            F.col("p").isin(_RESERVED_PREDICATES),
            "the predicate is a name of the RDF/XML syntax",
        )
        .when(
            ~F.col("p").rlike(_QUALIFIED_NAME),
            "the predicate does not end in an XML name",
        )
        .when(
            F.concat(*TRIPLE).rlike(_INVALID_XML_CHARS),
            "a term holds a character that XML forbids",
        )
    )


def write_rdfxml(triples: DataFrame, path: str) -> DataFrame:
    """Write the distinct triples, overwriting existing output, and return rejected triples with their ``reason``.

    Blank nodes are scoped to an RDF/XML file, so triples connected by blank nodes are written to the same file.
    All other triples can go to any file.
    """
    with_reason = (
        triples.select(TRIPLE).distinct().withColumn("reason", _rejection_reason())
    )
    validated = stage(with_reason, "checked", left_out="count(reason)")
    if rejected_count := validated.measures["left_out"]:
        logger.warning(
            "%d triples cannot be expressed in RDF/XML and are not in %s",
            rejected_count,
            path,
        )
    valid_triples = validated.frame.where("reason IS NULL")
    components = connected_components(
        valid_triples.where(terms.is_blank("s") & terms.is_blank("o"))
    )
    blank_node = F.when(terms.is_blank("s"), F.col("s")).when(
        terms.is_blank("o"), F.col("o")
    )
    lines = valid_triples.select(
        "s", blank_node.alias("term"), _description_element().alias("line")
    )
    with_components = union_all(
        lines.where("term IS NULL"),
        skew_join(lines.where("term IS NOT NULL"), components.side(), "term", "left"),
        # Add an empty line so that an empty graph still produces a well-formed document.
        triples.sparkSession.range(1, numPartitions=1).selectExpr("'' AS line"),
    )
    # Range partitioning may split the triples of an IRI subject, but never a connected component of blank nodes.
    keyed = with_components.selectExpr(
        "hash(coalesce(representative, term, s)) AS place", "term", "line"
    )
    partitioned = keyed.repartitionByRange(
        "place", F.expr("if(term IS NULL, hash(line), 0)")
    )
    sorted_lines = partitioned.sortWithinPartitions("place").select("line")
    write_documents(sorted_lines, path, _HEADER, _FOOTER, lambda batch: batch["line"])
    return validated.frame.where("reason IS NOT NULL")
