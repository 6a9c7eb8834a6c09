"""Write a graph as a folder of Turtle files."""

import re
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from triplemill.graph import TRIPLE, Graph
from triplemill.namespaces import RDF_TYPE
from triplemill.operators.keys import KEY_HASH, with_key_hash
from triplemill.sinks.text import write_documents
from triplemill.sources.ntriples import is_valid_triple


def _abbreviate_term(col_name: str, prefixes: Mapping[str, str]) -> Column:
    """Abbreviate a term to a prefixed name if its namespace is known and its local part needs no escaping."""
    term = F.col(col_name)
    namespace_pattern = "|".join(map(re.escape, prefixes.values()))
    local_name = F.regexp_extract(term, rf"\A<(?:{namespace_pattern})(\w[\w-]*)>\z", 1)
    labels = {f"<{namespace}": f"{label}:" for label, namespace in prefixes.items()}
    label_map = F.create_map(
        *(F.lit(text) for entry in labels.items() for text in entry)
    )
    label = F.try_element_at(
        label_map, F.left(term, F.length(term) - F.length(local_name) - 1)
    )
    keyword = F.when(F.lit(col_name == "p") & (term == RDF_TYPE), "a")
    return F.coalesce(keyword, F.concat(label, local_name), term).alias(col_name)


def _statement_lines(triples: pa.RecordBatch) -> pa.Array:
    """Format sorted triples with one object per line, omitting repeated subjects and predicates."""
    s, p, o = triples.columns
    same_subject = pc.equal(s[1:], s[:-1])
    same_predicate = pc.and_(same_subject, pc.equal(p[1:], p[:-1]))
    full_starts = pc.binary_join_element_wise(s, p, " ")
    continuation_starts = pc.if_else(
        same_predicate, " " * 7, pc.binary_join_element_wise(" " * 3, p[1:], " ")
    )
    starts = pa.concat_arrays(
        [
            full_starts[:1],
            pc.if_else(same_subject, continuation_starts, full_starts[1:]),
        ]
    )
    ends = pa.concat_arrays(
        [
            pc.if_else(same_predicate, ",", pc.if_else(same_subject, ";", ".")),
            pa.array(["."]),
        ]
    )
    return pc.binary_join_element_wise(starts, o, ends, " ")


def write_turtle(graph: Graph, path: str) -> None:
    """Write the distinct valid triples grouped by subject, overwriting existing output.

    Each file declares its prefixes, and blank node labels are consistent across files. Range partitioning uses the
    whole triple, so a subject with many statements can span multiple groups or files.
    """
    columns = [_abbreviate_term(col_name, graph.prefixes) for col_name in TRIPLE]
    triples = graph.triples.where(is_valid_triple()).select(columns).distinct()
    header = "".join(
        f"@prefix {label}: <{namespace}> .\n"
        for label, namespace in graph.prefixes.items()
    )
    sort_keys = [KEY_HASH, *TRIPLE]
    sorted_triples = (
        with_key_hash(triples, "s")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(sort_keys)
    )
    write_documents(sorted_triples.select(TRIPLE), path, header, "", _statement_lines)
