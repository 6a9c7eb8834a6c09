import os
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from tests.naive_dumps import read_line
from tests.support import (
    create_large_input_session,
    to_multiset,
    create_df,
    read_asserted_triples,
    read_table_rows,
    parse_triples,
    count_ignoring_blank_labels,
    write_tables,
)
from triplemill.plans import exports
from triplemill.sinks.text import write_ntriples
from triplemill.sources import rdfxml, turtle
from triplemill.sources.grammar import BlankNodes

EDGE_CASE_TRIPLES = parse_triples(r"""
    cid:1 a chebi:1 chebi: chebi:a.b. chebi:-x chebi:é <http://test.example/a?b=1&c='2'> rdf:type
    cid:1 rdfs:label "" ""@en " <a> & ]]> %s " "\"\\\n\r\t" "a ; b , c ." "𝛽"@en-gb "01"^^xsd:integer ""^^:a&b
    cid:1 :é1 _:1.a
    _:1.a :next _:b
    _:b :next _:c _:b
    _:c rdfs:label "end"
    _:alone :next cid:2
    """)
XML_INCOMPATIBLE_TRIPLES = parse_triples(
    'cid:1 :1 "no name"\ncid:1 rdf:li "reserved"\ncid:1 :p "control \x01"'
)
# Synthetic malformed rows.
INVALID_TRIPLES = [
    ('"s"', "<a:p>", "<a:o>"),
    ("<a:s>", "_:p", "<a:o>"),
    ("<a:s>", "<a:p>", '"open'),
    ("<a b>", "<a:p>", ""),
]


@pytest.fixture(scope="module")
def awkward_data(tmp_path_factory):
    rows = [
        (*triple, "ontology")
        for triple in 2 * EDGE_CASE_TRIPLES + XML_INCOMPATIBLE_TRIPLES + INVALID_TRIPLES
    ]
    return write_tables(tmp_path_factory.mktemp("awkward"), triples=rows)


def read_part_files(output_dir):
    return {file.name: file.read_bytes().decode() for file in output_dir.glob("part-*")}


@pytest.mark.parametrize("job", [exports.write_ntriples, exports.write_turtle])
def test_example_graph_round_trips(spark, medium_data, job):
    assert to_multiset(job(spark, medium_data)) == to_multiset(
        read_asserted_triples(medium_data)
    )


def test_example_ontology_round_trips(spark, medium_data):
    ontology = (
        row[:3]
        for row in read_table_rows(medium_data, "triples")
        if row[3] == "ontology"
    )
    assert to_multiset(
        exports.write_rdfxml(spark, medium_data)
    ) == count_ignoring_blank_labels(ontology)


@pytest.mark.parametrize(
    "job", [exports.write_ntriples, exports.write_turtle, exports.write_rdfxml]
)
def test_empty_graph_overwrites_previous_export(spark, awkward_data, tmp_path, job):
    assert not job(spark, awkward_data, str(tmp_path / "store")).isEmpty()
    assert job(spark, write_tables(tmp_path), str(tmp_path / "store")).isEmpty()


def test_write_ntriples_respects_max_files_and_does_not_overwrite_by_default(
    spark, tmp_path
):
    triples_df = create_df(spark, EDGE_CASE_TRIPLES + INVALID_TRIPLES).repartition(9)
    output_dir = tmp_path / "graph"
    write_ntriples(triples_df, str(output_dir), max_files=2)
    assert len(read_part_files(output_dir)) == 2
    assert to_multiset(
        map(read_line, "".join(read_part_files(output_dir).values()).split("\n")[:-1])
    ) == to_multiset(EDGE_CASE_TRIPLES)
    with pytest.raises(AnalysisException, match="already exists"):
        write_ntriples(triples_df, str(output_dir))


def test_max_files_does_not_reduce_upstream_parallelism(spark, tmp_path):
    subjects_df = (
        create_large_input_session(spark)
        .range(100)
        .selectExpr("concat('<a:', id % 50, '>') AS s")
        .distinct()
    )
    triples_df = subjects_df.selectExpr(
        "s", "'<a:task>' AS p", "concat('<a:', spark_partition_id(), '>') AS o"
    )
    write_ntriples(triples_df, str(tmp_path / "graph"), max_files=1)
    (text,) = read_part_files(tmp_path / "graph").values()
    assert len({read_line(line)[2] for line in text.splitlines()}) == 3


def test_extracts_branch_into_latest_release(spark, tmp_path):
    branch_triples = parse_triples("""
        pub:1 fabio:hasSubjectTerm term:Q
        term:Q meshv:hasDescriptor term:D
        term:D a meshv:TopicalDescriptor
        term:D meshv:active "1"^^xsd:integer
        term:D meshv:treeNumber "C01"
        cid:1 cito:isDiscussedBy pub:1 pub:cited "C01"
        cid:1 :next _:1
        cito:isDiscussedBy rdfs:label "kept as a predicate"
        pub:1 :cites pub:cited
        """ + "\n".join(f"_:{i} :next _:{(i + 1) % 12}" for i in range(12)))
    excluded_triples = parse_triples("""
        cid:1 cito:isDiscussedBy pub:2 "other"
        cid:2 cito:isDiscussedBy pub:2 pub:cited
        pub:2 fabio:hasSubjectTerm term:E
        term:E a meshv:TopicalDescriptor
        term:E meshv:active "1"^^xsd:integer
        term:E meshv:treeNumber "D01"
        """)
    data_dir = write_tables(tmp_path, triples=2 * branch_triples + excluded_triples)
    store_dir = tmp_path / "store"
    with pytest.raises(FileNotFoundError, match="branch_C"):
        exports.extract_branch_graph(spark, data_dir, str(store_dir))
    for release, mtime in (("newer", 2000), ("older", 1000)):
        (store_dir / "extracts/branch_C" / release).mkdir(parents=True)
        os.utime(store_dir / "extracts/branch_C" / release, (mtime, mtime))
    assert to_multiset(
        exports.extract_branch_graph(spark, data_dir, str(store_dir))
    ) == to_multiset(branch_triples)
    assert [path.parent.name for path in store_dir.rglob("graph.nt")] == ["newer"]
    assert exports.extract_branch_graph(
        spark, data_dir, str(store_dir), branch="Z", release="named"
    ).isEmpty()


def test_turtle_part_files_are_self_contained(spark, awkward_data, tmp_path):
    result_df = exports.write_turtle(
        create_large_input_session(spark), awkward_data, str(tmp_path), "v1"
    )
    files = read_part_files(tmp_path / "exports/graph/v1/graph.ttl")
    parsed_triples = [
        triple
        for text in files.values()
        for triple in turtle.parse(text, BlankNodes("", keep_labels=True))
    ]
    assert (
        to_multiset(parsed_triples)
        == to_multiset(result_df)
        == to_multiset(EDGE_CASE_TRIPLES + XML_INCOMPATIBLE_TRIPLES)
    )
    assert len(files) > 1
    assert all(text.count("\ncid:1 ") <= 1 for text in files.values())


def test_rdfxml_colocates_blank_nodes_and_reports_rejected_triples(
    spark, awkward_data, tmp_path
):
    result_df = exports.write_rdfxml(
        create_large_input_session(spark), awkward_data, str(tmp_path), "v1"
    )
    files = read_part_files(tmp_path / "exports/ontology/v1/ontology.owl")
    parsed_triples = [
        triple
        for name, text in files.items()
        for triple in rdfxml.parse(text, BlankNodes(name))
    ]
    assert (
        count_ignoring_blank_labels(parsed_triples)
        == to_multiset(result_df)
        == count_ignoring_blank_labels(EDGE_CASE_TRIPLES)
    )
    assert len(files) > 1
    assert (
        len(
            {
                term
                for triple in parsed_triples
                for term in triple
                if term.startswith("_:")
            }
        )
        == 4
    )
    rejected_df = spark.read.parquet(str(tmp_path / "exports/ontology/v1/left_out"))
    assert to_multiset(rejected_df.drop("reason")) == to_multiset(
        XML_INCOMPATIBLE_TRIPLES + INVALID_TRIPLES
    )


def test_result_text_preserves_duplicate_lines(spark, odd_data):
    expected_counts = Counter(
        o.strip("<>")
        for _, p, o in read_asserted_triples(odd_data)
        if p.endswith("isDiscussedBy>")
    )
    assert '"a literal"' in expected_counts
    assert to_multiset(exports.write_result_text(spark, odd_data)) == to_multiset(
        expected_counts.items()
    )
