"""Tests for the raw dump jobs, checked against reference results computed without Spark."""

import pytest

from tests.naive_dumps import (
    REJECTED,
    load_expected_quads,
    load_expected_triples,
    resolve_manifest_at_age,
    read_dumps,
)
from tests.naive_reasoner import TripleIndex, naive_closure
from tests.support import (
    to_triple_table,
    to_multiset,
    create_df,
    group_by_key,
    run_sql,
    run_concurrently,
    read_table_rows,
    term,
    collect_tuples,
    count_ignoring_blank_labels,
    write_tables,
)
from triplemill import Graph
from triplemill.analytics import class_counts, provenance
from triplemill.analytics.ontology import RESTRICTION_KINDS
from triplemill.cli import JOBS
from triplemill.namespaces import ON_PROPERTY, SUBCLASS_OF
from triplemill.plans import dumps
from triplemill.plans.specifications import specification
from triplemill.sources.manifest import load_sources, read_rdf
from triplemill.sources.records import statements
from triplemill.sources.tables import read_graph


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("outputs")


@pytest.fixture(scope="module")
def results(spark, medium_data, outputs):
    job_names = [name for name, job in JOBS.items() if job.__module__ == dumps.__name__]
    (outputs / "publish_latest_graph/graphs/inferred/test").mkdir(parents=True)
    return run_concurrently(
        lambda name: to_multiset(JOBS[name](spark, medium_data, str(outputs / name))),
        sorted(job_names),
    )


def read_valid_files(data_dir, target_syntax):
    return [
        (path, parsed)
        for syntax, path, _, parsed in read_dumps(data_dir)
        if syntax == target_syntax and parsed != REJECTED
    ]


@pytest.mark.parametrize("syntax", ["turtle", "rdfxml"])
def test_scans_match_reference(results, medium_data, syntax):
    expected = count_ignoring_blank_labels(
        (path, *triple)
        for path, triples in read_valid_files(medium_data, syntax)
        for triple in triples
    )
    assert results[f"scan_{syntax}"].result() == expected


def test_ontology_restrictions_match_reference(results, medium_data):
    expected = {
        (path, subclass, on_property, kind, "_:" if filler.startswith("_:") else filler)
        for path, graph in (
            (path, TripleIndex(triples))
            for path, triples in read_valid_files(medium_data, "rdfxml")
        )
        for subclass, node in graph.pairs(SUBCLASS_OF)
        for on_property in graph.objects(node, ON_PROPERTY)
        for predicate, kind in RESTRICTION_KINDS.items()
        for filler in graph.objects(node, predicate)
        if subclass.startswith("<")
    }
    assert results["ontology_restrictions"].result() == to_multiset(expected)


def test_validation_quarantines_raw_text(spark, results, medium_data, outputs):
    expected = to_multiset(
        row[:3] for row in read_dumps(medium_data) if row[3] == REJECTED
    )
    assert (
        to_multiset(
            row[:3] for row in results["validate_dumps"].result().elements() if row[3]
        )
        == expected
    )
    raw_texts = {
        row[:2]: row[2] for row in read_table_rows(medium_data, "ntriples_lines")
    }
    for table_name in ("turtle_files", "rdfxml_files"):
        raw_texts |= {
            (path, 0): text for path, text in read_table_rows(medium_data, table_name)
        }
    quarantine_df = spark.read.parquet(
        str(outputs / "validate_dumps/quarantine")
    ).select("file_path", "line_no", "raw_text")
    assert to_multiset(quarantine_df) == to_multiset(
        (path, line_no, raw_texts[path, line_no]) for _, path, line_no in expected
    )


def test_load_manifest_output_is_readable_by_downstream_jobs(
    spark, results, medium_data, outputs
):
    assert results["load_manifest"].result() == count_ignoring_blank_labels(
        load_expected_quads(medium_data)
    )
    triples_df = read_graph(spark, str(outputs / "load_manifest")).triples
    assert (triples_df.columns, triples_df.count()) == (
        ["s", "p", "o", "g"],
        len(load_expected_quads(medium_data)),
    )


@pytest.mark.parametrize(
    ("job", "takes"),
    [
        ("build_inferred_graph", lambda source: source != "subject_terms"),
        (
            "build_citation_graph",
            lambda source: source in ("links", "citation_vocab", "biblio_vocab"),
        ),
    ],
)
def test_built_graphs_match_reference_closure(
    results, medium_data, outputs, job, takes
):
    closure = naive_closure(load_expected_triples(medium_data, takes))
    assert results[job].result() == count_ignoring_blank_labels(closure)
    assert sum(
        file.read_bytes().count(b"\n")
        for file in (outputs / job / "graph.nt").glob("part-*")
    ) == len(closure)


def test_published_graph_uses_latest_releases(results, medium_data):
    sources = resolve_manifest_at_age(medium_data, 0)
    quads = load_expected_quads(medium_data, sources)
    files = {row[:2] for row in read_dumps(medium_data)}
    published_count = len(naive_closure({quad[1:] for quad in quads}))
    expected = [
        (
            name,
            prefix.split("/")[4],
            sum(
                syntax == source_syntax and path.startswith(prefix)
                for syntax, path in files
            ),
            sum(quad[0] == name for quad in quads),
            "test",
            published_count,
        )
        for name, prefix, source_syntax in sources
    ]
    assert results["publish_latest_graph"].result() == to_multiset(expected)


def test_release_impact_matches_per_release_counts(spark, results, medium_data):
    rows = results["release_impact"].result()
    for column, age in ((1, 1), (2, 0)):
        graph = Graph(
            create_df(
                spark,
                [
                    quad[1:]
                    for quad in load_expected_quads(
                        medium_data, resolve_manifest_at_age(medium_data, age)
                    )
                ],
            )
        )
        counts = collect_tuples(
            class_counts.count_class_publications(graph, active_by_value=True)
        )
        assert {row[0]: row[column] for row in rows if row[column]} == {
            term(f"chebi:{class_id}"): n for class_id, n in counts
        }
    assert all(old + added - removed == new for _, old, new, added, removed in rows)


def test_citation_graph_is_not_overwritten_by_default(spark, medium_data, tmp_path):
    with pytest.raises(FileExistsError):
        dumps.build_citation_graph(spark, medium_data, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_class_levels_match_reference_sql(results, medium_data):
    triples = to_triple_table(
        load_expected_triples(
            medium_data, lambda source: source in ("ontology", "compound_types")
        )
    )
    levels = collect_tuples(
        run_sql(medium_data, specification("classes_by_level"), triples=triples)
    )
    expected = to_multiset(
        row[:2] for row in levels if row[0] <= 4 and row[1][0] == "<"
    )
    assert results["dumps_to_class_levels"].result() == expected


def test_class_counts_are_published(results, medium_data, outputs):
    triples = to_triple_table(load_expected_triples(medium_data))
    expected = to_multiset(
        run_sql(medium_data, specification("class_publication_count"), triples=triples)
    )
    assert results["dumps_to_class_counts"].result() == expected
    files = (
        outputs / "dumps_to_class_counts/results/class_counts/current/counts.tsv"
    ).glob("part-*")
    output_lines = to_multiset(
        line for file in files for line in file.read_text().splitlines()
    )
    assert output_lines == to_multiset(
        f"{class_id}\t{count}" for class_id, count in expected
    )


def test_replaces_thesaurus_named_graph(results, medium_data):
    quads = {
        row for row in read_table_rows(medium_data, "triples") if row[3] != "thesaurus"
    }
    quads |= {
        (*triple, "thesaurus")
        for triple in load_expected_triples(medium_data, "thesaurus".__eq__)
    }
    groups = group_by_key(((g, p), (s, o)) for s, p, o, g in quads)
    expected = to_multiset(
        (*key, len(rows), len(dict(rows))) for key, rows in groups.items()
    )
    assert results["replace_named_graph"].result() == expected


def test_loads_manifest_with_many_sources(spark, tmp_path):
    sources = [(f"source{i}", f"/d/{i}/", "ntriples") for i in range(1500)]
    lines = [(f"/d/{i}/dump", 1, "<a:s> <a:p> <a:o> .") for i in range(1600)]
    load_result = load_sources(
        spark, write_tables(tmp_path, source_manifest=sources, ntriples_lines=lines)
    )
    assert to_multiset(load_result.graph.triples.select("g")) == to_multiset(
        source[:1] for source in sources
    )


def test_loads_overlapping_sources_and_reports_missing_sources(spark, tmp_path):
    write_tables(
        tmp_path,
        source_manifest=[
            ("all", "/d/", "turtle"),
            ("one", "/d/a", "turtle"),
            ("empty", "/e", "turtle"),
            ("gone", "/d/", "rdfxml"),
        ],
        turtle_files=[
            ("/d/a.ttl", "<a:s> <a:p> 1 ."),
            ("/d/b.ttl", "<a:s> <a:p> 2 ."),
            ("/e.ttl", ""),
        ],
    )
    load_result = load_sources(spark, str(tmp_path))
    assert to_multiset(load_result.graph.triples.select("g")) == to_multiset(
        [("all",), ("all",), ("one",)]
    )
    assert load_result.sources_without_files == ["gone"]


def test_provenance_reports_counts_per_source(spark, tmp_path):
    # Synthetic dumps with a duplicate statement, a corrupt line and a corrupt file.
    lines = ["_:b <a:p> <a:o> .", "_:b  <a:p> <a:o>.", "# note", "corrupted"]
    data_dir = write_tables(
        tmp_path,
        source_manifest=[
            ("links", "/l", "ntriples"),
            ('"types"', "/t", "turtle"),
            ("gone", "/g", "rdfxml"),
        ],
        ntriples_lines=[
            *(("/l1", line_no, line) for line_no, line in enumerate(lines, 1)),
            ("/l2", 1, lines[0]),
        ],
        turtle_files=[
            ("/t1", "<a:s> <a:p> 1, 2, 3 ."),
            ("/t2", "corrupted"),
            ("/t3", ""),
        ],
    )
    report_df = dumps.source_provenance(spark, data_dir, f"{data_dir}/out").drop(
        "path_prefix", "rdf_syntax"
    )
    assert to_multiset(report_df) == to_multiset(
        [("links", 2, 3, 1, 2), ('"types"', 3, 3, 1, 3), ("gone", 0, 0, 0, 0)]
    )

    published_df = statements(
        read_rdf(spark, f"{data_dir}/out/provenance.ttl", "turtle", keep_labels=True)
    )
    titles_df = Graph(published_df, provenance.PREFIXES).match(
        ("?_d", "dcterms:title", "?name"), ("?_d", "void:triples", 3)
    )
    assert collect_tuples(titles_df) == [(r'"\"types\""',)]


def test_provenance_counts_match_example_dumps(results, medium_data):
    report = results["source_provenance"].result()
    assert len(report) == len(read_table_rows(medium_data, "source_manifest"))
    for name, *_, triple_count in report:
        assert triple_count == len(load_expected_triples(medium_data, name.__eq__))


def test_scans_read_plain_files(spark, tmp_path):
    (tmp_path / "dump.txt").write_text("<a:s> <a:p> _:b .\n")
    assert collect_tuples(
        dumps.scan_ntriples(spark, str(tmp_path)).drop("file_path")
    ) == [(1, "<a:s>", "<a:p>", "_:b")]
    single_file_df = dumps.scan_turtle(spark, str(tmp_path / "dump.txt"))
    assert collect_tuples(single_file_df.drop("file_path")) == [
        ("<a:s>", "<a:p>", "_:", 1)
    ]
