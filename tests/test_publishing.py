"""Test that publishing a release does not sort output lines or block on computing provenance."""

from threading import Event
from types import SimpleNamespace

from tests.support import (
    to_multiset,
    create_df,
    create_isolated_session,
    parse_triples,
    write_tables,
)
from triplemill.analytics import provenance
from triplemill.plans import dumps
from triplemill.sinks.text import write_ntriples

TRIPLES = parse_triples("\n".join(f":s{i} :p :o" for i in range(60)))


def test_source_counts_run_concurrently_with_reasoner(spark, tmp_path, monkeypatch):
    counting_started = Event()
    original_source_contributions = provenance.source_contributions

    def spy_source_contributions(load):
        counting_started.set()
        return original_source_contributions(load)

    def create_stub_reasoner(triples_df):
        assert counting_started.wait(30)
        return SimpleNamespace(closure=triples_df.distinct)

    monkeypatch.setattr(provenance, "source_contributions", spy_source_contributions)
    monkeypatch.setattr(dumps, "Reasoner", create_stub_reasoner)
    lines = [
        ("/rdf/c/d/r1/a.nt", i, f"{' '.join(triple)} .")
        for i, triple in enumerate(TRIPLES * 2, 1)
    ]
    data_dir = write_tables(
        tmp_path,
        source_manifest=[("links", "/rdf/c/d/r1/a", "ntriples")],
        ntriples_lines=lines,
    )
    report_df = dumps.publish_latest_graph(
        spark, data_dir, str(tmp_path / "store"), "v1", {"links": "r1"}
    )
    assert to_multiset(report_df) == to_multiset([("links", "r1", 1, 60, "v1", 60)])


def test_part_file_assignment_is_independent_of_row_position(spark, tmp_path):
    session = create_isolated_session(spark, {"spark.sql.shuffle.partitions": "8"})

    def write_and_read_parts(stride):
        output_dir = tmp_path / str(stride)
        write_ntriples(
            create_df(session, TRIPLES[::stride]), str(output_dir), max_files=2
        )
        return [
            set(part.read_text().splitlines())
            for part in sorted(output_dir.glob("part-*"))
        ]

    full_parts = write_and_read_parts(1)
    subset_parts = write_and_read_parts(3)
    assert sum(map(len, full_parts)) == 60 and sum(map(len, subset_parts)) == 20
    assert all(
        subset_part <= full_part
        for subset_part, full_part in zip(subset_parts, full_parts, strict=True)
    )
