"""Tests that chunked and whole-document parsing give the same results, for both table and file inputs."""

import gzip
from itertools import product

import pytest

from tests.naive_dumps import REJECTED, read_document
from tests.support import (
    create_df,
    create_isolated_session,
    run_concurrently,
    read_table_rows,
    collect_tuples,
    count_ignoring_blank_labels,
)
from triplemill import settings
from triplemill.sources.chunking import self_contained_chunks
from triplemill.sources.documents import parse_documents, read_documents
from triplemill.sources.rdfxml import RDF, RDFXML
from triplemill.sources.tables import SCHEMAS
from triplemill.sources.turtle import TURTLE

EDGE_CASE_TURTLE = '''@prefix : <a:> .
:s :p """a long string with lines that look like statements .
@prefix : <wrong:> .
:s :p \'\'\' .
""" , \'\'\'and """ another .
\'\'\' .
# a comment with """ and a dot .
_:shared :p [ :q "# .\\"" ; :r :escaped\\.
  ] , <a:#quote\'\'\'> .
@prefix
  : <b:> .
BASE <http://h/a/>
BASE <b/>
:s :p "tag"@base , <relative> , [] .
_:shared :p [] , 1.
_:shared :p <a:#quote\'\'\'> .'''

EDGE_CASE_XML = f"""<?xml version="1.0"?>
<!DOCTYPE r:RDF [
  <!ENTITY n "a:">
  <!ENTITY markup "
    <p>from an entity</p>
  ">
]>
<!-- <r:RDF> -->
<r:RDF
   xmlns:r="{RDF}"
   xmlns="a:" xml:lang="en">
<C r:about="&n;s" r:value='a /> in "quotes"
  '><p r:nodeID="shared"/>&markup;</C>
<!--
<C r:about="a:commented"/>
it's -->
<C
><p><![CDATA[
</C>
]]></p><q>
<C/>
</q></C
>
<?note
</C> ?>
<C/>
<C r:about="a:s"><p r:nodeID="shared"/></C>
</r:RDF>
"""

XML_WITHOUT_RDF_ROOT = (
    f'<r:Seq xmlns:r="{RDF}">\n' + "<r:li>item</r:li>\n" * 5 + "</r:Seq>"
)


def make_rdfxml_with_ids(*rdf_ids):
    nodes = "".join(
        f'<r:Description r:ID="{rdf_id}" r:value="{"a > b " * 30}"/>'
        for rdf_id in rdf_ids
    )
    return f'<r:RDF xmlns:r="{RDF}" xml:base="a:">{nodes}</r:RDF>'


ONE_LINE_TURTLE = """PREFIX : <a:> :s :p "a . ' b" , 'c . \\' # d' . :s :p 1.5 , 2. :t :p "" . # e . " f . :u :p :v ."""

# The malformed variants are synthetic: truncated, with an error in one section, or with a duplicate ID.
SYNTAXES = {"turtle": TURTLE, "rdfxml": RDFXML}
DOCUMENTS = {
    "turtle": [
        EDGE_CASE_TURTLE,
        EDGE_CASE_TURTLE + "\n:s :p x:o .",
        EDGE_CASE_TURTLE[:80],
        "@base <bad> .\n" + EDGE_CASE_TURTLE,
        "#",
        ONE_LINE_TURTLE,
    ],
    "rdfxml": [
        EDGE_CASE_XML,
        XML_WITHOUT_RDF_ROOT,
        EDGE_CASE_XML.removesuffix("</r:RDF>\n"),
        EDGE_CASE_XML + "<C/>\n<C/>\n",
        "x",
        make_rdfxml_with_ids(*"abcdefgh"),
        make_rdfxml_with_ids(*"abcdefga"),
    ],
}
CASES = list(product(SYNTAXES, ["table", "files"], ["1", "300", "1000000"]))


@pytest.fixture(scope="module")
def documents(small_data):
    examples = {
        name: [
            text for _, text in read_table_rows(small_data, f"{name}_files") if text
        ][:4]
        for name in SYNTAXES
    }
    return {
        name: {
            f"{i}.txt": text for i, text in enumerate(DOCUMENTS[name] + examples[name])
        }
        for name in SYNTAXES
    }


@pytest.fixture(scope="module")
def records(spark, documents, tmp_path_factory):
    input_dirs = {name: tmp_path_factory.mktemp(name) for name in SYNTAXES}
    for name, input_dir in input_dirs.items():
        for file_name, text in documents[name].items():
            (input_dir / file_name).write_bytes(text.encode())

    def read_records(case):
        name, source_type, block_bytes = case
        session = create_isolated_session(spark, {settings.BLOCK_BYTES: block_bytes})
        if source_type == "files":
            return collect_tuples(
                read_documents(session, str(input_dirs[name]), SYNTAXES[name])
            )
        documents_df = create_df(
            session, documents[name].items(), SCHEMAS["turtle_files"]
        )
        return collect_tuples(parse_documents(documents_df, SYNTAXES[name]))

    return run_concurrently(read_records, CASES)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_triples_and_rejections_match_whole_document_parsing(records, documents, case):
    name = case[0]
    reference = {
        path: read_document(SYNTAXES[name], path, text)
        for path, text in documents[name].items()
    }
    assert reference["0.txt"] != REJECTED
    sorted_records = sorted(records[case].result(), key=lambda record: record[1])
    actual = [(path.rpartition("/")[2], *rest) for path, _, *rest in sorted_records]

    expected = [
        (path, *triple)
        for path, triples in reference.items()
        if triples != REJECTED
        for triple in triples
    ]
    assert count_ignoring_blank_labels(
        row[:4] for row in actual if row[1]
    ) == count_ignoring_blank_labels(expected)
    rejected = {
        path: "".join(row[5] for row in actual if row[0] == path)
        for path, *_, reason, _ in actual
        if reason
    }
    assert set(rejected) == {path for path in reference if reference[path] == REJECTED}
    assert all(
        documents[name][path] in (text, text.removesuffix("\n"))
        for path, text in rejected.items()
    )


@pytest.mark.parametrize("name", SYNTAXES)
def test_small_single_line_gzip_file_is_chunked(spark, tmp_path, name):
    node = '<r:Description r:value="v"/>'
    text = (
        "[] <a:p> 1 . " * 500
        if name == "turtle"
        else f'<r:RDF xmlns:r="{RDF}">{node * 500}</r:RDF>'
    )
    (tmp_path / "dump.gz").write_bytes(gzip.compress(text.encode()))
    records_df = read_documents(
        create_isolated_session(spark, {settings.BLOCK_BYTES: "500"}),
        str(tmp_path),
        SYNTAXES[name],
    )
    subjects = {s for (s,) in collect_tuples(records_df.select("s").dropna())}
    assert len(subjects) == 500
    assert len({label.split("-")[1] for label in subjects}) > 5


@pytest.mark.parametrize(
    ("syntax", "text", "count"),
    [(TURTLE, EDGE_CASE_TURTLE, 7), (RDFXML, EDGE_CASE_XML, 5)],
    ids=SYNTAXES,
)
def test_splits_document_into_expected_number_of_chunks(spark, syntax, text, count):
    lines = [("file", *line) for line in enumerate(text.splitlines(keepends=True))]
    blocks_df = create_df(
        spark, lines, "file_path string, block_no bigint, text string"
    )
    assert self_contained_chunks(blocks_df, syntax, task_bytes=500).count() == count


def test_blank_nodes_are_scoped_per_file_unless_labels_are_kept(spark):
    files_df = create_df(
        spark,
        [(name, "_:b <a:p> [] .") for name in "ab"] + [("c", None)],
        SCHEMAS["turtle_files"],
    )
    scoped_rows, unscoped_rows = (
        collect_tuples(
            parse_documents(files_df, TURTLE, keep_labels).where("reason IS NULL")
        )
        for keep_labels in (False, True)
    )
    assert len({term for row in scoped_rows for term in (row[2], row[4])}) == 4
    assert len({term for row in unscoped_rows for term in (row[2], row[4])}) == 3


@pytest.mark.parametrize("block_bytes", ["10", "1000"])
def test_rejects_non_utf8_file(spark, tmp_path, block_bytes):
    (tmp_path / "latin.ttl").write_bytes(
        '<a:s> <a:p> <a:o> .\n<a:s> <a:p> "é" .\n'.encode("latin-1")
    )
    session = create_isolated_session(spark, {settings.BLOCK_BYTES: block_bytes})
    ((s, reason),) = set(
        collect_tuples(
            read_documents(session, str(tmp_path), TURTLE).select("s", "reason")
        )
    )
    assert s is None and "utf-8" in reason.lower()
