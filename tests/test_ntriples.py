import gzip

import pytest

from tests.naive_dumps import REJECTED, SKIPPED, read_line
from tests.support import (
    to_multiset,
    create_df,
    create_isolated_session,
    read_table_rows,
    collect_tuples,
)
from triplemill.namespaces import XSD_STRING
from triplemill.plans import dumps
from triplemill.sources.ntriples import parse_lines, read_ntriples
from triplemill.sources.records import get_rejected_records, statements
from triplemill.sources.tables import SCHEMAS

LONG_TEXT = 'word \\"' * 12_000

# Raw object terms mapped to their normalized forms.
OBJECTS = {
    r"<a:d\u00E9p\U0001D6FD>": "<a:dép𝛽>",
    "_:b.1-é": "_:b.1-é",
    '"x"@EN-Gb': '"x"@en-gb',
    '"@EN"': '"@EN"',
    f'"x"^^{XSD_STRING}': '"x"',
    '"01"^^<a:\\u0074>': '"01"^^<a:t>',
    '"a\tb # c . "': r'"a\tb # c . "',
    r'"\u0022\u005C\u000A\u000d\u0009"': r'"\"\\\n\r\t"',
    r'"\\u0041\\b\\\u0041"': r'"\\u0041\\b\\A"',
    r'"\b\f\'"': '"\b\f\'"',
    r'"\uD835\uDEFD\uFEFF\U0000FEFF"': '"𝛽\ufeff\ufeff"',
    '"e\u0301 \u2028 \x85 $1"': '"e\u0301 \u2028 \x85 $1"',
    f'"{LONG_TEXT}"': f'"{LONG_TEXT}"',
}

# Synthetic, deliberately malformed lines.
MALFORMED_LINES = [
    None,
    "<a:s> <a:p> <a:o>",
    "<a:s> <a:p> <a:o> . .",
    "<a:s> <a:p> <a:o> <a:g> .",
    "<a:s> <a:p> <a:o> .\n<a:s> <a:p> <a:o> .",
    "<a:s> <a:p> <relative> .",
    "<a:s> <a:p> <\\u0072elative> .",
    "<a:s> <a:p> <a:two words> .",
    "<a:s> <a:p> <a:two\\u0020words> .",
    "<a:s> <a:p> <a:\\n> .",
    "<a:s> _:p <a:o> .",
    "<a:s> a <a:o> .",
    "<a:s> <a:p> 1 .",
    '"s" <a:p> <a:o> .',
    *(
        f"<a:s> <a:p> {invalid_term} ."
        for invalid_term in ('"\\q"', '"\\u12"', '"\\uD800"', '"\\U00110000"')
    ),
    *(
        f"<a:s> <a:p> {invalid_term} ."
        for invalid_term in ('"open', '"x"@', '"x"@1', "_:")
    ),
    "@prefix a: <a:> .",
]

EXPECTED = {
    **{
        f"<a:s> <a:p> {raw} .": ("<a:s>", "<a:p>", normalized)
        for raw, normalized in OBJECTS.items()
    },
    **dict.fromkeys(
        ["_:s<a:p>_:o.", " \t_:s\t<a:p>  _:o . # <x> .\r"], ("_:s", "<a:p>", "_:o")
    ),
    **dict.fromkeys(["", " \t", "\r", " # <a:s> <a:p> <a:o> ."], SKIPPED),
    **dict.fromkeys(MALFORMED_LINES, REJECTED),
}


@pytest.fixture(scope="module")
def outcomes(spark):
    lines_df = create_df(
        spark,
        [("file", *line) for line in enumerate(EXPECTED)],
        SCHEMAS["ntriples_lines"],
    )
    records = collect_tuples(parse_lines(lines_df, keep_labels=True))
    return {
        line_no: (s, p, o) if s else REJECTED if reason else SKIPPED
        for _, line_no, s, p, o, reason, _ in records
    }


@pytest.mark.parametrize("number", range(len(EXPECTED)))
def test_line_parses_to_expected_outcome(outcomes, number):
    line, expected = list(EXPECTED.items())[number]
    assert outcomes[number] == expected
    assert read_line(line) == expected


def test_scan_matches_reference_parser_on_example_dumps(spark, medium_data):
    parsed_lines = (
        (path, line_no, read_line(text))
        for path, line_no, text in read_table_rows(medium_data, "ntriples_lines")
    )
    expected = to_multiset(
        (path, line_no, *triple)
        for path, line_no, triple in parsed_lines
        if triple not in (SKIPPED, REJECTED)
    )
    assert to_multiset(dumps.scan_ntriples(spark, medium_data)) == expected


def test_line_numbers_span_splits_and_blank_nodes_are_scoped_per_file(spark, tmp_path):
    content = "".join(
        f'_:b <a:line> "{line_no}" .\r\n' for line_no in range(1, 201)
    ).encode()
    (tmp_path / "plain.ttl").write_bytes(content + b'_:b <a:p> "\xff" .\ncut off')
    (tmp_path / "packed.nt.gz").write_bytes(gzip.compress(content))
    records_df = read_ntriples(
        create_isolated_session(spark, {"spark.sql.files.maxPartitionBytes": "700"}),
        str(tmp_path),
    )

    rows = collect_tuples(statements(records_df))
    assert len(rows) == 400
    assert all(o == f'"{line_no}"' for _, line_no, _, _, o in rows)
    assert len({s for _, _, s, _, _ in rows}) == 2
    rejected = {
        (path.rsplit("/", 1)[1], line_no, text)
        for path, line_no, _, text in collect_tuples(get_rejected_records(records_df))
    }
    assert rejected == {
        ("plain.ttl", 201, '_:b <a:p> "\ufffd" .'),
        ("plain.ttl", 202, "cut off"),
    }
