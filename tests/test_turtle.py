import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.naive_dumps import REJECTED, SKIPPED, read_document, read_line
from tests.support import read_table_rows, parse_triples, count_ignoring_blank_labels
from triplemill.sources import turtle
from triplemill.sources.grammar import BlankNodes, RdfSyntaxError, make_iri

HEADER = "@prefix : <http://test.example/> .\n"

VALID_DOCUMENTS = {
    "": "",
    "# only a comment :a :b :c .": "",
    ":s a :C ; :p :a , :b ;; .": ":s a :C\n:s :p :a :b",
    ":s :p 1, -01, +1.50, .5e3, 1.E0, true, 2.": """
        :s :p "1"^^xsd:integer "-01"^^xsd:integer "+1.50"^^xsd:decimal ".5e3"^^xsd:double "1.E0"^^xsd:double
        :s :p "true"^^xsd:boolean "2"^^xsd:integer""",
    ':s :p \'a"b\'@EN, "", \'\'\'it\'s .\r\n# kept\'\'\', """""q\\""""^^:t.': r"""
        :s :p "a\"b"@en "" "it's .\r\n# kept" "\"\"q\""^^:t""",
    r':s :p "\u00e9\U0001D6FD\\n"^^<http://www.w3.org/2001/XMLSchema#string> .': r':s :p "é𝛽\\n"',
    r":a.b :c:d :e\.%41\,.": ":a.b :c:d :e.%41,",
    ": : :.": ": : :",
    "[ :p [] ; ] . [] :q ( :a ( ) ) .": "_:1 :p _:2\n_:3 :q _:4\n_:4 rdf:first :a\n_:4 rdf:rest _:5\n"
    "_:5 rdf:first rdf:nil\n_:5 rdf:rest rdf:nil",
    "_:a :p :o . _:a :p :o . _:b :p :o .": "_:a :p :o\n_:b :p :o",
    ":s :p :o . prefix : <a:> :s :p :o .": ":s :p :o\n<a:s> <a:p> <a:o>",
    "@base <http://h/a/> . BASE <b/> @prefix x: <#> . <../s> x:p <> .": (
        "<http://h/a/s> <http://h/a/b/#p> <http://h/a/b/>"
    ),
    "PREFIX a: <a:> PREFIX true: <t:> a:a a true:x .": "<a:a> a <t:x>",
}

# Synthetic documents with deliberate syntax errors.
INVALID_DOCUMENTS = [
    ":s :p :o",
    ":s :p :o ;",
    ":s :p :o , .",
    ":s :p .",
    ":s .",
    "[] .",
    ". :s :p :o .",
    ":s :p ( :a",
    ":s :p [ :q :o .",
    ':s :p "open .',
    ':s :p """open" .',
    ':s :p "a\nb" .',
    ':s :p "\\q" .',
    ':s :p "x"@en^^:t .',
    '"s:" :p :o .',
    ":s _:p :o .",
    "a :p :o .",
    ":s :p TRUE .",
    ":s :p other:o .",
    ":s :p <relative> .",
    ":s :p <a:\\u0020> .",
    "@prefix x: <a:> :s :p :o .",
    "PREFIX x: <a:> .",
    "@PREFIX x: <a:> .",
    "@prefix x:y <a:> .",
    "@prefix",
    "<html><body>Not found</body></html>",
]


def parse(text):
    return turtle.parse(HEADER + text, BlankNodes("file"))


@pytest.mark.parametrize("text", VALID_DOCUMENTS)
def test_valid_document(text):
    assert count_ignoring_blank_labels(parse(text)) == count_ignoring_blank_labels(
        parse_triples(VALID_DOCUMENTS[text])
    )


@pytest.mark.parametrize("text", INVALID_DOCUMENTS)
def test_invalid_document(text):
    with pytest.raises(RdfSyntaxError):
        parse(text)


@given(
    st.lists(
        st.sampled_from(
            [
                *'[]().,;a"<@#\n',
                ":x",
                "_:b",
                "1",
                '"t"',
                "^^",
                "@en",
                "@base",
                "PREFIX",
                "<a:>",
                ":",
            ]
        )
    )
)
def test_arbitrary_token_sequence_is_parsed_or_rejected(tokens):
    read_document(turtle, "file", HEADER + " ".join(tokens))


def test_ntriples_lines_parse_identically_as_turtle(medium_data):
    for _, _, line in read_table_rows(medium_data, "ntriples_lines"):
        if (triple := read_line(line)) not in (SKIPPED, REJECTED):
            assert turtle.parse(line, BlankNodes("file", keep_labels=True)) == [triple]


@pytest.mark.parametrize(
    ("relative", "resolved"),
    [
        ("g", "x://a/b/c/g"),
        ("./g/.", "x://a/b/c/g/"),
        ("/g", "x://a/g"),
        ("//g", "x://g"),
        ("?y", "x://a/b/c/d;p?y"),
        ("#", "x://a/b/c/d;p?q#"),
        ("", "x://a/b/c/d;p?q"),
        ("..", "x://a/b/"),
        ("../../../g", "x://a/g"),
        ("g//h?../x", "x://a/b/c/g//h?../x"),
    ],
)
def test_resolves_relative_iris(relative, resolved):
    assert make_iri(relative, "x://a/b/c/d;p?q#f") == f"<{resolved}>"
