import pytest

from tests.support import parse_triples, count_ignoring_blank_labels
from triplemill.sources import rdfxml
from triplemill.sources.grammar import BlankNodes, RdfSyntaxError

NAMESPACES = f'xmlns:rdf="{rdfxml.RDF}" xmlns="http://test.example/" xmlns:t="http://test.example/"'


def make_document(body, prolog=""):
    return f'{prolog}<rdf:RDF {NAMESPACES} xml:base="http://test.example/">{body}</rdf:RDF>'


def about(properties):
    return make_document(
        f'<rdf:Description rdf:about="s">{properties}</rdf:Description>'
    )


VALID_DOCUMENTS = {
    make_document(""): "",
    f'<C {NAMESPACES} rdf:about="a:s" t:p="v" rdf:type="a:T"/>': '<a:s> a :C <a:T>\n<a:s> :p "v"',
    about(
        "<p> a &amp;&#13;<!-- <x/> --><![CDATA[<b>]]>\n</p><q/>"
    ): ':s :p " a &\\r<b>\\n"\n:s :q ""',
    make_document(
        '<C rdf:ID="s" xml:lang="EN"><p>a</p><p xml:lang="">b</p><p rdf:datatype="t">c</p></C>'
    ): """
        :#s a :C
        :#s :p "a"@en "b" "c"^^:t""",
    about(
        '<p rdf:datatype="t"/><p rdf:datatype="http://www.w3.org/2001/XMLSchema#string">x</p>'
    ): ':s :p ""^^:t "x"',
    about('<p><C><q rdf:resource="../o" xml:base="x/"/></C></p><p><C/></p>'): (
        ":s :p _:1 _:2\n_:1 a :C\n_:2 a :C\n_:1 :q :o"
    ),
    about('<p rdf:nodeID="n"/><p rdf:nodeID="n"/><p rdf:nodeID="n."/><q t:r="v"/>'): """
        :s :p _:n _:m
        :s :q _:1
        _:1 :r "v" """,
    about('<p rdf:parseType="Resource"><q>v</q></p>'): ':s :p _:1\n_:1 :q "v"',
    about(
        '<p rdf:parseType="Collection"><C rdf:about="a"/></p><q rdf:parseType="Collection"/>'
    ): """
        :s :p _:1
        _:1 rdf:first :a
        _:1 rdf:rest rdf:nil
        :a a :C
        :s :q rdf:nil""",
    about(
        '<p rdf:parseType="Literal">a &lt; <h:b xmlns:h="h:" z="1" y="2"/>.</p>'
    ): r"""
        :s :p "a &lt; <h:b xmlns:h=\"h:\" y=\"2\" z=\"1\"></h:b>."^^rdf:XMLLiteral""",
    about("<rdf:li>a</rdf:li><rdf:li>b</rdf:li>"): ':s rdf:_1 "a"\n:s rdf:_2 "b"',
    about('<p rdf:ID="said">v</p>'): """
        :s :p "v"
        :#said a rdf:Statement
        :#said rdf:subject :s
        :#said rdf:predicate :p
        :#said rdf:object "v" """,
    make_document(
        '<C rdf:about="&n;s"/>', '<!DOCTYPE rdf:RDF [<!ENTITY n "a:">]>'
    ): "<a:s> a :C",
}

# Synthetic, deliberately malformed documents.
INVALID_DOCUMENTS = [
    "",
    "<html><body>Not found</body></html>",
    make_document("<C/>")[:-4],
    make_document("<other:C/>"),
    make_document("stray text<C/>"),
    make_document('<C rdf:about="s" rdf:nodeID="n"/>'),
    make_document('<C rdf:nodeID="1"/>'),
    make_document('<C p="attributes do not take the default namespace"/>'),
    make_document('<C rdf:ID="a"/><C rdf:ID="a"/>'),
    make_document("<rdf:li/>"),
    f'<C {NAMESPACES} rdf:about="relative"/>',
    about("<p><C/><C/></p>"),
    about("<p>text<C/></p>"),
    about('<p rdf:resource="o">text</p>'),
    about('<p rdf:resource="two words"/>'),
    about('<p rdf:parseType="Resource" rdf:resource="o"/>'),
    about('<p xml:lang="not a tag">v</p>'),
    about("<rdf:Description/>"),
    make_document(
        "<C><p>&outside;</p></C>",
        '<!DOCTYPE rdf:RDF [<!ENTITY outside SYSTEM "file:///made/up">]>',
    ),
]


@pytest.mark.parametrize("text", VALID_DOCUMENTS, ids=range(len(VALID_DOCUMENTS)))
def test_parses_valid_document(text):
    assert count_ignoring_blank_labels(
        rdfxml.parse(text, BlankNodes("file"))
    ) == count_ignoring_blank_labels(parse_triples(VALID_DOCUMENTS[text]))


@pytest.mark.parametrize("text", INVALID_DOCUMENTS, ids=range(len(INVALID_DOCUMENTS)))
def test_rejects_invalid_document(text):
    with pytest.raises(RdfSyntaxError):
        rdfxml.parse(text, BlankNodes("file"))
