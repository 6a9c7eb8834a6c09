"""A small synthetic test dataset in which nearly every row is an edge case."""

from datetime import UTC, datetime, timedelta

from tests.support import parse_triples, write_tables

GRAPHS = {
    "ontology": r"""
        chebi:1 rdfs:subClassOf chebi:24431
        chebi:2 rdfs:subClassOf chebi:24431 chebi:1 chebi:2 "not a class"
        chebi:3 rdfs:subClassOf chebi:2 chebi:4 _:some
        chebi:4 rdfs:subClassOf chebi:3 _:all
        chebi:5 rdfs:subClassOf _:between _:value
        _:between rdfs:subClassOf chebi:4
        :outsider rdfs:subClassOf chebi:1
        chebi:24431 rdfs:subClassOf chebi:6
        chebi:6 rdfs:subClassOf chebi:24431
        chebi:7 rdfs:subClassOf chebi:8
        chebi:8 owl:equivalentClass chebi:9 "text"
        chebi:9 a owl:Class
        chebi:3 a chebi:1 chebi:3
        _:some owl:onProperty :part :other
        _:some owl:someValuesFrom chebi:1
        _:all owl:onProperty :part
        _:all owl:allValuesFrom :Part chebi:3
        _:value owl:onProperty :colour _:unnamed
        _:value owl:hasValue "red"@en
        chebi:1 oboInOwl:hasDbXref "cid:1" "cid:" "cid:a:b" "CID:1" " cid:1" "cid" "cid:1"@en cid:1 "cid:\"q\"" ""
        chebi:2 rdfs:label "a \"b\"@en\\n\n\t\\b"@en-gb "x\"^^<y>" "see http://obo.example/obo/CHEBI_7" "𝛽"^^:kind
    """,
    "compound": """
        cid:1 a chebi:3 chebi:4 chebi:3 :outsider "chebi:3" <http://obo.example/obo/chebi_3>
        cid:2 a chebi:3 chebi:5 :outsider _:between
        cid:3 a chebi:7 chebi:24431
        _:compound a chebi:5
        cid:1 :part cid:2 cid:3 "text" _:compound
        cid:3 :colour "red"@en
        cid:1 :colour "red" "Red"@en
        cid:1 :key "k"
        cid:2 :key "k"
        _:compound :key "k" "K"
        cid:3 :parent cid:1 cid:2 "text"
        :a :from :b
        :b :from :c "end"
        :c :from :a
    """,
    "taxonomy": """
        chemtax:2 rdfs:subClassOf chemtax:1
        chebi:5 rdfs:subClassOf chemtax:2
        cid:1 a chemtax:2 chemtax:1
    """,
    "links": """
        cid:1 cito:isDiscussedBy pub:1 pub:2 pub:3 pub:4 pub:5 pub:6 pub:1 "a literal"
        cid:2 cito:isDiscussedBy pub:1 pub:7
        cid:3 cito:isDiscussedBy pub:2
        cid:untyped cito:isDiscussedBy pub:1
        _:compound cito:isDiscussedBy pub:3
    """,
    "reference": """
        pub:1 fabio:hasSubjectTerm term:D1 term:D1Q1 term:D2 term:D1
        pub:2 fabio:hasSubjectTerm _:qualified
        pub:3 fabio:hasSubjectTerm term:retired
        pub:4 fabio:hasSubjectTerm term:spelled term:unlettered
        pub:5 fabio:hasSubjectTerm term:unknown "text"
        pub:8 fabio:hasSubjectTerm term:D2 term:twin
    """,
    "thesaurus": """
        term:D1 a meshv:TopicalDescriptor
        term:D1 meshv:active "1"^^xsd:integer "0"^^xsd:integer
        term:D1 meshv:treeNumber "C01" "Z9.A1"@en
        term:D2 a meshv:TopicalDescriptor
        term:D2 meshv:active "1"^^xsd:integer
        term:D2 meshv:treeNumber "D02"
        term:twin a meshv:TopicalDescriptor
        term:twin meshv:active "1"^^xsd:integer
        term:twin meshv:treeNumber "C01" "E05"
        term:retired meshv:treeNumber "C01" "Z9.A1"
        term:spelled a meshv:TopicalDescriptor
        term:spelled meshv:active "10E-1"^^xsd:double
        term:spelled meshv:treeNumber "G04"
        term:almost a meshv:TopicalDescriptor
        term:almost meshv:active "1" "1.0"^^xsd:integer "1.00000000000000000001"^^xsd:decimal "1d"^^xsd:double
        term:almost meshv:treeNumber "G05"
        term:unlettered a meshv:TopicalDescriptor
        term:unlettered meshv:active "1"^^xsd:integer
        term:unlettered meshv:treeNumber "c01" "E05" "C01"^^xsd:NCName :C01
        term:D1Q1 meshv:hasDescriptor term:D1 term:twin
        term:D1Q1 meshv:hasQualifier term:Q1 term:Q2
        term:D1Q1 meshv:treeNumber "C01"
        _:qualified meshv:hasDescriptor term:D2
        term:D1 meshv:broaderDescriptor term:twin term:unknown
        term:twin meshv:broaderDescriptor term:D2
        term:D2 meshv:broaderDescriptor term:twin
    """,
    "vocabulary": """
        :key a owl:InverseFunctionalProperty
        :parent a owl:FunctionalProperty rdf:Property
        :from a owl:TransitiveProperty owl:SymmetricProperty
        :part rdfs:subPropertyOf _:unnamed :other
        :other rdfs:subPropertyOf :part
        _:unnamed rdfs:subPropertyOf :related
        :part owl:inverseOf :partOf _:unnamed
        :related owl:equivalentProperty :near
        :part rdfs:domain chebi:3 _:whole
        :part rdfs:range chebi:3
    """,
    "curated": """
        cid:2 owl:sameAs ext:b "n/a" cid:2
        cid:3 owl:sameAs "n/a" cid:3
        ext:a owl:sameAs ext:b _:compound <http://test.example/～> <http://test.example/\U0001d6fd>
        <http://test.example/x～> owl:sameAs <http://test.example/x\U0001d6fd>
        chebi:9 owl:sameAs chebi:8 ext:class
        :parent owl:sameAs :mother
        cid:1 cito:isDiscussedBy pub:1 pub:8
    """,
    "Links": "cid:3 cito:isDiscussedBy pub:8",
    None: "cid:2 cito:isDiscussedBy pub:1 pub:2",
}

FEED_TRIPLES_TEXT = """
    pub:9 fabio:hasSubjectTerm term:D2
    cid:3 cito:isDiscussedBy pub:9 pub:2
    cid:untyped a chebi:7
    term:spelled meshv:active "1"^^xsd:integer
    pub:6 fabio:hasSubjectTerm term:D3Q1
    chebi:8 rdfs:subClassOf chebi:10
    term:D3Q1 meshv:hasDescriptor term:D1
    chebi:10 rdfs:subClassOf chebi:7 _:between
    cid:1 a chebi:2 chebi:10
    cid:3 cito:isDiscussedBy pub:9 pub:6 pub:9
"""


def make_timestamp(days, hours=0):
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=days, hours=hours)


STORE_ENTRIES = [
    ("/rdf", True, make_timestamp(0)),
    ("/rdf/chem", True, make_timestamp(0)),
    ("/rdf/chem/stray.txt", False, make_timestamp(0)),
    ("/rdf/chem/empty", True, make_timestamp(0)),
    ("/rdf/chem/db", True, make_timestamp(0)),
    ("/rdf/chem/db/notes_1.ttl", False, make_timestamp(9)),
    ("/rdf/chem/db/v9", True, make_timestamp(1)),
    ("/rdf/chem/db/v9/dump_1.ttl", False, make_timestamp(8)),
    ("/rdf/chem/db/V2", True, make_timestamp(2)),
    ("/rdf/chem/db/v10", True, make_timestamp(2)),
    ("/rdf/chem/db/v10/dump_1.ttl", False, make_timestamp(2)),
    ("/rdf/chem/db/v10/dump_2.ttl", True, make_timestamp(7)),
    ("/rdf/chem/db/v10/dump_2.ttl/part_1.ttl", False, make_timestamp(2)),
    ("/rdf/chem/db/v10/dump_3.ttl.gz", False, make_timestamp(2)),
    ("/rdf/chem/db/v10/DUMP_4.ttl", False, make_timestamp(2)),
    ("/rdfx/chem/db", True, make_timestamp(0)),
]

REQUESTS = [
    (1, "chem", "db", None),
    (2, "chem", "db", None),
    (3, "chem", "db", "v9"),
    (4, "chem", "db", "v8"),
    (5, "chem", "db", "notes_1.ttl"),
    (6, "chem", "DB", None),
    (7, "chem", "empty", None),
    (8, "chem", "db", ""),
]


def make_feed_rows():
    """Build messages that are on time, exactly a day late, later or missing a timestamp; redeliver the first five."""
    messages = [
        (
            index,
            make_timestamp(index // 4, 23),
            (None, make_timestamp(index // 4 - 1, 23), make_timestamp(-3))[index % 3],
            *triple,
            (None, "g")[index % 2],
        )
        for index, triple in enumerate(parse_triples(FEED_TRIPLES_TEXT))
    ]
    return messages + messages[:5]


def write_edge_case_tables(data_dir):
    return write_tables(
        data_dir,
        triples=[
            (*triple, name)
            for name, text in GRAPHS.items()
            for triple in parse_triples(text)
        ],
        triple_feed=make_feed_rows(),
        store_entries=STORE_ENTRIES,
        release_requests=REQUESTS,
        prefix_map=[("cid", "http://chem.example/compound/")],
    )
