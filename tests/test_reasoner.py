"""Compare the reasoner with a naive rule implementation on edge-case graphs that target its optimizations."""

import random

import pytest

from tests.naive_reasoner import naive_closure
from tests.support import (
    to_triple_table,
    to_multiset,
    run_sql,
    run_concurrently,
    read_asserted_triples,
    read_table_rows,
    parse_triples,
)
from triplemill.plans import inference
from triplemill.plans.specifications import specification
from triplemill.reasoning.profiles import OWL_HORST, RDFS

GRAPHS = {
    "empty": "",
    "barred conclusions": """
        :p rdfs:subPropertyOf _:blank owl:sameAs
        _:blank owl:inverseOf :neverUsed
        _:blank rdfs:subPropertyOf :q
        _:blank rdfs:domain :NeverGiven
        owl:sameAs rdfs:domain :Aliased
        :x :p "text" :x
        :y owl:sameAs "n/a" :z
        :w owl:sameAs "n/a"
        :r owl:inverseOf :s
        :s owl:inverseOf :t
        :s rdfs:range :Ranged
        :x :r "text"
        :narrower rdfs:subPropertyOf rdfs:subClassOf
        rdfs:subClassOf owl:inverseOf :broader
        :C :narrower :C
        :D rdfs:subClassOf :D
        :E owl:equivalentClass "text" :E
    """,
    "cascading identities": """
        :parent a owl:FunctionalProperty
        :key a owl:InverseFunctionalProperty
        :a1 :key "k"
        :a2 :key "k"
        :a1 :parent :b1 "text"
        :a2 :parent :b2
        :b1 :parent :A
        :b2 :parent :Z
        :A rdfs:subClassOf :B
        :B rdfs:subClassOf :A
        :R owl:onProperty :has
        :R owl:someValuesFrom :Z
        :u :has :v
        :v a :B
        :Below rdfs:subClassOf :OwnAlias
        :Below owl:sameAs :OwnAlias
    """,
    "derived axioms": """
        :Linking rdfs:subClassOf owl:TransitiveProperty owl:SymmetricProperty
        :p a :Linking rdf:Property
        :p owl:sameAs :alias
        :typedBy rdfs:subPropertyOf rdfs:domain
        :p :typedBy :Node
        :a :p :b
        :b :alias :c "end"
        :R owl:onProperty rdfs:subPropertyOf
        :R owl:hasValue :p
        :q a :R
        :c :q :d
    """,
    "rules about the vocabulary": """
        rdf:type owl:inverseOf :hasMember
        rdf:type rdfs:range rdfs:Class
        rdfs:Class owl:sameAs owl:Class
        <a:Unique> owl:sameAs owl:FunctionalProperty
        <a:Unique> :hasMember :f
        :x :f :C :D
        :C :hasMember :y
        :D rdfs:subClassOf :E
    """,
}


def generate_random_graph(seed, num_subgraphs=25):
    """Generate small disconnected subgraphs, each with random facts and axioms over a few terms."""
    rng, lines = random.Random(seed), []
    for subgraph_id in range(num_subgraphs):
        individuals = [f":x{subgraph_id}_{i}" for i in range(6)] + [f"_:x{subgraph_id}"]
        classes = [f":C{subgraph_id}_{i}" for i in range(4)] + [f"_:C{subgraph_id}"]
        properties = [f":p{subgraph_id}_{i}" for i in range(4)]
        property_types = [
            f"owl:{name}Property"
            for name in ("Symmetric", "Transitive", "Functional", "InverseFunctional")
        ]
        triple_templates = [
            (7, individuals, properties, [*individuals, f'"text {subgraph_id}"']),
            (3, individuals, ["a"], classes),
            (
                1,
                individuals + classes + properties,
                ["owl:sameAs"],
                individuals + classes + properties,
            ),
            (
                3,
                classes,
                ["rdfs:subClassOf", "rdfs:subClassOf", "owl:equivalentClass"],
                classes,
            ),
            (
                2,
                properties,
                ["rdfs:subPropertyOf", "owl:equivalentProperty", "owl:inverseOf"],
                properties,
            ),
            (2, properties, ["rdfs:domain", "rdfs:range"], classes),
            (2, properties, ["a"], [*property_types, "rdf:Property"]),
            (1, classes, ["a"], ["owl:Class"]),
            (2, classes[-2:], ["owl:onProperty"], properties),
            (1, classes[-2:], ["owl:someValuesFrom", "owl:allValuesFrom"], classes),
            (1, classes[-2:], ["owl:hasValue"], individuals),
        ]
        lines += [
            " ".join(map(rng.choice, term_choices))
            for count, *term_choices in triple_templates
            for _ in range(count)
        ]
    rng.shuffle(lines)
    return "\n".join(lines)


GRAPHS["random"] = generate_random_graph(seed=1)
CASES = [(name, OWL_HORST) for name in GRAPHS] + [
    (name, RDFS) for name in ("barred conclusions", "derived axioms")
]
JOBS = [
    "infer_owl_horst",
    "infer_rdfs",
    "extend_inferred_graph",
    "withdraw_source_entailments",
    "class_publication_count_inferred",
]


def flag_triples(triples, is_flagged):
    return to_multiset((*triple, is_flagged(triple)) for triple in triples)


@pytest.fixture(scope="module")
def results(spark, small_data):
    return run_concurrently(
        lambda job: to_multiset(getattr(inference, job)(spark, small_data)), JOBS
    )


def test_reference_reasoner_derives_expected_entailments():
    closure = naive_closure(
        parse_triples(GRAPHS["cascading identities"] + GRAPHS["barred conclusions"])
    )
    assert closure >= set(
        parse_triples(":Z owl:equivalentClass :A :B\n:u a :R\n:x :q :x\n:D :broader :D")
    )
    assert closure >= set(parse_triples(":OwnAlias rdfs:subClassOf :Below"))
    assert not closure & set(
        parse_triples(
            ':A rdfs:subClassOf :A\n:z owl:sameAs "n/a" :w\n:x :t "text"\n:x a :Aliased'
        )
    )


@pytest.mark.parametrize(
    ("job", "owl"), [("infer_owl_horst", True), ("infer_rdfs", False)]
)
def test_example_graph_closure_matches_reference(results, small_data, job, owl):
    asserted = read_asserted_triples(small_data)
    assert results[job].result() == flag_triples(
        naive_closure(asserted, owl), lambda triple: triple not in asserted
    )


def test_incremental_inference_returns_added_triples(results, small_data):
    asserted = read_asserted_triples(small_data)
    feed = read_asserted_triples(small_data, "triple_feed")
    added = naive_closure(asserted | feed) - naive_closure(asserted)
    assert results["extend_inferred_graph"].result() == flag_triples(
        added, feed.__contains__
    )


def test_source_withdrawal_returns_retracted_triples(results, small_data):
    asserted = read_asserted_triples(small_data)
    remaining = {
        (s, p, o)
        for s, p, o, g in read_table_rows(small_data, "triples")
        if g != "curated"
    }
    retracted = naive_closure(asserted) - naive_closure(remaining)
    assert results["withdraw_source_entailments"].result() == flag_triples(
        retracted, asserted.__contains__
    )


def test_inferred_class_publication_counts_match_reference(results, small_data):
    closure = to_triple_table(naive_closure(read_asserted_triples(small_data)))
    expected = run_sql(
        small_data, specification("class_publication_count"), triples=closure
    )
    assert results["class_publication_count_inferred"].result() == to_multiset(expected)
