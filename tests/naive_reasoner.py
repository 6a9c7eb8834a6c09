"""Reference implementation for testing the distributed reasoner: applies the entailment rules directly to a set."""

from collections import defaultdict

from triplemill import namespaces as ns

RDFS_REFLEXIVE = {ns.SUBCLASS_OF, ns.SUBPROPERTY_OF}
OWL_REFLEXIVE = RDFS_REFLEXIVE | {
    ns.SAME_AS,
    ns.EQUIVALENT_CLASS,
    ns.EQUIVALENT_PROPERTY,
}
A = ns.RDF_TYPE


class TripleIndex:
    def __init__(self, triples):
        self.triples = triples
        self._pairs = defaultdict(list)
        self._objects = defaultdict(set)
        self._subjects = defaultdict(set)
        for s, p, o in triples:
            self._pairs[p].append((s, o))
            self._objects[s, p].add(o)
            self._subjects[p, o].add(s)

    def pairs(self, p):
        return self._pairs.get(p, ())

    def objects(self, s, p):
        return self._objects.get((s, p), ())

    def subjects(self, p, o):
        return self._subjects.get((p, o), ())

    def chained(self, p):
        return ((x, p, z) for x, y in self.pairs(p) for z in self.objects(y, p))


def rdfs_rules(graph):
    yield from ((x, A, c) for p, c in graph.pairs(ns.DOMAIN) for x, _ in graph.pairs(p))
    yield from ((y, A, c) for p, c in graph.pairs(ns.RANGE) for _, y in graph.pairs(p))
    yield from graph.chained(ns.SUBPROPERTY_OF)
    yield from graph.chained(ns.SUBCLASS_OF)
    yield from (
        (x, q, y) for p, q in graph.pairs(ns.SUBPROPERTY_OF) for x, y in graph.pairs(p)
    )
    yield from (
        (x, A, d) for x, c in graph.pairs(A) for d in graph.objects(c, ns.SUBCLASS_OF)
    )


def property_rules(graph):
    for p in graph.subjects(A, ns.FUNCTIONAL):
        yield from (
            (y, ns.SAME_AS, z) for x, y in graph.pairs(p) for z in graph.objects(x, p)
        )
    for p in graph.subjects(A, ns.INVERSE_FUNCTIONAL):
        yield from (
            (x, ns.SAME_AS, z) for x, y in graph.pairs(p) for z in graph.subjects(p, y)
        )
    for p in graph.subjects(A, ns.SYMMETRIC):
        yield from ((y, p, x) for x, y in graph.pairs(p))
    for p in graph.subjects(A, ns.TRANSITIVE):
        yield from graph.chained(p)
    for p, q in graph.pairs(ns.INVERSE_OF):
        yield from ((y, q, x) for x, y in graph.pairs(p))
        yield from ((y, p, x) for x, y in graph.pairs(q))


def identity_rules(graph):
    yield from ((y, ns.SAME_AS, x) for x, y in graph.pairs(ns.SAME_AS))
    yield from graph.chained(ns.SAME_AS)
    for s, p, o in graph.triples:
        subjects, objects = (
            (node, *graph.objects(node, ns.SAME_AS)) for node in (s, o)
        )
        yield from ((x, p, y) for x in subjects for y in objects)
    for rdf_type, subsumption, equivalence in (
        (ns.OWL_CLASS, ns.SUBCLASS_OF, ns.EQUIVALENT_CLASS),
        (ns.RDF_PROPERTY, ns.SUBPROPERTY_OF, ns.EQUIVALENT_PROPERTY),
    ):
        yield from (
            (x, subsumption, y)
            for x in graph.subjects(A, rdf_type)
            for y in graph.objects(x, ns.SAME_AS)
        )
        yield from ((x, subsumption, y) for x, y in graph.pairs(equivalence))
        yield from ((y, subsumption, x) for x, y in graph.pairs(equivalence))
        yield from (
            (x, equivalence, y)
            for x, y in graph.pairs(subsumption)
            if x in graph.objects(y, subsumption)
        )


def restriction_rules(graph):
    for r, p in graph.pairs(ns.ON_PROPERTY):
        for value in graph.objects(r, ns.HAS_VALUE):
            yield from ((x, A, r) for x in graph.subjects(p, value))
            yield from ((x, p, value) for x in graph.subjects(A, r))
        for c in graph.objects(r, ns.SOME_VALUES_FROM):
            yield from (
                (x, A, r) for y in graph.subjects(A, c) for x in graph.subjects(p, y)
            )
        for c in graph.objects(r, ns.ALL_VALUES_FROM):
            yield from (
                (y, A, c) for x in graph.subjects(A, r) for y in graph.objects(x, p)
            )


def naive_closure(triples, owl=True):
    reflexive = OWL_REFLEXIVE if owl else RDFS_REFLEXIVE
    rule_sets = (
        (rdfs_rules, property_rules, identity_rules, restriction_rules)
        if owl
        else (rdfs_rules,)
    )

    def is_valid_premise(p, o):
        return not (owl and p == ns.SAME_AS and o.startswith('"'))

    def is_valid_conclusion(s, p, o):
        return (
            is_valid_premise(p, o)
            and not s.startswith('"')
            and p.startswith("<")
            and not (s == o and p in reflexive)
        )

    closure = set(triples)
    while True:
        graph = TripleIndex(
            [(s, p, o) for s, p, o in closure if is_valid_premise(p, o)]
        )
        inferred = {
            triple
            for rules in rule_sets
            for triple in rules(graph)
            if triple not in closure and is_valid_conclusion(*triple)
        }
        if not inferred:
            return closure
        closure |= inferred
