"""Namespace prefixes and standard RDF, RDFS and OWL terms in their stored (N-Triples) form."""

from collections.abc import Mapping

STANDARD_PREFIXES = {
    "rdf": "http://www.w3.org/1999/02/22-rdf-syntax-ns#",
    "rdfs": "http://www.w3.org/2000/01/rdf-schema#",
    "owl": "http://www.w3.org/2002/07/owl#",
    "xsd": "http://www.w3.org/2001/XMLSchema#",
}

# Namespaces of the example knowledge graph.
EXAMPLE_PREFIXES = {
    **STANDARD_PREFIXES,
    "chebi": "http://obo.example/obo/CHEBI_",
    "chemtax": "http://obo.example/obo/CHEMTAX_",
    "cid": "http://chem.example/compound/",
    "cito": "http://vocab.example/cito/",
    "ext": "http://mirror.example/id/",
    "fabio": "http://vocab.example/fabio/",
    "link": "http://chem.example/link/",
    "meshv": "http://thesaurus.example/vocab#",
    "oboInOwl": "http://obo.example/formats/oboInOwl#",
    "pub": "http://chem.example/reference/",
    "rel": "http://vocab.example/rel/",
    "term": "http://thesaurus.example/term/",
}

# Namespaces of the published ChEBI, ChemOnt, PubChem, SPAR and MeSH dumps.
PUBLIC_PREFIXES = {
    **STANDARD_PREFIXES,
    "chebi": "http://purl.obolibrary.org/obo/CHEBI_",
    "chemtax": "http://purl.obolibrary.org/obo/CHEMONTID_",
    "cid": "http://rdf.ncbi.nlm.nih.gov/pubchem/compound/",
    "cito": "http://purl.org/spar/cito/",
    "fabio": "http://purl.org/spar/fabio/",
    "meshv": "http://id.nlm.nih.gov/mesh/vocab#",
    "oboInOwl": "http://www.geneontology.org/formats/oboInOwl#",
    "pub": "http://rdf.ncbi.nlm.nih.gov/pubchem/reference/",
    "term": "http://id.nlm.nih.gov/mesh/",
}

PREFIX_SETS = {"example": EXAMPLE_PREFIXES, "public": PUBLIC_PREFIXES}


def expand(name: str, prefixes: Mapping[str, str] = STANDARD_PREFIXES) -> str:
    """Expand ``a`` or ``prefix:local`` to a full IRI. IRIs, literals and blank nodes are returned unchanged."""
    if name == "a":
        return RDF_TYPE
    if name.startswith(("<", '"', "_:")):
        return name
    prefix, colon, local_name = name.partition(":")
    if not colon or prefix not in prefixes:
        raise ValueError(
            f"{name!r} has no known prefix; known are {', '.join(sorted(prefixes))}"
        )
    return f"<{prefixes[prefix]}{local_name}>"


RDF_TYPE = expand("rdf:type")
RDF_FIRST = expand("rdf:first")
RDF_REST = expand("rdf:rest")
RDF_NIL = expand("rdf:nil")
RDF_PROPERTY = expand("rdf:Property")

SUBCLASS_OF = expand("rdfs:subClassOf")
SUBPROPERTY_OF = expand("rdfs:subPropertyOf")
DOMAIN = expand("rdfs:domain")
RANGE = expand("rdfs:range")

OWL_CLASS = expand("owl:Class")
SAME_AS = expand("owl:sameAs")
EQUIVALENT_CLASS = expand("owl:equivalentClass")
EQUIVALENT_PROPERTY = expand("owl:equivalentProperty")
INVERSE_OF = expand("owl:inverseOf")
SYMMETRIC = expand("owl:SymmetricProperty")
TRANSITIVE = expand("owl:TransitiveProperty")
FUNCTIONAL = expand("owl:FunctionalProperty")
INVERSE_FUNCTIONAL = expand("owl:InverseFunctionalProperty")
ON_PROPERTY = expand("owl:onProperty")
HAS_VALUE = expand("owl:hasValue")
SOME_VALUES_FROM = expand("owl:someValuesFrom")
ALL_VALUES_FROM = expand("owl:allValuesFrom")

XSD_STRING = expand("xsd:string")
XSD_BOOLEAN = expand("xsd:boolean")
XSD_INTEGER = expand("xsd:integer")
XSD_DECIMAL = expand("xsd:decimal")
XSD_DOUBLE = expand("xsd:double")
