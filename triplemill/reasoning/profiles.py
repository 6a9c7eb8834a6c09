"""The RDFS and OWL-Horst rule sets, and the SQL conditions on a triple ``(s, p, o)`` that their rules share."""

from collections.abc import Iterable
from dataclasses import dataclass

from triplemill import namespaces as ns


def sql_in(column: str, terms: Iterable[str]) -> str:
    """Build the SQL condition ``column IN (terms)``, or ``false`` if ``terms`` is empty."""
    quoted = [
        "'" + term.replace("\\", "\\\\").replace("'", "\\'") + "'" for term in terms
    ]
    return f"{column} IN ({', '.join(quoted)})" if quoted else "false"


IS_TYPE = f"p = '{ns.RDF_TYPE}'"
LITERAL_OBJECT = "startswith(o, '\"')"
IDENTITY_LINK = f"p = '{ns.SAME_AS}' AND s != o AND NOT {LITERAL_OBJECT}"
LITERAL_IDENTITY = f"p = '{ns.SAME_AS}' AND {LITERAL_OBJECT}"


@dataclass(frozen=True)
class Profile:
    """The vocabulary that a rule set interprets."""

    name: str
    has_owl_rules: bool
    axiom_predicates: tuple[str, ...]
    property_traits: tuple[str, ...]
    reflexive_predicates: tuple[str, ...]

    @property
    def trivial_loop(self) -> str:
        """SQL condition matching trivially true self-loops such as ``x subClassOf x``, which are never inferred."""
        return f"s = o AND {sql_in('p', self.reflexive_predicates)}"


RDFS = Profile(
    name="rdfs",
    has_owl_rules=False,
    axiom_predicates=(ns.SUBPROPERTY_OF, ns.DOMAIN, ns.RANGE),
    property_traits=(),
    reflexive_predicates=(ns.SUBCLASS_OF, ns.SUBPROPERTY_OF),
)

OWL_HORST = Profile(
    name="owl-horst",
    has_owl_rules=True,
    axiom_predicates=(
        *RDFS.axiom_predicates,
        ns.EQUIVALENT_PROPERTY,
        ns.INVERSE_OF,
        ns.ON_PROPERTY,
        ns.HAS_VALUE,
        ns.SOME_VALUES_FROM,
        ns.ALL_VALUES_FROM,
    ),
    property_traits=(ns.SYMMETRIC, ns.TRANSITIVE, ns.FUNCTIONAL, ns.INVERSE_FUNCTIONAL),
    reflexive_predicates=(
        *RDFS.reflexive_predicates,
        ns.SAME_AS,
        ns.EQUIVALENT_CLASS,
        ns.EQUIVALENT_PROPERTY,
    ),
)

PROFILES = {profile.name: profile for profile in (OWL_HORST, RDFS)}
