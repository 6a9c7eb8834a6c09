"""Column expressions over RDF terms.

A term is stored as a string in canonical N-Triples form, so term equality is string equality:
``<iri>``, ``_:label``, ``"text"``, ``"text"@lang`` or ``"text"^^<datatype>``. Inside a literal only backslash,
double quote, line feed, carriage return and tab are escaped; language tags are lower case, and ``xsd:string``
is always omitted. Every function takes a column or a column name.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplemill.namespaces import XSD_BOOLEAN, XSD_DECIMAL, XSD_DOUBLE, XSD_INTEGER

Term = Column | str

# Escape sequences used in stored literals. The backslash itself is handled separately.
ESCAPES = {'"': '\\"', "\n": "\\n", "\r": "\\r", "\t": "\\t"}


def _to_column(term: Term) -> Column:
    return F.col(term) if isinstance(term, str) else term


def replace_each(text: Term, replacements: dict[str, str]) -> Column:
    """Apply plain-text replacements in order."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escape(text: Term) -> Column:
    """Escape text for use inside a stored literal."""
    return replace_each(text, {"\\": "\\\\", **ESCAPES})


def unescape(escaped: Term) -> Column:
    """Undo :func:`escape`."""
    # Use "\b", never a stored escape, as a placeholder so that an escaped backslash cannot start another escape.
    return replace_each(
        escaped,
        {"\\\\": "\\b", **{code: char for char, code in ESCAPES.items()}, "\\b": "\\"},
    )


def is_iri(term: Term) -> Column:
    return _to_column(term).startswith("<")


def is_blank(term: Term) -> Column:
    return _to_column(term).startswith("_:")


def is_literal(term: Term) -> Column:
    return _to_column(term).startswith('"')


def is_plain(term: Term) -> Column:
    """Return true for a literal with no language tag or datatype."""
    return is_literal(term) & _to_column(term).endswith('"')


def is_string(term: Term) -> Column:
    """Return true for a plain or language-tagged literal."""
    return is_literal(term) & ~_to_column(term).endswith(">")


def kind(term: Term) -> Column:
    """Return the term type: ``iri``, ``blank`` or ``literal``."""
    return (
        F.when(is_iri(term), "iri").when(is_blank(term), "blank").otherwise("literal")
    )


def _literal_suffix(literal: Term) -> Column:
    """Return the suffix after a literal's closing quote. Language tags and IRIs cannot contain quotes."""
    return F.substring_index(literal, '"', -1)


def iri_text(iri: Term) -> Column:
    """Strip the angle brackets from an IRI."""
    return F.substring(iri, 2, F.length(iri) - 2)


def escaped_text(literal: Term) -> Column:
    """Return the text between a literal's quotes without unescaping it."""
    return F.substring(
        literal, 2, F.length(literal) - F.length(_literal_suffix(literal)) - 2
    )


def text(term: Term) -> Column:
    """Return the text of an IRI or literal, or null for a blank node (SPARQL ``STR``)."""
    return F.when(is_iri(term), iri_text(term)).when(
        is_literal(term), unescape(escaped_text(term))
    )


def display_text(term: Term) -> Column:
    """Strip the angle brackets from IRIs, leaving other terms unchanged."""
    return F.when(is_iri(term), iri_text(term)).otherwise(_to_column(term))


def language(term: Term) -> Column:
    """Return a literal's language tag without ``@``, or null."""
    suffix = _literal_suffix(term)
    return F.when(is_literal(term) & suffix.startswith("@"), F.substr(suffix, F.lit(2)))


def datatype(term: Term) -> Column:
    """Return a literal's explicit datatype as an IRI term, or null."""
    suffix = _literal_suffix(term)
    return F.when(
        is_literal(term) & suffix.startswith("^^"), F.substr(suffix, F.lit(3))
    )


def to_iri(iri: Term) -> Column:
    """Wrap text in angle brackets to form an IRI term."""
    return F.concat(F.lit("<"), iri, F.lit(">"))


def strip_blank_label(term: Term) -> Column:
    """Replace blank nodes with ``_:``, leaving other terms unchanged."""
    return F.when(is_blank(term), "_:").otherwise(_to_column(term))


def in_namespace(term: Term, namespace: str) -> Column:
    """Return true for an IRI that starts with ``namespace``. Supports Parquet predicate pushdown."""
    return _to_column(term).startswith(f"<{namespace}")


def str_after(value: Term, separator: str) -> Column:
    """Return the substring after the first ``separator``, or an empty string if not found (SPARQL ``STRAFTER``)."""
    position = F.instr(value, separator)
    return F.when(position > 0, F.substr(value, position + len(separator))).when(
        position == 0, ""
    )


def matches_regex(term: Term, pattern: str) -> Column:
    """Test a string literal for an unanchored match, returning false for all other terms (SPARQL ``REGEX``)."""
    return is_string(term) & unescape(escaped_text(term)).rlike(pattern)


def has_value_one(term: Term) -> Column:
    """Return true for a valid integer, decimal or double equal to one, and for boolean true. Never null."""
    lexical = escaped_text(term)
    datatype_iri = datatype(term)
    is_double = lexical.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
    return (
        F.when(datatype_iri == XSD_INTEGER, lexical.rlike(r"^\+?0*1\z"))
        .when(datatype_iri == XSD_DECIMAL, lexical.rlike(r"^\+?0*1(\.0*)?\z"))
        .when(datatype_iri == XSD_DOUBLE, is_double & (lexical.try_cast("double") == 1))
        .when(datatype_iri == XSD_BOOLEAN, lexical.isin("true", "1"))
        .otherwise(False)
    )
