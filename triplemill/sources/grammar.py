"""W3C grammar terminals and canonical term constructors shared by the RDF parsers.

The regex patterns are written to behave identically in Python and on the JVM.
"""

import hashlib
import re
import string
from itertools import count

from triplemill.functions.terms import ESCAPES
from triplemill.namespaces import RDF_FIRST, RDF_NIL, RDF_REST, XSD_STRING

Triple = tuple[str, str, str]

NAME_START = (
    "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02ff\u0370-\u037d\u037f-\u1fff\u200c\u200d\u2070-\u218f"
    "\u2c00-\u2fef\u3001-\ud7ff\uf900-\ufdcf\ufdf0-\ufffd\U00010000-\U000effff"
)
NAME_PART = f"0-9_\\-{NAME_START}\u00b7\u0300-\u036f\u203f\u2040"
NAME_TAIL = rf"(?:\.*+[{NAME_PART}]++)*+"
BLANK_NODE = f"_:[0-9_{NAME_START}]{NAME_TAIL}"
IRI_CHARACTER = r'[^\x00-\x20<>"{}|^`\\]'
SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*+:"
# Fast path: most IRIs use only these characters. The JVM matches enumerated characters five times faster than ranges.
COMMON_IRI_TEXT = rf"(?>[{string.ascii_letters}{string.digits}/.#:_%?=&~+\-]*)"
ABSOLUTE_IRI = f"<{SCHEME}{COMMON_IRI_TEXT}{IRI_CHARACTER}*+>"
LANGUAGE = "[A-Za-z]++(?:-[A-Za-z0-9]++)*+"

_HEX = "[0-9A-Fa-f]"
_PLAIN_UNIT = f"(?![Dd][89A-Fa-f]){_HEX}{{4}}"
_SURROGATE_PAIR = rf"[Dd][89ABab]{_HEX}{{2}}\\u[Dd][C-Fc-f]{_HEX}{{2}}"
UNICODE_ESCAPE = rf"\\u(?:{_PLAIN_UNIT}|{_SURROGATE_PAIR})|\\U00(?:00{_PLAIN_UNIT}|(?:0[1-9A-Fa-f]|10){_HEX}{{4}})"
STRING_ESCAPE = rf"""\\[tbnrf"'\\]|{UNICODE_ESCAPE}"""
WRITTEN_IRI = f"<{COMMON_IRI_TEXT}(?:{IRI_CHARACTER}++|{UNICODE_ESCAPE})*+>"

_ESCAPE_TABLE = str.maketrans({"\\": "\\\\", **ESCAPES})
_IS_ABSOLUTE = re.compile(ABSOLUTE_IRI).fullmatch
_HAS_SCHEME = re.compile(SCHEME).match
_IS_LANGUAGE = re.compile(LANGUAGE).fullmatch
_SPLIT_IRI = re.compile(
    rf"({SCHEME})?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
).fullmatch


class RdfSyntaxError(ValueError):
    """Raised when a document is not valid in its RDF syntax."""


def _remove_dot_segments(path: str) -> str:
    segments, stack = path.split("/"), []
    for segment in segments:
        if segment == ".." and stack and stack != [""]:
            stack.pop()
        elif segment not in (".", ".."):
            stack.append(segment)
    return "/".join(stack + [""] if segments[-1] in (".", "..") else stack)


def _resolve_iri(relative: str, base: str) -> str:
    """Resolve a relative IRI against ``base`` per RFC 3986, section 5.2.

    ``urljoin`` is unsuitable because it drops empty fragments and ignores unknown schemes.
    """
    scheme, base_authority, base_path, base_query, _ = _SPLIT_IRI(base).groups("")
    _, authority, path, query, fragment = _SPLIT_IRI(relative).groups("")
    if not authority and not path:
        return scheme + base_authority + base_path + (query or base_query) + fragment
    if not authority and not path.startswith("/"):
        path = (
            base_path[: base_path.rfind("/") + 1] or ("/" if base_authority else "")
        ) + path
    return (
        scheme
        + (authority or base_authority)
        + _remove_dot_segments(path)
        + query
        + fragment
    )


def make_iri(text: str, base: str | None = None) -> str:
    term = f"<{_resolve_iri(text, base) if base and not _HAS_SCHEME(text) else text}>"
    if not _IS_ABSOLUTE(term):
        raise RdfSyntaxError(f"{term} is not a valid absolute IRI")
    return term


def make_literal(
    text: str, language: str | None = None, datatype: str | None = None
) -> str:
    quoted = f'"{text.translate(_ESCAPE_TABLE)}"'
    if datatype:
        return quoted if datatype == XSD_STRING else f"{quoted}^^{datatype}"
    if language and not _IS_LANGUAGE(language):
        raise RdfSyntaxError(f"{language!r} is not a language tag")
    return f"{quoted}@{language.lower()}" if language else quoted


class BlankNodes:
    """Blank node label generator for one chunk of a file.

    Explicit labels are scoped to the file, or shared across all files with ``keep_labels``. Labels are deterministic,
    so a retried task produces the same ones. ``declared_once`` collects the names in this chunk that must not be
    redeclared elsewhere in the file.
    """

    def __init__(self, file_path: str, chunk_no: int = 0, keep_labels: bool = False):
        scope = hashlib.md5(file_path.encode(), usedforsecurity=False).hexdigest()
        self._written = "_:" if keep_labels else f"_:{scope}_"
        self._anonymous = (f"_:{scope}-{chunk_no}-{index}" for index in count())
        self.declared_once: set[str] = set()

    def labelled(self, label: str) -> str:
        return self._written + label

    def fresh(self) -> str:
        return next(self._anonymous)

    def collection(self, items: list[str], triples: list[Triple]) -> str:
        """Append a list's ``rdf:first`` and ``rdf:rest`` triples to ``triples`` and return its head."""
        nodes = [self.fresh() for _ in items] + [RDF_NIL]
        for node, item, next_node in zip(nodes, items, nodes[1:]):
            triples += [(node, RDF_FIRST, item), (node, RDF_REST, next_node)]
        return nodes[0]
