"""Reference readers that parse the dump tables line by line and file by file, without Spark.

The N-Triples parser scans one character at a time and shares no code with the library.
"""

import re
from functools import cache

from tests.support import read_table_rows
from triplemill.namespaces import XSD_STRING
from triplemill.sources import rdfxml, turtle
from triplemill.sources.grammar import BlankNodes, RdfSyntaxError

SKIPPED, REJECTED = "skipped", "rejected"
_ESCAPE_DECODE_MAP = dict(zip("tbnrf\"'\\", "\t\b\n\r\f\"'\\"))
_ESCAPE_ENCODE_MAP = {"\\": "\\\\", '"': '\\"', "\n": "\\n", "\r": "\\r", "\t": "\\t"}


def _parse_until(delimiter, text, escapes):
    decoded = []
    while text[0] != delimiter:
        width = 1 if text[0] != "\\" else {"u": 6, "U": 10}.get(text[1], 2)
        if text[0] in "\r\n":
            raise ValueError("line break")
        decoded.append(
            text[0]
            if width == 1
            else escapes[text[1]] if width == 2 else chr(int(text[2:width], 16))
        )
        text = text[width:]
    return "".join(decoded).encode("utf-16", "surrogatepass").decode("utf-16"), text[1:]


def _parse_term(text, allowed_start_chars):
    text = text.lstrip(" \t")
    if text[0] not in allowed_start_chars:
        raise ValueError("wrong kind of term")
    if text[0] == "_":
        label = re.match(r"_:\w([\w.-]*[\w-])?", text)[0]
        return label, text[len(label) :]
    if text[0] == "<":
        iri, text = _parse_until(">", text[1:], {})
        if not re.match("[a-zA-Z][a-zA-Z0-9+.-]*:", iri) or any(
            c <= " " or c in '<>"{}|^`\\' for c in iri
        ):
            raise ValueError("bad IRI")
        return f"<{iri}>", text
    content, text = _parse_until('"', text[1:], _ESCAPE_DECODE_MAP)
    literal = (
        '"' + "".join(_ESCAPE_ENCODE_MAP.get(char, char) for char in content) + '"'
    )
    if text.startswith("^^"):
        datatype, text = _parse_term(text[2:], "<")
        return literal if datatype == XSD_STRING else f"{literal}^^{datatype}", text
    language_tag = re.match("(@[a-zA-Z]+(-[a-zA-Z0-9]+)*)?", text)[0]
    return literal + language_tag.lower(), text[len(language_tag) :]


def read_line(line):
    """Parse an N-Triples line into a triple, ``SKIPPED`` (blank or comment) or ``REJECTED`` (malformed)."""
    try:
        text = line.removesuffix("\r").strip(" \t")
        if text[:1] in ("", "#"):
            return SKIPPED
        s, text = _parse_term(text, "<_")
        p, text = _parse_term(text, "<")
        o, text = _parse_term(text, '<_"')
    except (AttributeError, LookupError, TypeError, ValueError):
        return REJECTED
    return (s, p, o) if re.fullmatch(r"[ \t]*\.[ \t]*(#.*)?", text) else REJECTED


def read_document(parser, path, text):
    try:
        return REJECTED if text is None else parser.parse(text, BlankNodes(path))
    except RdfSyntaxError:
        return REJECTED


@cache
def read_dumps(data_dir):
    """Return ``(syntax, path, line number, result)`` rows, where the result is a list of triples or ``REJECTED``."""
    rows = []
    for path, line_no, text in read_table_rows(data_dir, "ntriples_lines"):
        parsed = read_line(text)
        scoped_triples = [
            tuple(term + path if term.startswith("_:") else term for term in parsed)
        ]
        rows.append(
            (
                "ntriples",
                path,
                line_no,
                {SKIPPED: [], REJECTED: REJECTED}.get(parsed, scoped_triples),
            )
        )
    for syntax, parser in (("turtle", turtle), ("rdfxml", rdfxml)):
        files = read_table_rows(data_dir, f"{syntax}_files")
        rows += [
            (syntax, path, 0, read_document(parser, path, text)) for path, text in files
        ]
    return rows


def resolve_manifest_at_age(data_dir, age):
    """Resolve each manifest source to the release ``age`` versions before its latest, falling back to its oldest."""
    directories = sorted(
        (timestamp, path)
        for path, is_dir, timestamp in read_table_rows(data_dir, "store_entries")
        if is_dir
    )
    sources = []
    for name, prefix, syntax in read_table_rows(data_dir, "source_manifest"):
        database_dir, _, stem = prefix.rsplit("/", 2)
        releases = [
            path for _, path in directories if path.rpartition("/")[0] == database_dir
        ]
        sources.append((name, f"{releases[-1 - age :][0]}/{stem}", syntax))
    return sources


def load_expected_quads(data_dir, sources=None):
    """Return the set of ``(source, s, p, o)`` quads selected by ``sources``, which defaults to the manifest."""
    return {
        (name, *triple)
        for name, prefix, source_syntax in sources
        or read_table_rows(data_dir, "source_manifest")
        for syntax, path, _, parsed in read_dumps(data_dir)
        if syntax == source_syntax and path.startswith(prefix) and parsed != REJECTED
        for triple in parsed
    }


def load_expected_triples(data_dir, source_filter=lambda source: True):
    return {
        quad[1:] for quad in load_expected_quads(data_dir) if source_filter(quad[0])
    }
