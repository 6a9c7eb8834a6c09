"""Turtle 1.1 parser, applied to one bounded chunk at a time by :mod:`triplemill.sources.documents`."""

import re
from collections.abc import Iterable, Iterator
from contextlib import suppress

from triplemill.namespaces import (
    RDF_TYPE,
    XSD_BOOLEAN,
    XSD_DECIMAL,
    XSD_DOUBLE,
    XSD_INTEGER,
)
from triplemill.sources import grammar
from triplemill.sources.chunking import BoundaryToken, Syntax
from triplemill.sources.grammar import (
    NAME_PART,
    NAME_START,
    BlankNodes,
    RdfSyntaxError,
    Triple,
)

_LOCAL_ESCAPE = r"%[0-9A-Fa-f]{2}|\\[_~.\-!$&'()*+,;=/?#@%]"
_LOCAL_NAME = rf"(?:[0-9_:{NAME_START}]|{_LOCAL_ESCAPE})(?:\.*+(?:[:{NAME_PART}]++|{_LOCAL_ESCAPE}))*+"
_TERMINALS = [
    rf"(?:[{NAME_START}]{grammar.NAME_TAIL})?:(?:{_LOCAL_NAME})?",
    grammar.WRITTEN_IRI,
    *(
        rf"{q * 3}(?:[^{q}\\]++|{grammar.STRING_ESCAPE}|{q}(?!{q * 2}))*+{q * 3}"
        for q in "\"'"
    ),
    *(rf"(?!{q * 3}){q}(?:[^{q}\\\n\r]++|{grammar.STRING_ESCAPE})*+{q}" for q in "\"'"),
    grammar.BLANK_NODE,
    r"[+-]?(?:(?:[0-9]+\.[0-9]*|\.?[0-9]+)[eE][+-]?[0-9]+|[0-9]*\.[0-9]+|[0-9]+)",
    rf"@{grammar.LANGUAGE}|\^\^|true|false|(?i:prefix|base)",
]
# Any other character becomes a single-character token, and the empty token marks the end of input.
_TOKEN = re.compile(
    rf"(?:[ \t\r\n]++|#[^\r\n]*+)*+({'|'.join(_TERMINALS)}|.|\Z)", re.DOTALL
)
_ESCAPE = re.compile(r"((?:\\u....)+)|\\U(.{8})|\\(.)")
_CONTROL_CHARACTERS = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f"}


def _decode_escape(escape: re.Match) -> str:
    code_units, code_point, char = escape.groups()
    if code_units:
        return bytes.fromhex(code_units.replace("\\u", "")).decode("utf-16-be")
    return (
        chr(int(code_point, 16)) if code_point else _CONTROL_CHARACTERS.get(char, char)
    )


def _directive_keyword(token: str) -> str | None:
    keyword = token[1:] if token.startswith("@") else token.lower()
    return keyword if keyword in ("prefix", "base") else None


class _TurtleParser:
    """Recursive descent parser that tracks the prefixes and base IRI declared so far."""

    def __init__(self, blank_nodes: BlankNodes):
        self.blank_nodes = blank_nodes
        self.prefixes: dict[str, str] = {}
        self.base: str | None = None
        self.triples: list[Triple] = []
        self.tokens: list[str] = []
        self.known_names: dict[str, str] = {}

    def read(self, text: str) -> list[Triple]:
        self.tokens = _TOKEN.findall(text)[::-1]
        while token := self.tokens.pop():
            if keyword := _directive_keyword(token):
                self._declare(keyword)
                if not token.startswith("@"):
                    continue
            else:
                has_properties = token == "[" and self.tokens[-1] != "]"
                subject = self._node(token)
                if not (has_properties and self.tokens[-1] == "."):
                    self._properties(subject)
            self._expect(".")
        return self.triples

    def _accept(self, token: str) -> bool:
        return self.tokens[-1] == token and bool(self.tokens.pop())

    def _expect(self, token: str) -> None:
        if not self._accept(token):
            raise RdfSyntaxError(
                f"expected {token!r} but found {self.tokens[-1] or 'the end of the text'!r}"
            )

    def _declare(self, keyword: str) -> None:
        prefix = self.tokens.pop() if keyword == "prefix" else ":"
        if (
            prefix.count(":") != 1
            or not prefix.endswith(":")
            or not self.tokens[-1].startswith("<")
        ):
            raise RdfSyntaxError(f"malformed {keyword} declaration")
        namespace = self._iri(self.tokens.pop())[1:-1]
        self.known_names.clear()
        if keyword == "prefix":
            self.prefixes[prefix[:-1]] = namespace
        else:
            self.base = namespace

    def _iri(self, token: str) -> str:
        return self.known_names.get(token) or self.known_names.setdefault(
            token, self._expand(token)
        )

    def _expand(self, token: str) -> str:
        if token.startswith("<") and len(token) > 1:
            return grammar.make_iri(_ESCAPE.sub(_decode_escape, token[1:-1]), self.base)
        prefix, colon, local_name = token.partition(":")
        if not colon:
            raise RdfSyntaxError(
                f"expected a term but found {token or 'the end of the text'!r}"
            )
        if prefix not in self.prefixes:
            raise RdfSyntaxError(f"{token!r} is not a name with a declared prefix")
        return "<" + self.prefixes[prefix] + local_name.replace("\\", "") + ">"

    def _properties(self, subject: str) -> None:
        while True:
            verb = self.tokens.pop()
            predicate = RDF_TYPE if verb == "a" else self._iri(verb)
            self.triples.append((subject, predicate, self._object()))
            while self._accept(","):
                self.triples.append((subject, predicate, self._object()))
            if self.tokens[-1] != ";":
                return
            while self._accept(";"):
                if self.tokens[-1] in (".", "]"):
                    return

    def _node(self, token: str) -> str:
        if token == "[":
            node = self.blank_nodes.fresh()
            if self.tokens[-1] != "]":
                self._properties(node)
            self._expect("]")
            return node
        if token == "(":
            items = []
            while not self._accept(")"):
                items.append(self._object())
            return self.blank_nodes.collection(items, self.triples)
        return (
            self.blank_nodes.labelled(token[2:])
            if token.startswith("_:")
            else self._iri(token)
        )

    def _object(self) -> str:
        token = self.tokens.pop()
        if len(token) > 1 and token[0] in "\"'":
            quote_length = 3 if token.startswith(token[0] * 3) else 1
            text = _ESCAPE.sub(_decode_escape, token[quote_length:-quote_length])
            if self._accept("^^"):
                return grammar.make_literal(text, datatype=self._iri(self.tokens.pop()))
            has_language_tag = (
                self.tokens[-1].startswith("@") and self.tokens[-1] != "@"
            )
            return grammar.make_literal(
                text, self.tokens.pop()[1:] if has_language_tag else None
            )
        if token and token[0] in "+-.0123456789" and token[-1].isdigit():
            return f'"{token}"^^{XSD_DOUBLE if "e" in token.lower() else XSD_DECIMAL if "." in token else XSD_INTEGER}'
        return (
            f'"{token}"^^{XSD_BOOLEAN}'
            if token in ("true", "false")
            else self._node(token)
        )


def parse(text: str, blank_nodes: BlankNodes) -> list[Triple]:
    """Parse Turtle text into triples in canonical form."""
    return _TurtleParser(blank_nodes).read(text)


# Chunking only needs to detect statement-terminating dots, and strings or comments still open at the end of a block.
_STATEMENT_END_LOOKAHEAD = r"(?=[ \t\r\n#])"
_SHORT_STRING_STARTS = {q: rf"(?!{q * 3}){q}(?:[^{q}\\\n]++|\\.)*+" for q in "\"'"}
_COMMENT = r"#[^\r\n]*+"
_SKIPPABLE_TEXT = "|".join(
    [
        r"""[^"'<#.\\]++|<[^>\n]*+>|\\.""",
        rf"{_COMMENT}(?!\Z)",
        rf"\.(?!{_STATEMENT_END_LOOKAHEAD})",
    ]
    + [start + quote for quote, start in _SHORT_STRING_STARTS.items()]
)
_LONG_STRING = r"""(?P<quotes>"{3}|'{3})(?:[^"'\\]++|\\.?|(?!(?P=quotes))["'])*+(?P<closed>(?P=quotes))?"""
_UNTERMINATED_TOKEN = (
    rf"(?P<unfinished>{'|'.join([_COMMENT, *_SHORT_STRING_STARTS.values()])})\Z"
)
_BOUNDARY_PATTERN = re.compile(
    rf"(?:{_SKIPPABLE_TEXT})*+(?:{_LONG_STRING}|{_UNTERMINATED_TOKEN}|(?P<dot>\.)|.|\Z)",
    re.DOTALL,
)


def _classify_boundary(found: re.Match) -> BoundaryToken:
    if found["unfinished"]:
        return BoundaryToken(f"{found['unfinished'][0]} ", 0, False)
    unclosed_quotes = found["quotes"] if found["quotes"] and not found["closed"] else ""
    return BoundaryToken(unclosed_quotes, 0, bool(found["dot"]))


def _extract_declarations(text: str, chunk_no: int) -> str:
    """Return only the prefix and base directives of a chunk."""
    if not re.search("(?i)prefix|base", text):
        return ""
    tokens = ["."] + _TOKEN.findall(text)
    return "\n".join(
        " ".join([keyword, *tokens[i + 1 : i + (3 if keyword == "prefix" else 2)]])
        for i, token in enumerate(tokens)
        if (keyword := _directive_keyword(token)) and tokens[i - 1][0] not in "\"'"
    )


def _build_chunk_wrappers(declarations: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Yield a ``(header, footer)`` pair per chunk, declaring the prefixes and base IRI in effect at its start."""
    parser = _TurtleParser(BlankNodes(""))
    for directives in declarations:
        header = "".join(
            f"PREFIX {prefix}: <{namespace}>\n"
            for prefix, namespace in parser.prefixes.items()
        )
        yield (f"{header}BASE <{parser.base}>\n" if parser.base else header), ""
        # An invalid directive is reported when its own chunk is parsed.
        with suppress(RdfSyntaxError):
            parser.read(directives)


TURTLE = Syntax(
    parse=parse,
    landmark_pattern=_BOUNDARY_PATTERN,
    landmark=_classify_boundary,
    openers=('"""', "'''", '" ', "' ", "# "),
    block_end=" ",
    cut_depth=0,
    declarations=_extract_declarations,
    surroundings=_build_chunk_wrappers,
)
