"""RDF/XML 1.1 parser, applied to one bounded chunk at a time by :mod:`triplemill.sources.documents`.

Spark's XML source reads one element name at a time, skips malformed content and ignores namespace bindings, so it
can neither extract all triples from a document nor validate it.
"""

import io
import re
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from triplemill.namespaces import RDF_TYPE, STANDARD_PREFIXES
from triplemill.sources.chunking import BoundaryToken, Syntax
from triplemill.sources.grammar import (
    NAME_PART,
    NAME_START,
    BlankNodes,
    RdfSyntaxError,
    Triple,
    make_iri,
    make_literal,
)

RDF = STANDARD_PREFIXES["rdf"]
_XML = "{http://www.w3.org/XML/1998/namespace}"

# Reserved RDF/XML names that cannot be used as classes or properties.
_WITHDRAWN_NAMES = ("aboutEach", "aboutEachPrefix", "bagID")
SYNTAX_NAMES = (
    "RDF",
    "ID",
    "about",
    "parseType",
    "resource",
    "nodeID",
    "datatype",
    *_WITHDRAWN_NAMES,
)
_UNQUALIFIED_ATTRIBUTES = ("ID", "about", "resource", "parseType", "type")
_IS_NAME = re.compile(f"[_{NAME_START}][.{NAME_PART}]*").fullmatch

# The base IRI and the language that an element inherits.
_Scope = tuple[str | None, str | None]


def _require(condition: object, message: str) -> None:
    if not condition:
        raise RdfSyntaxError(message)


def _tag_to_iri(tag: str, *disallowed: str) -> str:
    namespace, brace, local_name = tag[1:].partition("}")
    _require(brace, f"{tag} has no namespace")
    _require(
        namespace != RDF or local_name not in (*SYNTAX_NAMES, *disallowed),
        f"rdf:{local_name} is not allowed here",
    )
    return make_iri(namespace + local_name)


def _children(element: Element) -> list[Element]:
    direct_text = (element.text or "") + "".join(child.tail or "" for child in element)
    _require(not direct_text.strip(" \t\r\n"), f"unexpected text inside {element.tag}")
    return list(element)


def _parse_scope_and_attributes(
    element: Element, scope: _Scope
) -> tuple[_Scope, dict[str, str], dict[str, str]]:
    """Return an element's scope, its syntax attributes keyed by local name, and its property attributes."""
    (base, language), syntax_attrs, properties = scope, {}, {}
    for key, value in element.attrib.items():
        key = f"{{{RDF}}}{key}" if key in _UNQUALIFIED_ATTRIBUTES else key
        local_name = key.removeprefix(f"{{{RDF}}}")
        if key == f"{_XML}base":
            base = make_iri(value, base)[1:-1]
        elif key == f"{_XML}lang":
            language = value
        elif local_name != key and local_name in SYNTAX_NAMES:
            syntax_attrs[local_name] = value
        elif not key.startswith(_XML) and not key.lower().startswith("xml"):
            properties[_tag_to_iri(key, "li", "Description")] = value
    return (base, language), syntax_attrs, properties


class _RdfXmlParser:
    def __init__(self, text: str, blank_nodes: BlankNodes):
        self.text, self.blank_nodes = text, blank_nodes
        self.triples: list[Triple] = []

    def _identify(
        self, syntax_attrs: dict[str, str], base: str | None, *allowed: str
    ) -> str:
        _require(
            len(syntax_attrs) <= 1 and set(syntax_attrs) <= set(allowed),
            f"misplaced rdf:{', rdf:'.join(syntax_attrs)}",
        )
        if not syntax_attrs:
            return self.blank_nodes.fresh()
        ((key, value),) = syntax_attrs.items()
        if key in ("about", "resource"):
            return make_iri(value, base)
        _require(_IS_NAME(value), f"{value!r} is not an XML name")
        if key == "nodeID":
            # An XML name may end in a dot, but a blank node label may not.
            return self.blank_nodes.labelled(
                value + "_" if value.rstrip("_").endswith(".") else value
            )
        term = make_iri(f"#{value}", base)
        _require(
            term not in self.blank_nodes.declared_once,
            f"rdf:ID {value!r} is used twice",
        )
        self.blank_nodes.declared_once.add(term)
        return term

    def _describe(
        self,
        subject: str,
        properties: dict[str, str],
        elements: list[Element],
        scope: _Scope,
    ) -> str:
        (base, language), member_index = scope, 0
        for name, value in properties.items():
            term = (
                make_iri(value, base)
                if name == RDF_TYPE
                else make_literal(value, language)
            )
            self.triples.append((subject, name, term))
        for element in elements:
            predicate = _tag_to_iri(element.tag, "Description")
            if predicate == f"<{RDF}li>":
                member_index += 1
                predicate = f"<{RDF}_{member_index}>"
            self._property(subject, predicate, element, scope)
        return subject

    def node(self, element: Element, scope: _Scope) -> str:
        scope, syntax_attrs, properties = _parse_scope_and_attributes(element, scope)
        subject = self._identify(syntax_attrs, scope[0], "about", "ID", "nodeID")
        type_iri = _tag_to_iri(element.tag, "li")
        if type_iri != f"<{RDF}Description>":
            self.triples.append((subject, RDF_TYPE, type_iri))
        return self._describe(subject, properties, _children(element), scope)

    def _property(
        self, subject: str, predicate: str, element: Element, scope: _Scope
    ) -> None:
        scope, syntax_attrs, properties = _parse_scope_and_attributes(element, scope)
        statement_iri = (
            self._identify({"ID": syntax_attrs.pop("ID")}, scope[0], "ID")
            if "ID" in syntax_attrs
            else None
        )
        value = self._value(element, syntax_attrs, properties, scope)
        self.triples.append((subject, predicate, value))
        if statement_iri:
            reification = {
                "type": f"<{RDF}Statement>",
                "subject": subject,
                "predicate": predicate,
                "object": value,
            }
            self.triples += [
                (statement_iri, f"<{RDF}{name}>", term)
                for name, term in reification.items()
            ]

    def _value(
        self,
        element: Element,
        syntax_attrs: dict[str, str],
        properties: dict[str, str],
        scope: _Scope,
    ) -> str:
        if "parseType" in syntax_attrs:
            _require(
                len(syntax_attrs) == 1 and not properties,
                "rdf:parseType allows no other attributes",
            )
            if syntax_attrs["parseType"] == "Resource":
                return self._describe(
                    self.blank_nodes.fresh(), {}, _children(element), scope
                )
            if syntax_attrs["parseType"] == "Collection":
                items = [self.node(child, scope) for child in _children(element)]
                return self.blank_nodes.collection(items, self.triples)
            return make_literal(self._markup(element), datatype=f"<{RDF}XMLLiteral>")
        if len(element):
            _require(
                len(element) == 1 and not syntax_attrs and not properties,
                "a property must hold one node only",
            )
            return self.node(_children(element)[0], scope)
        if not properties and set(syntax_attrs) <= {"datatype"}:
            base, language = scope
            return make_literal(
                element.text or "",
                language,
                make_iri(syntax_attrs["datatype"], base) if syntax_attrs else None,
            )
        object_node = self._identify(syntax_attrs, scope[0], "resource", "nodeID")
        return self._describe(object_node, properties, _children(element), scope)

    def _markup(self, element: Element) -> str:
        """Serialize an element's content as canonical XML, using the document's namespace prefixes."""
        buffer = io.StringIO()
        writer = ElementTree.C14NWriterTarget(buffer.write)
        writer.start("content", {})
        for prefix, _, namespace in re.findall(
            r"""xmlns(?::([^\s=]+))?\s*=\s*(["'])(.+?)\2""", self.text
        ):
            writer.start_ns(prefix, namespace)

        def write_content(parent: Element) -> None:
            writer.data(parent.text or "")
            for child in parent:
                writer.start(child.tag, child.attrib)
                write_content(child)
                writer.end(child.tag)
                writer.data(child.tail or "")

        write_content(element)
        writer.end("content")
        return buffer.getvalue().removeprefix("<content>").removesuffix("</content>")


def parse(text: str, blank_nodes: BlankNodes) -> list[Triple]:
    """Parse RDF/XML text into triples in canonical form. External entities are never fetched."""
    try:
        root = ElementTree.fromstring(text)
    except ElementTree.ParseError as error:
        raise RdfSyntaxError(f"malformed XML: {error}") from error
    parser = _RdfXmlParser(text, blank_nodes)
    scope = (None, None)
    nodes = [root]
    if root.tag == f"{{{RDF}}}RDF":
        scope, syntax_attrs, properties = _parse_scope_and_attributes(root, scope)
        _require(not syntax_attrs and not properties, "rdf:RDF takes no attributes")
        nodes = _children(root)
    for node in nodes:
        parser.node(node, scope)
    return parser.triples


_SECTION_OPENERS = ("<!--", "<![CDATA[", "<?")
_BOUNDARY_PATTERN = re.compile(
    r"""<!--.*?-->|<!\[CDATA\[.*?]]>|<\?.*?\?>|(?P<section><!--|<!\[CDATA\[|<\?).*"""
    r"""|(?P<tag><[/!]?)(?P<name>[^\s/>"'\[]*+)(?:[^>"'\[]++|"[^"]*+"|'[^']*+')*+(?:[>\[]|(?P<quote>["']|\Z).*)""",
    re.DOTALL,
)
# rdf:RDF adds this much nesting depth, so a document without it never reaches the depth at which chunks are split.
_ROOT_DEPTH = 1 << 20


def _classify_boundary(found: re.Match) -> BoundaryToken:
    section, tag, name, quote = found.groups()
    if section or quote is not None:
        return BoundaryToken(
            section or f"{tag}{'RDF' if _is_root(name) else 'x'} {quote}", 0, False
        )
    if tag not in ("<", "</"):
        return BoundaryToken("", 0, False)
    is_self_closing = found[0].endswith("/>")
    levels = _ROOT_DEPTH if _is_root(name) else 1
    return BoundaryToken(
        "",
        0 if is_self_closing else levels if tag == "<" else -levels,
        is_self_closing or tag == "</",
    )


def _is_root(name: str) -> bool:
    return name.rpartition(":")[2] == "RDF"


def _find_root_tag(text: str) -> re.Match | None:
    return next(
        (match for match in _BOUNDARY_PATTERN.finditer(text) if match["tag"] == "<"),
        None,
    )


def _extract_declarations(text: str, chunk_no: int) -> str:
    """Return the prolog and root start tag, which declare entities, namespaces, base IRI and language."""
    root = None if chunk_no else _find_root_tag(text)
    return text[: root.end()] if root else ""


def _build_chunk_wrappers(declarations: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Reopen the root element before every chunk but the first, and close it after every chunk but the last."""
    header, *remaining = declarations
    footer = f"</{_find_root_tag(header)['name']}>" if header else ""
    return zip([""] + [header] * len(remaining), [footer] * len(remaining) + [""])


RDFXML = Syntax(
    parse=parse,
    landmark_pattern=_BOUNDARY_PATTERN,
    landmark=_classify_boundary,
    openers=(
        *_SECTION_OPENERS,
        *(
            f"{tag}{name} {quote}"
            for tag in ("<", "</", "<!")
            for name in ("x", "RDF")
            for quote in ("", '"', "'")
        ),
    ),
    block_end=">",
    cut_depth=_ROOT_DEPTH,
    declarations=_extract_declarations,
    surroundings=_build_chunk_wrappers,
)
