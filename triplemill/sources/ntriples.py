"""Parse N-Triples 1.1 using only column expressions, with no shuffle or Python UDFs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplemill.functions import terms
from triplemill.namespaces import XSD_STRING
from triplemill.operators.joins import lookup_join
from triplemill.sources.grammar import (
    ABSOLUTE_IRI,
    BLANK_NODE,
    COMMON_IRI_TEXT,
    LANGUAGE,
    SCHEME,
    STRING_ESCAPE,
    WRITTEN_IRI,
)

_WHITESPACE = r"[ \t]*+"
_LINE_END = rf"{_WHITESPACE}(?:#[^\r\n]*+)?\r?\z"
# An escape sequence could hide the scheme, so IRIs containing one are revalidated after decoding.
_IRI = rf"(?=<{SCHEME}|<[^>\\]*+\\){WRITTEN_IRI}"
_NODE = f"{_IRI}|{BLANK_NODE}"
_LITERAL = rf'("(?:[^"\\\n\r]++|{STRING_ESCAPE})*+")(?:{_WHITESPACE}(?:(@{LANGUAGE})|(\^\^){_WHITESPACE}({_IRI})))?'
_STATEMENT = rf"{_WHITESPACE}({_NODE}){_WHITESPACE}({_IRI}){_WHITESPACE}(?:({_NODE})|{_LITERAL}){_WHITESPACE}\.{_LINE_END}"
# Fast path for most lines in a dump: three plain IRIs already in canonical form.
_COMMON_IRI = f"<[a-z]+:{COMMON_IRI_TEXT}>"
_COMMON_STATEMENT = rf"\A{_COMMON_IRI} {_COMMON_IRI} {_COMMON_IRI} \.\r?\z"

_STORED_LITERAL = rf'"(?:[^"\\\n\r]++|\\[\\"nrt])*+"(?:@{LANGUAGE}|\^\^{ABSOLUTE_IRI})?'
_ESCAPE_SEGMENT = r"(?:\\u....)++|\\U.{8}|\\.|[^\\]++"


def is_valid_triple() -> Column:
    """Check that the stored terms ``s``, ``p`` and ``o`` are well formed and valid for their positions."""
    node_pattern = f"{ABSOLUTE_IRI}|{BLANK_NODE}"
    patterns = {
        "s": node_pattern,
        "p": ABSOLUTE_IRI,
        "o": f"{node_pattern}|{_STORED_LITERAL}",
    }
    s_valid, p_valid, o_valid = (
        F.col(name).rlike(rf"\A(?:{pattern})\z") for name, pattern in patterns.items()
    )
    return s_valid & p_valid & o_valid


def _normalize_segment(piece: Column) -> Column:
    from_utf16 = F.decode(F.unhex(F.replace(piece, F.lit("\\u"))), "UTF-16BE")
    # Prepend a byte-order mark (BOM) so the decoder does not strip an escaped BOM from the data.
    from_utf32 = F.decode(
        F.unhex(F.replace(piece, F.lit("\\U"), F.lit("0000FEFF"))), "UTF-32"
    )
    return (
        F.when(piece.startswith("\\u"), terms.escape(from_utf16))
        .when(piece.startswith("\\U"), terms.escape(from_utf32))
        .otherwise(terms.replace_each(piece, {"\\b": "\b", "\\f": "\f", "\\'": "'"}))
    )


def _normalize_escapes(text: Column) -> Column:
    return F.array_join(
        F.transform(
            F.regexp_extract_all(text, F.lit(_ESCAPE_SEGMENT), 0), _normalize_segment
        ),
        "",
    )


def _normalize_literal_suffix(term: Column) -> Column:
    language = terms.language(term)
    return (
        F.when(~terms.is_literal(term), term)
        .when(
            term.endswith(f"^^{XSD_STRING}"),
            F.left(term, F.length(term) - len(f"^^{XSD_STRING}")),
        )
        .when(
            language.isNotNull(),
            F.concat(
                F.left(term, F.length(term) - F.length(language)), F.lower(language)
            ),
        )
        .otherwise(term)
    )


def local_to_file(name: str) -> Column:
    """Return the term in column ``name``, with blank node labels scoped to the row's ``file_path``."""
    scoped_label = F.concat(
        F.lit("_:"), F.md5("file_path"), F.lit("_"), F.substr(name, F.lit(3))
    )
    return F.when(terms.is_blank(name), scoped_label).otherwise(F.col(name))


def _rejection_reason(line: Column) -> Column:
    subject = rf"\A{_WHITESPACE}(?:{_NODE})"
    predicate = f"{subject}{_WHITESPACE}{_IRI}"
    return (
        F.when(line.isNull(), "the line is unreadable")
        .when(~F.is_valid_utf8(line), "the line is not UTF-8")
        .when(line.rlike(rf"\A{_LINE_END}"), None)
        .when(line.rlike(rf"\A{_STATEMENT}"), "an escape makes an IRI invalid")
        .when(
            ~line.rlike(subject), "the subject is not an absolute IRI or a blank node"
        )
        .when(~line.rlike(predicate), "the predicate is not an absolute IRI")
        .when(
            ~line.rlike(f"{predicate}{_WHITESPACE}(?:{_NODE}|{_LITERAL})"),
            "the object is not a valid term",
        )
        .otherwise("the object is not followed by a final dot")
    )


def _extract_terms(line: Column) -> Column:
    """Return an array starting with a statement's three terms, escapes normalized. Other lines yield no terms."""
    # A single match validates the line and emits three newline-separated terms, all empty for non-statements.
    raw_terms = F.regexp_replace(
        line, rf"\A(?:{_STATEMENT}|(?s:.*+))", "$1\n$2\n$3$4$5$6$7"
    )
    decoded = F.when(line.contains("\\"), _normalize_escapes(raw_terms)).otherwise(
        raw_terms
    )
    parsed_terms = F.split(F.replace(decoded, F.lit("\t"), F.lit("\\t")), "\n")
    return F.when(line.rlike(_COMMON_STATEMENT), F.split(line, " ")).when(
        F.is_valid_utf8(line), parsed_terms
    )


def parse_lines(lines: DataFrame, keep_labels: bool = False) -> DataFrame:
    """Parse each row with ``file_path`` and ``line_text`` into one record, passing other columns through.

    Blank nodes are scoped to their file unless ``keep_labels`` is set.
    """
    line = F.col("line_text")
    # Exploding a single-element array stops the optimizer from re-evaluating the regex in every downstream filter.
    tokenized = lines.withColumn("_terms", F.explode(F.array(_extract_terms(line))))
    parsed = tokenized.selectExpr(
        *lines.columns,
        "get(_terms, 0) AS s",
        "get(_terms, 1) AS p",
        "get(_terms, 2) AS o",
    )
    validated = parsed.withColumn(
        "_valid", (F.col("s") != "") & (~line.contains("\\") | is_valid_triple())
    )

    is_valid = F.col("_valid")
    node_col = F.col if keep_labels else local_to_file
    return validated.select(
        *(name for name in lines.columns if name != "line_text"),
        F.when(is_valid, node_col("s")).alias("s"),
        F.when(is_valid, F.col("p")).alias("p"),
        F.when(
            is_valid,
            F.when(terms.is_blank("o"), node_col("o")).otherwise(
                _normalize_literal_suffix(F.col("o"))
            ),
        ).alias("o"),
        F.when(is_valid, None).otherwise(_rejection_reason(line)).alias("reason"),
        F.when(is_valid, None).otherwise(F.make_valid_utf8(line)).alias("raw_text"),
    )


def read_lines(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read a file, directory or glob as ``(file_path, line_no, line_text)`` rows.

    Large files are read in splits. An initial scan counts the lines in each split, so line numbers can be assigned
    without shuffling or sorting the lines. If ``numbered`` is false, that scan is skipped and ``line_no`` is null.
    """
    split_keys = ["file_path", "split_start"]
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS position",
        "value AS line_text",
    )
    if not numbered:
        return lines.selectExpr("file_path", "bigint(NULL) AS line_no", "line_text")
    split_stats = lines.groupBy(split_keys).agg(
        F.count("*").alias("size"), F.max("position").alias("last")
    )
    last_line_no = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = split_stats.select(
        *split_keys, (last_line_no - F.col("last")).alias("shift")
    )
    return lookup_join(lines, offsets, split_keys).selectExpr(
        "file_path", "position + shift AS line_no", "line_text"
    )


def read_ntriples(
    spark: SparkSession, path: str, keep_labels: bool = False, numbered: bool = True
) -> DataFrame:
    """Read the N-Triples files at ``path`` into records, regardless of file extension."""
    return parse_lines(read_lines(spark, path, numbered), keep_labels)
