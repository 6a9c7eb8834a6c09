"""Parse Turtle and RDF/XML documents from a table or from files into records.

A document is accepted or rejected as a whole. Small documents are parsed directly; large ones are first split into
chunks (:mod:`triplemill.sources.chunking`), and an error in any chunk discards all of the document's triples.
"""

import re
import sys
from collections.abc import Iterator
from itertools import count, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill import settings
from triplemill.operators.joins import lookup_join, skew_join, union_all
from triplemill.operators.staging import Staged, stage, ensure_parallelism
from triplemill.sources.chunking import Syntax, self_contained_chunks
from triplemill.sources.grammar import BlankNodes, RdfSyntaxError

_PARSED_SCHEMA = pa.schema(
    [(name, pa.string()) for name in ("file_path", "s", "p", "o", "reason", "raw_text")]
)
_ROWS_PER_BATCH = 50_000
_TEXT_BYTES_PER_TASK = 4 << 20
# Nested blank nodes are parsed recursively, and long lists are sometimes serialized as nested blank nodes.
_RECURSION_LIMIT = 100_000
_NOT_UTF8_REASON = "the file is not UTF-8"
# A compressed file's size does not indicate its uncompressed size.
_COMPRESSED_SUFFIX_PATTERN = r"\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"


def _parse_chunks(
    chunks: DataFrame, syntax: Syntax, keep_labels: bool, list_names: bool = False
) -> DataFrame:
    """Parse ``(file_path, chunk_no, text)`` rows, returning at least one record per chunk.

    ``list_names`` adds a row with only ``o`` set for each name that may be declared only once per file.
    """

    def parse_chunk(path: str, chunk_no: int, content: bytes | None) -> list[tuple]:
        if content is None:
            return [(path, None, None, None, "the file is unreadable", None)]
        blank_nodes = BlankNodes(path, chunk_no, keep_labels)
        try:
            triples = syntax.parse(content.decode("utf-8-sig"), blank_nodes)
        except (RdfSyntaxError, UnicodeDecodeError, RecursionError) as error:
            return [
                (path, None, None, None, str(error), content.decode(errors="replace"))
            ]
        if list_names:
            triples += [(None, None, name) for name in blank_nodes.declared_once]
        return [
            (path, s, p, o, None, None) for s, p, o in triples or [(None, None, None)]
        ]

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sys.setrecursionlimit(max(sys.getrecursionlimit(), _RECURSION_LIMIT))
        rows = []
        for batch in batches:
            for chunk in zip(*batch.to_pydict().values()):
                rows += parse_chunk(*chunk)
                if len(rows) >= _ROWS_PER_BATCH:
                    yield pa.record_batch(list(zip(*rows)), schema=_PARSED_SCHEMA)
                    rows = []
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_PARSED_SCHEMA)

    encoded = chunks.selectExpr("file_path", "chunk_no", "binary(text)")
    parsed = encoded.mapInArrow(
        parse_partition, ", ".join(f"{name} string" for name in _PARSED_SCHEMA.names)
    )
    return parsed.selectExpr("file_path", "0L AS line_no", *_PARSED_SCHEMA.names[1:])


def _parse_blocks(
    blocks: DataFrame, syntax: Syntax, keep_labels: bool
) -> tuple[DataFrame, Staged]:
    """Return the records of valid documents and a ``(file_path, reason)`` row for each invalid document."""
    chunks = self_contained_chunks(blocks, syntax, _TEXT_BYTES_PER_TASK)
    records = stage(
        _parse_chunks(chunks, syntax, keep_labels, list_names=True), "records"
    ).frame
    is_declaration = F.expr("s IS NULL AND o IS NOT NULL")
    duplicates = (
        records.where(is_declaration)
        .groupBy("file_path", "o")
        .count()
        .where("count > 1")
    )
    errors = union_all(
        records.where("reason IS NOT NULL").select("file_path", "reason"),
        duplicates.select(
            "file_path", F.format_string("%s is declared twice", "o").alias("reason")
        ),
    )
    invalid_files = stage(
        errors.groupBy("file_path").agg(F.min("reason").alias("reason")),
        "invalid-files",
    )
    return (
        skew_join(
            records.where(~is_declaration),
            invalid_files.side(),
            "file_path",
            "left_anti",
        ),
        invalid_files,
    )


def parse_documents(
    documents: DataFrame, syntax: Syntax, keep_labels: bool = False
) -> DataFrame:
    """Parse ``(file_path, file_text)`` rows into records. Blank nodes are file-scoped unless ``keep_labels`` is set."""
    block_size = settings.block_bytes(documents.sparkSession)
    is_large = F.expr(f"(octet_length(file_text) > {block_size}) IS TRUE")
    small_docs = documents.where(~is_large).selectExpr(
        "file_path", "0L AS chunk_no", "file_text AS text"
    )
    records = _parse_chunks(ensure_parallelism(small_docs), syntax, keep_labels)
    large_docs = documents.where(is_large)
    if large_docs.isEmpty():
        return records
    block_texts = F.regexp_extract_all(
        "file_text", F.lit(syntax.block_pattern(block_size)), 0
    )
    blocks = large_docs.select(
        "file_path", F.posexplode(block_texts).alias("block_no", "text")
    )
    valid_records, invalid_files = _parse_blocks(blocks, syntax, keep_labels)
    raw_texts = large_docs.selectExpr(
        "file_path", "0L AS line_no", "file_text AS raw_text"
    )
    return union_all(
        records, valid_records, skew_join(raw_texts, invalid_files.side(), "file_path")
    )


def _lines_to_blocks(lines: DataFrame, syntax: Syntax, block_size: int) -> DataFrame:
    """Group the lines of each file split into blocks without a shuffle, subdividing oversized blocks.

    A block's number is its split's offset plus its index within the split, which preserves order within a file.
    """
    pattern = re.compile(syntax.block_pattern(2 * block_size).encode())

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(c.to_numpy(zero_copy_only=False) for c in batch.columns))
        )
        for (path, offset), split_rows in groupby(rows, key=lambda row: row[:2]):
            block_numbers = count(int(offset))
            while block_lines := _take_bytes(
                (row[2] for row in split_rows), block_size
            ):
                for block in pattern.finditer(b"\n".join([*block_lines, b""])):
                    yield pa.record_batch(
                        {
                            "file_path": [path],
                            "block_no": [next(block_numbers)],
                            "text": [block[0]],
                        }
                    )

    blocks = lines.mapInArrow(
        build_blocks, "file_path string, block_no long, text binary"
    )
    return blocks.withColumn("text", F.col("text").cast("string"))


def _take_bytes(lines: Iterator[bytes], limit: int) -> list[bytes]:
    buffer = []
    for line in lines:
        buffer.append(line)
        limit -= len(line) + 1
        if limit <= 0:
            break
    return buffer


def read_documents(
    spark: SparkSession, path: str, syntax: Syntax, keep_labels: bool = False
) -> DataFrame:
    """Read records from a file, folder or glob pattern, regardless of extension, decompressing files as needed.

    An invalid large or compressed file yields one rejected record per block, and its text ends with a line feed.
    """
    block_size = settings.block_bytes(spark)
    is_large = (F.col("_metadata.file_size") > block_size) | F.col(
        "_metadata.file_name"
    ).rlike(_COMPRESSED_SUFFIX_PATTERN)
    small_files = spark.read.text(path, wholetext=True, recursiveFileLookup=True).where(
        ~is_large
    )
    small_docs = small_files.selectExpr(
        "_metadata.file_path", "0L AS chunk_no", "value AS text"
    )
    records = _parse_chunks(small_docs, syntax, keep_labels)
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).where(
        is_large
    )
    if lines.isEmpty():
        return records
    split_lines = lines.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "binary(value)"
    )
    blocks = stage(
        _lines_to_blocks(split_lines, syntax, block_size), "raw-blocks"
    ).frame
    non_utf8_files = (
        blocks.where("NOT is_valid_utf8(text)").select("file_path").distinct()
    )
    valid_records, invalid_files = _parse_blocks(
        lookup_join(blocks, non_utf8_files, "file_path", "left_anti"),
        syntax,
        keep_labels,
    )
    errors = union_all(
        invalid_files.frame,
        non_utf8_files.withColumn("reason", F.lit(_NOT_UTF8_REASON)),
    )
    raw_texts = blocks.selectExpr(
        "file_path", "block_no AS line_no", "make_valid_utf8(text) AS raw_text"
    )
    return union_all(
        records, valid_records, lookup_join(raw_texts, errors, "file_path")
    )
