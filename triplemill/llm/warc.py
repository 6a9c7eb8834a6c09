"""Write pages to WARC archives and read them back, recovering valid records after corrupt data."""

import gzip
import logging
import math
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from io import BufferedReader, BytesIO
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from triplemill import folders
from triplemill.llm.batches import SLICE_BYTES, split_batches
from triplemill.llm.warc_format import build_record, read_entries, sha1_base32
from triplemill.operators.joins import (
    semi_join_changes,
    skew_join,
    staged_join,
    union_all,
)
from triplemill.operators.staging import Staged, stage

SPLIT_BYTES = 128 << 20
PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "error": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "start": pa.int64(),
        "in_member": pa.bool_(),
    }
)
_GAP_COLUMNS = ["path", "offset", "length", "error"]

logger = logging.getLogger(__name__)


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "", safe="!#$%&'()*+,/:;=?@[]") or "about:blank"


def _record_id(page: dict, digest: str) -> str:
    name = f"{_target_uri(page)} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_page_record(
    page: dict, original: dict | None, payload: bytes, date: str
) -> bytes:
    digest = sha1_base32(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    return build_record(
        fields, _HTTP_HEADER % len(payload) + (b"" if original else payload)
    )


def _to_gzip_line(record: bytes, level: int) -> bytes:
    """Gzip a record and strip the trailing zero byte, which Spark's text writer restores as the line separator.

    The text writer passes bytes through unchanged, supports every file system and commits each task once. A gzip
    member ends with its uncompressed size in little-endian order, so the last byte is zero below 16 MiB. Larger
    members get an empty member appended so that the output still ends in zero.
    """
    member = gzip.compress(record, level, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    gzip_level: int = 4,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to a new directory, with one ``.warc.gz`` file per task.

    The payload is the full ``html`` in UTF-8, or empty if ``html`` is null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ID, then URL, is written as a response record
    and the others as revisit records. A null ID sorts first and is omitted from the header; a null or empty URL
    becomes ``about:blank``. Duplicate rows produce identical records, and empty input produces no records. All
    records are timestamped with ``date``, which defaults to the current time.
    """
    spark = pages.sparkSession
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    page = F.struct("page_id", F.make_valid_utf8("url").alias("url")).alias("page")
    captures = pages.select(
        page, F.coalesce("html", F.lit("")).cast("binary").alias("text")
    )
    # Deduplicate on SHA-256, since payloads can be crafted to collide under SHA-1.
    captures = captures.withColumn("content", F.unhex(F.sha2("text", 256)))
    groups = captures.where(F.length("text") >= min_revisit_bytes).groupBy("content")
    duplicates = groups.agg(
        F.max("page").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    originals = stage(duplicates.select("content", "original.*"), "repeated-payloads")
    lookup = originals.side(
        originals.frame.select("content", F.struct("page_id", "url").alias("original"))
    )
    rows = captures.join(lookup, "content", "left").selectExpr(
        "page", "nullif(original, page) AS original", "text"
    )

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            records = (
                _build_page_record(*row, timestamp)
                for row in zip(*batch.to_pydict().values())
            )
            yield pa.record_batch(
                {"line": [_to_gzip_line(record, gzip_level) for record in records]}
            )

    lines = rows.mapInArrow(serialise, "line binary").select(
        F.col("line").cast("string")
    )
    lines.write.text(output_dir, compression="none", lineSep="\0")
    originals.drop()
    for name in (
        entry.name
        for entry in folders.children(spark, output_dir)
        if entry.name.endswith(".txt")
    ):
        folders.rename(
            spark,
            f"{output_dir}/{name}",
            f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
        )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _is_arrow_readable(uri: str) -> bool:
    try:
        file_system, path = _resolve_filesystem(uri)
        return file_system.get_file_info(path).is_file
    except (OSError, pa.ArrowException):
        return False


def _open(file: dict) -> BinaryIO:
    if "content" in file:
        return BytesIO(file["content"])
    file_system, path = _resolve_filesystem(file["path"])
    return BufferedReader(file_system.open_input_file(path), SLICE_BYTES)


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        split_key = {"path": split["path"], "start": split["start"]}
        with _open(split) as stream:
            for entry in read_entries(
                stream, split["length"], split["start"], split["stop"]
            ):
                digest = None if entry.error else sha1_base32(entry.payload)
                buffer.append(
                    {**split_key, "payload_digest": digest, **entry._asdict()}
                )
                buffered_bytes += len(entry.payload or b"") + 1024
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _ENTRY_SCHEMA)
                    buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _ENTRY_SCHEMA)


def _files(spark: SparkSession, path: str) -> DataFrame:
    """Return one ``(path, length, start, stop)`` split per file, including ``content`` if Arrow cannot read it."""
    files = spark.read.format("binaryFile").load(path)
    content_cols = (
        [] if all(map(_is_arrow_readable, files.inputFiles()[:1])) else ["content"]
    )
    return files.selectExpr(
        "_metadata.file_path AS path",
        "length",
        "0L AS start",
        "length AS stop",
        *content_cols,
    )


def _split_files(files: DataFrame, split_bytes: int) -> DataFrame:
    """Split files into byte ranges and repartition them across tasks."""
    total_bytes, max_file_bytes = files.selectExpr(
        "sum(length)", "zeroifnull(max(length))"
    ).first()
    if max_file_bytes <= split_bytes or "content" in files.columns:
        return files
    splits = files.withColumn(
        "start", F.expr(f"explode(sequence(0, greatest(length - 1, 0), {split_bytes}))")
    )
    return splits.withColumn("stop", F.col("start") + split_bytes).repartition(
        math.ceil(total_bytes / split_bytes)
    )


def _scan_splits(splits: DataFrame) -> DataFrame:
    return splits.mapInArrow(_scan_batches, from_arrow_schema(_ENTRY_SCHEMA))


def scan_warc(spark: SparkSession, path: str) -> DataFrame:
    """Scan a file, directory or glob into ``(path, offset, length, error, headers, payload, payload_digest)`` rows.

    Each row is either a record that passed validation (gzip checksum, header syntax, length and digest) or, if
    ``error`` is set, a gap: a byte range that failed it. Records and gaps together cover every byte of a corrupt file.
    Header names are lowercased. The payload is the block without its HTTP header; the digest is its Base32 SHA-1.

    Each task streams its files through Arrow's file systems one record at a time. If only Spark can read the
    storage, Spark loads each file in full, which limits files to 2 GB.
    """
    return _scan_splits(_files(spark, path)).drop("start", "in_member")


class WarcReadResult(NamedTuple):
    """The valid ``records``, and the corrupt byte ranges (``gaps``) as ``(path, offset, length, error)`` rows."""

    records: DataFrame
    gaps: DataFrame


def _stage_entries(splits: DataFrame, record: Column) -> Staged:
    valid_record = F.when(F.col("error").isNull(), record).alias("record")
    entries = _scan_splits(splits).select(
        *_GAP_COLUMNS, "start", "in_member", valid_record
    )
    return stage(
        entries, "warc-entries", gaps="count(error)", continued="count_if(start > 0)"
    )


def _reconcile_splits(
    entries: DataFrame, files: DataFrame, record: Column
) -> DataFrame:
    """Drop or trim entries that overlap an earlier split's last record, such as an archive nested in a payload.

    Payload bytes can also parse as a false record that extends past the payload and masks real records. Affected
    files are re-read without splitting.
    """
    split_key = ["path", "start"]
    end = F.col("offset") + F.col("length")
    prior_splits = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ends = entries.groupBy(split_key).agg(F.max(end).alias("end"))
    boundaries = stage(
        ends.select(
            *split_key, F.zeroifnull(F.max("end").over(prior_splits)).alias("seam")
        ),
        "warc-seams",
    )
    remaining = staged_join(entries, boundaries, split_key).where(end > F.col("seam"))
    misread = stage(
        remaining.where("offset < seam AND (error IS NULL OR in_member)").select(
            "path"
        ),
        "misread-files",
    )
    trimmed_offset = F.greatest("offset", "seam")
    trimmed = remaining.withColumns(
        {"length": end - trimmed_offset, "offset": trimmed_offset}
    )
    if not misread.rows:
        return trimmed
    rescanned = _stage_entries(semi_join_changes(files, misread, "path"), record)
    return union_all(
        staged_join(trimmed, misread, "path", "left_anti"), rescanned.frame
    )


def read_warc(
    spark: SparkSession,
    path: str,
    *columns: Column | str,
    split_bytes: int = SPLIT_BYTES,
) -> WarcReadResult:
    """Read archives once, select ``columns`` of :func:`scan_warc` (all by default) and log any quarantined bytes.

    Files are read with one task per ``split_bytes``. Each task finds its first record using the corruption recovery
    logic. Splitting does not change the records or the bytes covered by gaps, but a gap that spans several splits is
    reported as one row per split.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive")
    files = _files(spark, path)
    record = F.struct(
        *(columns or [*_GAP_COLUMNS, "headers", "payload", "payload_digest"])
    )
    staged = _stage_entries(_split_files(files, split_bytes), record)
    entries = (
        _reconcile_splits(staged.frame, files, record)
        if staged.measures["continued"]
        else staged.frame
    )
    gaps = entries.where("error IS NOT NULL").select(_GAP_COLUMNS)
    gap_count, gap_bytes = (
        gaps.selectExpr("count(1)", "sum(length)").first()
        if staged.measures["gaps"]
        else (0, 0)
    )
    if gap_count:
        logger.warning(
            "%s: %d bytes are quarantined in %d gaps", path, gap_bytes, gap_count
        )
    return WarcReadResult(entries.where("error IS NULL").select("record.*"), gaps)


def archive_index(spark: SparkSession, path: str) -> DataFrame:
    """Index :func:`write_warc` output as ``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` rows.

    Size and digest are computed from the payload as read. Revisit records take them from the referenced response;
    if that response is missing, both are null, as is ``refers_to``.
    """
    headers = F.col("headers")
    records, _ = read_warc(
        spark,
        path,
        headers[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        headers["warc-type"].alias("record_type"),
        F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "response"
        ),
    )
    responses, revisits = (
        records.where(F.col("record_type") == kind) for kind in ("response", "revisit")
    )
    targets = responses.select(
        "response",
        "payload_bytes",
        "payload_digest",
        F.col("page_id").alias("refers_to"),
    )
    resolved = skew_join(
        revisits.select("page_id", "record_type", "response"),
        targets.distinct(),
        "response",
        "left",
    )
    return union_all(responses, resolved).drop("response")
