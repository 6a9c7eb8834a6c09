"""Serialise and parse WARC records (ISO 28500), recovering all valid records from corrupt files."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from io import BytesIO
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_SINGLE_FIELDS = {
    *_REQUIRED_FIELDS,
    "warc-target-uri",
    "warc-block-digest",
    "warc-payload-digest",
    "content-type",
}

_RECORD_START_PATTERN = re.compile(
    b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES)))
)
_FIELD_PATTERN = re.compile(rb"(?:([!-9;-~]+):|[ \t])([^\r\n]*)\r\n")
_READ_BYTES = 1 << 14

# Maximum number of bytes to buffer in memory based on unvalidated input.
UNCHECKED_BYTES = 16 << 20


class Entry(NamedTuple):
    """A byte range in a file: a record with its headers and payload, or a corrupt gap with its first ``error``."""

    offset: int
    length: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    error: str | None = None
    in_member: bool = False


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, adding the block's length and digest and omitting fields whose value is None."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [_VERSION_LINES[-1], header.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def _check_digest(labelled_digest: str, data: bytes) -> None:
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise _CorruptRecordError("wrong digest")


def _read_fields(file: BinaryIO) -> dict[str, str]:
    """Parse header fields, lowercasing names and joining repeated values and continuation lines with spaces."""
    fields, name = {}, None
    while (line := file.readline(UNCHECKED_BYTES)) != b"\r\n":
        match = _FIELD_PATTERN.fullmatch(line)
        if not match or not (name := match[1].decode().lower() if match[1] else name):
            raise _CorruptRecordError("malformed header line")
        if match[1] and name in fields and name in _SINGLE_FIELDS:
            raise _CorruptRecordError("header runs into another")
        fields[name] = (
            f"{fields.get(name, '')} {match[2].decode(errors='replace').strip()}".strip()
        )
    if not _REQUIRED_FIELDS <= set(fields) or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptRecordError("missing header field")
    return fields


def _read_record(file: BinaryIO, offset: int, size: int) -> tuple[Iterable[Entry], int]:
    file.seek(offset)
    if file.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise _CorruptRecordError("no version line")
    fields = _read_fields(file)
    start = file.tell()
    length = int(fields["content-length"])
    if start + length + len(_BLANK_LINE) > size:
        raise _CorruptRecordError("truncated record")
    if length > UNCHECKED_BYTES:
        file.seek(start + length)
        if file.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise _CorruptRecordError("wrong content length")
        file.seek(start)
    payload = block = file.read(length)
    if file.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong content length")
    if fields.get("content-type", "").startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    if "warc-block-digest" in fields:
        _check_digest(fields["warc-block-digest"], block)
    elif fields["warc-type"] != "revisit":
        _check_digest(fields.get("warc-payload-digest", ""), payload)
    return [Entry(offset, file.tell() - offset, fields, payload)], file.tell()


class _FileSlice(NamedTuple):
    """A view of a byte range with the minimal file interface that :class:`gzip.GzipFile` requires."""

    file: BinaryIO
    start: int
    end: int

    def seek(self, offset: int) -> None:
        self.file.seek(self.start + offset)

    def read(self, size: int) -> bytes:
        return self.file.read(min(size, self.end - self.file.tell()))


def _read_member(file: BinaryIO, offset: int, size: int) -> tuple[Iterable[Entry], int]:
    """Read the gzip member or uncompressed record at ``offset``. The gzip checksum is verified before parsing."""
    file.seek(offset)
    if (compressed := file.read(len(_GZIP_MAGIC))) != _GZIP_MAGIC:
        return _read_record(file, offset, size)
    decompressor = zlib.decompressobj(wbits=31)
    content = BytesIO()
    content_size = 0
    while not decompressor.eof:
        try:
            chunk = decompressor.decompress(compressed, UNCHECKED_BYTES)
        except zlib.error as error:
            raise _CorruptRecordError("corrupt gzip member") from error
        if not chunk and not compressed:
            raise _CorruptRecordError("truncated gzip member")
        content_size += len(chunk)
        if content_size <= UNCHECKED_BYTES:
            content.write(chunk)
        end = file.tell() - len(decompressor.unused_data)
        compressed = (
            decompressor.eof or decompressor.unconsumed_tail or file.read(_READ_BYTES)
        )
    if content_size > UNCHECKED_BYTES:
        # Too large to buffer (e.g. a whole file gzipped as one member), so decompress it again as a stream.
        file.seek(offset)
        content = gzip.GzipFile(fileobj=_FileSlice(file, offset, end), mode="rb")
    entries = _recover_entries(content, content_size, _read_record, 0, content_size)
    return (
        entry._replace(offset=offset, length=end - offset, in_member=True)
        for entry in entries
    ), end


def _find_candidate_start(file: BinaryIO, offset: int, stop: int) -> int:
    file.seek(offset)
    buffer = b""
    while file.tell() < stop + len(_VERSION_LINES[0]) and (
        chunk := file.read(_READ_BYTES)
    ):
        buffer = buffer[1 - len(_VERSION_LINES[0]) :] + chunk
        if match := _RECORD_START_PATTERN.search(buffer):
            return min(file.tell() - len(buffer) + match.start(), stop)
    return stop


def _recover_entries(
    file: BinaryIO,
    size: int,
    read_at: Callable[..., tuple[Iterable[Entry], int]],
    offset: int,
    stop: int,
) -> Iterator[Entry]:
    gap = None
    while offset < stop:
        try:
            entries, end = read_at(file, offset, size)
        except _CorruptRecordError as error:
            gap = gap or Entry(offset, 0, error=str(error))
            offset = _find_candidate_start(file, offset + 1, stop)
            continue
        if gap:
            yield gap._replace(length=offset - gap.offset)
        yield from entries
        offset, gap = end, None
    if gap:
        yield gap._replace(length=stop - gap.offset)


def read_entries(
    file: BinaryIO, size: int, start: int = 0, stop: int | None = None
) -> Iterator[Entry]:
    """Iterate over the records and gaps of a seekable archive, uncompressed or gzipped, in file order.

    After a validation failure, reading resumes at the next valid gzip member or record, and the skipped bytes are
    reported as a single gap. Entries inside a gzip member report the member's offset and length.

    Only entries that begin in ``[start, stop)`` are read. A record may extend past ``stop``; a gap is truncated there.
    """
    return _recover_entries(
        file, size, _read_member, start, size if stop is None else min(stop, size)
    )
