"""Tests for WARC reading and writing, using synthetic and deliberately corrupted archives."""

import base64
import gzip
import hashlib
import random
from io import BytesIO

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import create_df_with_conflicting_columns
from tests.support import (
    create_arrow_table,
    to_multiset,
    create_isolated_session,
    collect_tuples,
)
from triplemill.llm import queries, warc, warc_format
from triplemill.llm.warc_format import build_record, read_entries

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(payload):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test>",
        "WARC-Date": "2020-01-01T00:00:00Z",
    }
    return build_record(fields, payload)


def read(data):
    """Return an archive's payloads and gaps, asserting that its entries cover every byte."""
    entries = list(read_entries(BytesIO(data), len(data)))
    byte_ranges = sorted(
        {(entry.offset, entry.offset + entry.length) for entry in entries}
    )
    assert [0, *(end for _, end in byte_ranges)] == [
        *(start for start, _ in byte_ranges),
        len(data),
    ]
    return [e.payload for e in entries if not e.error], [
        (e.offset, e.length) for e in entries if e.error
    ]


def expected_index(pages):
    with duckdb.connect() as conn:
        conn.register("pages", pages)
        return to_multiset(conn.sql(queries.ARCHIVED_PAGES_SQL).fetchall())


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_corrupt_record_does_not_affect_other_records(pack):
    first, middle, last = (
        pack(make_warc_record(payload))
        for payload in (b"first", b"middle " * 9, b"last")
    )
    for offset in range(1, len(middle)):
        assert read(first + middle[:offset] + last) == (
            [b"first", b"last"],
            [(len(first), offset)],
        )
        assert read(first + middle[:offset]) == ([b"first"], [(len(first), offset)])
        corrupted = (
            middle[:offset] + bytes([middle[offset] ^ 0x55]) + middle[offset + 1 :]
        )
        with_gap = ([b"first", b"last"], [(len(first), len(middle))])
        intact = ([b"first", b"middle " * 9, b"last"], [])
        assert read(first + corrupted + last) in (with_gap, intact)


def test_ignores_false_record_markers_in_gaps_and_payloads():
    junk = b"\x1f\x8b\x08junk WARC/1.1\r\nWARC-Type: x\r\n\r\n" + random.Random(
        0
    ).randbytes(16_340)
    nested = make_warc_record(make_warc_record(b"inner"))
    for padding in range(20):
        assert read(junk + bytes(padding) + nested) == (
            [make_warc_record(b"inner")],
            [(0, len(junk) + padding)],
        )
    assert read(b"") == ([], [])


@pytest.mark.parametrize("unchecked_bytes", [warc_format.UNCHECKED_BYTES, 100])
def test_reads_multiple_records_from_one_gzip_member(monkeypatch, unchecked_bytes):
    monkeypatch.setattr(warc_format, "UNCHECKED_BYTES", unchecked_bytes)
    member = gzip.compress(
        make_warc_record(b"a" * 500)
        + make_warc_record(b"b" * 500)[:-300]
        + make_warc_record(b"c" * 500)
    )
    expected = [b"a" * 500, b"c" * 500, b"d"], [(0, len(member)), (len(member), 4)]
    assert read(member + b"junk" + gzip.compress(make_warc_record(b"d"))) == expected


def test_parses_legacy_header_formats():
    digest = hashlib.sha256(b"x").hexdigest()
    header = "WARC/1.0\r\nwarc-type:resource\r\nWARC-Record-ID: <a>\r\nWARC-Date: d\r\nNote: one\r\n\ttwo\r\n"
    data = f"{header}WARC-Payload-Digest: SHA256:{digest}\r\ncontent-length: 1\r\n\r\nx\r\n\r\n".encode()
    assert next(read_entries(BytesIO(data), len(data))).headers["note"] == "one two"
    assert read(data.replace(b"\nx\r", b"\ny\r")) == ([], [(0, len(data))])


def test_edge_case_pages_round_trip_exactly(spread, tmp_path):
    texts = [
        "<p>é😀\r\n\r\n",
        make_warc_record(b"inner").decode(),
        "x" * (17 << 20),
        "\0",
    ]
    rows = [(10 + i, f"http://a.example/{i}", text) for i, text in enumerate(texts)]
    rows += [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.example/é \r\nWARC-Type: x", "same"),
        (4, "u", "same"),
    ] * 2
    archive_dir = str(tmp_path / "an archive")
    warc.write_warc(
        create_df_with_conflicting_columns(spread, rows, PAGES_SCHEMA), archive_dir
    )
    assert to_multiset(warc.archive_index(spread, archive_dir)) == expected_index(
        create_arrow_table(rows, PAGES_SCHEMA)
    )
    records_df, gaps_df = warc.read_warc(spread, archive_dir, "payload")
    assert {payload.decode() for (payload,) in collect_tuples(records_df)} == {
        *texts,
        "",
        "same",
    } and gaps_df.count() == 0
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Type: revisit\r\n") == 4
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_warc(
            create_df_with_conflicting_columns(spread, [], PAGES_SCHEMA), archive_dir
        )


def test_deduplication_skips_small_payloads_and_treats_null_id_as_smallest(
    spark, tmp_path
):
    rows = [(1, "a", "x"), (2, "b", "x"), (None, "c", "xx"), (3, "d", "xx")]
    warc.write_warc(
        create_df_with_conflicting_columns(spark, rows, PAGES_SCHEMA),
        f"{tmp_path}/w",
        min_revisit_bytes=2,
    )
    index_df = warc.archive_index(spark, f"{tmp_path}/w").select(
        "page_id", "record_type", "refers_to"
    )
    assert to_multiset(index_df) == to_multiset(
        [*((page_id, "response", None) for page_id in (1, 2, 3)), (None, "revisit", 3)]
    )


def test_recovers_valid_records_from_corrupt_archive_and_logs_gap(
    spark, tmp_path, caplog
):
    rows = [(1, "a", "same"), (2, "b", "same"), (3, "c", "other")]
    warc.write_warc(
        create_df_with_conflicting_columns(spark, rows, PAGES_SCHEMA).coalesce(1),
        f"{tmp_path}/w",
    )
    (file,) = tmp_path.glob("w/*.warc.gz")
    data = bytearray(file.read_bytes())
    target_entry = next(
        entry
        for entry in read_entries(BytesIO(data), len(data))
        if entry.headers["page-id"] == "2"
    )
    data[target_entry.offset + 50] ^= 0xFF
    file.write_bytes(data)
    _, gaps_df = warc.read_warc(spark, str(file))
    assert collect_tuples(gaps_df.drop("path")) == [
        (target_entry.offset, target_entry.length, "corrupt gzip member")
    ]
    assert f"{target_entry.length} bytes are quarantined in 1 gaps" in caplog.text
    digest = base64.b32encode(hashlib.sha1(b"other").digest()).decode()
    expected = [(1, None, None, "revisit", None), (3, 5, digest, "response", None)]
    assert to_multiset(warc.archive_index(spark, f"{tmp_path}/w")) == to_multiset(
        expected
    )


def make_record_with_fake_header(trailing_data):
    """Prefix ``trailing_data`` with a record whose payload ends in a fake header declaring that data as its block."""
    header = b"WARC/1.1\r\nWARC-Type: x\r\nWARC-Record-ID: x\r\nWARC-Date: x\r\nContent-Length: %d\r\n\r\n"
    return make_warc_record(b"." * 1500 + header % len(trailing_data)) + trailing_data


def test_file_splitting_preserves_records_and_gap_bytes(spread, tmp_path):
    rng = random.Random(0)
    plain = [make_warc_record(rng.randbytes(rng.randrange(900))) for _ in range(5)]
    members = [gzip.compress(record) for record in plain]
    archives = {
        "damaged.warc": b"".join(
            [
                plain[0],
                plain[1][:-30],
                plain[2],
                rng.randbytes(2500),
                plain[3],
                plain[4][:50],
            ]
        ),
        "damaged.warc.gz": b"".join(
            [members[0], members[1][:-3], *members[2:], b"junk"]
        ),
        "nested.warc": make_warc_record(b"".join(plain + members)) + b"junk" + plain[0],
        "whole.warc.gz": gzip.compress(b"".join(plain)),
        "imitation.warc": make_record_with_fake_header(plain[0] + plain[1]) + plain[2],
        "empty.warc": b"",
    }
    expected = []
    for name, data in archives.items():
        (tmp_path / name).write_bytes(data)
        expected += [(name, entry) for entry in read_entries(BytesIO(data), len(data))]

    records_df, gaps_df = warc.read_warc(spread, str(tmp_path), split_bytes=1000)
    file_name = "substring_index(path, '/', -1)"
    valid_records = [
        (name, entry.offset, entry.length, entry.payload)
        for name, entry in expected
        if not entry.error
    ]
    assert to_multiset(
        records_df.selectExpr(file_name, "offset", "length", "payload")
    ) == to_multiset(valid_records)
    gap_offsets = [
        (name, entry.offset + i)
        for name, entry in expected
        if entry.error
        for i in range(entry.length)
    ]
    assert to_multiset(
        gaps_df.selectExpr(file_name, "explode(sequence(offset, offset + length - 1))")
    ) == to_multiset(gap_offsets)


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_record_is_assigned_to_split_by_start_offset(pack):
    data = (
        pack(make_warc_record(b"first")) + b"junk" + pack(make_warc_record(b"second"))
    )
    for boundary in range(len(data) + 1):
        entries = [
            *read_entries(BytesIO(data), len(data), stop=boundary),
            *read_entries(BytesIO(data), len(data), start=boundary),
        ]
        assert [entry.payload for entry in entries if not entry.error] == [
            b"first",
            b"second",
        ]


def test_reads_from_filesystem_only_accessible_through_spark(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"junk" + make_warc_record(b"payload"))
    session = create_isolated_session(
        spark, {"fs.viewfs.mounttable.archives.link./in": tmp_path.as_uri()}
    )
    entries_df = warc.scan_warc(session, "viewfs://archives/in").select(
        "offset", "error", "payload"
    )
    assert collect_tuples(entries_df) == [
        (0, "no version line", None),
        (4, None, b"payload"),
    ]


def test_empty_input_produces_empty_index(spark, tmp_path):
    warc.write_warc(
        create_df_with_conflicting_columns(spark, [], PAGES_SCHEMA), f"{tmp_path}/w"
    )
    assert warc.archive_index(spark, f"{tmp_path}/w").count() == 0


def test_archived_pages_matches_reference_sql(spark, medium_data):
    expected = expected_index(pq.read_table(f"{medium_data}/pages.parquet"))
    assert to_multiset(queries.archived_pages(spark, medium_data)) == expected
