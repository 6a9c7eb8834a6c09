"""Group near-duplicate documents using SimHash fingerprints and multi-index hashing.

The 64 bits are split into segments. Fingerprints within Hamming distance ``d`` differ in at most ``d // segments``
bits of at least one segment. Each segment therefore has an index that buckets fingerprints by segment value. Each
value probes the buckets in the small Hamming ball around it, and candidates are verified on their full distance.

Identical fingerprints are deduplicated first. Skewed buckets are split into tiles that are compared in separate tasks.
Each task emits only a spanning forest of its edges, so a large near-duplicate cluster never outputs all of its pairs.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from triplemill.llm.batches import slice_by_size, concat_ranges
from triplemill.llm.documents import DOC_KEY, key_columns, pack_rows, text_bytes
from triplemill.operators.components import connected_components, local_components
from triplemill.operators.joins import bloom_filter_join, skew_join
from triplemill.operators.ranking import top_per_group
from triplemill.operators.staging import Staged, keeps_only_result, stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEGMENTS = 2
TILE_SIZE = 512

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 19


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        votes += 2 * np.unpackbits(batch.view(np.uint8)).reshape(-1, 64).sum(
            axis=0, dtype=np.int32
        ) - len(batch)
    return np.packbits(votes > 0).view(np.int64).item()


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in more than half
    of the shingles' XXH64 hashes, including duplicates. A text shorter than a shingle is treated as a single shingle.
    A null text or one without words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(value.as_py() or b"", shingle_words) for value in texts],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def _segment_bits(segments: int) -> list[range]:
    return [
        range(64 * i // segments, 64 * (i + 1) // segments) for i in range(segments)
    ]


def _bitmask_sql(bits: tuple[int, ...] | range) -> str:
    """Return the SQL literal for a signed 64-bit integer with the given bits set."""
    return f"{sum(-(1 << 63) if bit == 63 else 1 << bit for bit in bits)}L"


def _verify_candidates(
    batch: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all fingerprints in each tile pair and yield a spanning forest of those within ``max_distance``."""
    sizes = [
        batch[side].value_lengths().to_numpy().astype(np.int64)
        for side in ("probes", "members")
    ]
    for chunk in slice_by_size(sizes[0] * sizes[1], _PAIRS_PER_BATCH):
        probes, members = (
            batch[side][chunk].flatten().to_numpy() for side in ("probes", "members")
        )
        probe_counts = sizes[0][chunk]
        member_counts = sizes[1][chunk]
        candidate_counts = np.repeat(member_counts, probe_counts)
        member_offsets = np.repeat(member_counts.cumsum() - member_counts, probe_counts)
        left = np.repeat(probes, candidate_counts)
        right = members[concat_ranges(member_offsets, candidate_counts)]
        is_match = (
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        ) & (left != right)
        if is_match.any():
            forest = local_components(
                pa.table({"s": left[is_match], "o": right[is_match]})
            )
            yield from forest.select(["term", "representative"]).rename_columns(
                ["s", "o"]
            ).to_batches()


def _near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, segments: int, tile_size: int
) -> DataFrame:
    """Return edges ``(s, o)`` between distinct fingerprints, with the same components as the full near-duplicate graph."""
    bit_ranges = _segment_bits(segments)
    values_sql = ", ".join(f"fingerprint & {_bitmask_sql(bits)}" for bits in bit_ranges)
    entries = fingerprints.selectExpr(
        "fingerprint", f"posexplode(array({values_sql})) AS (segment, value)"
    )
    bucket_key = ["segment", "value"]
    tile_key = ["segment", "value", "tile"]
    tile_counts = entries.groupBy(bucket_key).agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    skewed_buckets = stage(tile_counts.where("tiles > 1"), "crowded-entries")

    def with_tile_count(df: DataFrame) -> DataFrame:
        return skew_join(df, skewed_buckets.side(), bucket_key, "left").withColumn(
            "tiles", F.coalesce("tiles", F.lit(1))
        )

    tiled = with_tile_count(entries).withColumn(
        "tile", F.pmod(F.xxhash64("fingerprint"), "tiles")
    )
    index = stage(
        tiled.groupBy(tile_key).agg(F.collect_list("fingerprint").alias("members")),
        "segment-tables",
    ).frame

    radii = range(max_distance // segments + 1)
    mask_lists = (
        ", ".join(
            _bitmask_sql(flips)
            for radius in radii
            for flips in combinations(bits, radius)
        )
        for bits in bit_ranges
    )
    flip_masks = F.expr(
        f"array({', '.join(f'array({masks})' for masks in mask_lists)})[segment]"
    )
    exploded = index.select(
        "segment",
        F.struct("value", "tile").alias("origin"),
        "members",
        F.explode(flip_masks),
    )
    probes = exploded.selectExpr(
        "segment", "origin", "members AS probes", "origin.value ^ col AS value"
    )
    # Hamming distance is symmetric, so each tile only probes itself and the tiles that sort before it.
    probes = with_tile_count(probes.where("value <= origin.value")).withColumn(
        "tile", F.expr("sequence(0, tiles - 1)")
    )
    probes = probes.withColumn("tile", F.explode("tile")).where(
        "struct(value, tile) < origin OR (struct(value, tile) = origin AND size(probes) > 1)"
    )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _verify_candidates(batch, max_distance)

    candidates = (
        probes.select(*tile_key, "probes")
        .join(index, tile_key)
        .select("probes", "members")
    )
    return candidates.mapInArrow(verify_batches, "s long, o long").where("s != o")


@keeps_only_result
def _find_representatives(
    prints: DataFrame, max_distance: int, segments: int, tile_size: int
) -> Staged:
    """Map each fingerprint to the id (``component_id``) and text hash (``leader_hash``) of its group's first document."""
    if max_distance < 0 or not 1 <= segments <= 64:
        raise ValueError(
            "max_distance must not be negative, and segments must be from 1 to 64"
        )
    first_docs = prints.groupBy("fingerprint").agg(
        F.min(F.struct(*DOC_KEY, "doc_id")).alias("first")
    )
    distinct_fingerprints = stage(first_docs, "distinct-fingerprints").frame
    components = connected_components(
        _near_duplicate_edges(distinct_fingerprints, max_distance, segments, tile_size)
    )
    labels = components.side(components.frame.withColumnRenamed("term", "fingerprint"))
    labelled = distinct_fingerprints.join(labels, "fingerprint", "left").select(
        "fingerprint",
        "first",
        F.coalesce("representative", "fingerprint").alias("component"),
    )
    representatives = labelled.groupBy("component").agg(F.min("first").alias("leader"))
    columns = [
        "fingerprint",
        "leader.doc_id AS component_id",
        "leader.text_hash AS leader_hash",
    ]
    return stage(
        skew_join(labelled, representatives, "component").selectExpr(*columns),
        "leaders",
    )


def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    segments: int,
    tile_size: int,
) -> DataFrame:
    fingerprints = docs.select(
        *key_columns(),
        "doc_id",
        fingerprint(text_bytes(), shingle_words).alias("fingerprint"),
    )
    fingerprints = stage(fingerprints, "fingerprints").frame
    grouped = fingerprints.join(
        _find_representatives(fingerprints, max_distance, segments, tile_size).side(),
        "fingerprint",
    )
    return grouped.withColumn(
        "is_first", F.expr("doc_id <=> component_id AND text_hash = leader_hash")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int = SEGMENTS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, is_first)`` per input row; empty input produces no rows.

    Documents are linked if their :func:`fingerprint` values differ in at most ``max_distance`` bits, so all documents
    without words form one group. ``component_id`` is the smallest id in the connected component, and is null only if
    all of its ids are null. ``is_first`` marks the earliest document in each group, using the ordering defined in
    :mod:`triplemill.llm.documents`. ``segments`` and ``tile_size`` only affect performance.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, segments, tile_size)
    return grouped.select("doc_id", "fingerprint", "component_id", "is_first")


@keeps_only_result
def _find_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, segments: int
) -> Staged:
    """Return ``(*DOC_KEY, is_first)`` for documents that are not first in their group or that have multiple rows."""
    grouped = _assign_groups(docs, shingle_words, max_distance, segments, TILE_SIZE)
    counts = grouped.groupBy(DOC_KEY).agg(
        F.bool_or("is_first").alias("is_first"), F.count("*").alias("copies")
    )
    duplicates = counts.where("copies > 1 OR NOT is_first").drop("copies")
    return stage(duplicates, "surplus-documents", repeated_firsts="count_if(is_first)")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Keep one row from the earliest document in each of the :func:`near_duplicate_groups`.

    If that document has multiple rows, a hash of the other columns breaks the tie. Duplicates are identified by key
    alone, so the texts of retained single-row documents do not need to be shuffled.
    """
    duplicates = _find_duplicates(docs, shingle_words, max_distance, segments)
    rows = pack_rows(docs)
    unique_rows = bloom_filter_join(
        rows, duplicates.select(*DOC_KEY), DOC_KEY, "left_anti"
    ).select("row.*")
    if not duplicates.measures["repeated_firsts"]:
        return unique_rows
    tied_rows = bloom_filter_join(
        rows, duplicates.where("is_first").select(*DOC_KEY), DOC_KEY, "left_semi"
    )
    with_tiebreaker = tied_rows.withColumn(
        "tie", F.xxhash64(F.col("row").dropFields("text").cast("string"))
    )
    return unique_rows.union(
        top_per_group(with_tiebreaker, DOC_KEY, ["tie"], 1).select("row.*")
    )
