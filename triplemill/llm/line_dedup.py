"""Remove exact and near-duplicate lines using a deletion-neighbourhood join.

Two lines are within ``k`` edits only if deleting at most ``k`` units (words or characters) from each can make them
equal. Each line therefore emits its deletion variants as hashed join keys, candidate pairs are verified by edit
distance, and the earliest line is kept. Three optimisations keep this linear in corpus size without losing matches:

- Exact duplicates are first collapsed to their earliest occurrence.
- Lines within ``k`` edits share one of ``k + 1`` segments. A line that shares no segment with any other line cannot
  match, so its variants are not generated. This prunes most of the corpus.
- The join key includes deletion positions, so all lines indexed under a key are within ``k`` edits of any line that
  probes it. Only the earliest line per key is indexed, which avoids generating all pairs in a group.

See :mod:`triplemill.llm.documents` for the definition of *earlier*, including nulls, ties and duplicate rows.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, combinations, islice
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from triplemill.llm.batches import HASH_BASE, hash_values, segment_ids, split_batches
from triplemill.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    doc_id_from_order,
    select_keyed_texts,
    filter_duplicated_rows,
    join_findings,
)
from triplemill.llm.expressions import index_range, evaluate_once
from triplemill.operators.joins import skew_join
from triplemill.operators.staging import (
    Staged,
    keeps_only_result,
    shuffles_freed_early,
    stage,
)

_LINE_KEY = [*DOC_KEY, "line_no"]
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_VARIANTS_PER_BATCH = 200_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Criteria for treating two lines as duplicates.

    Lines match if their units are equal, or if both have at least ``min_units`` units and their Levenshtein distance
    in units is at most ``max_edits``. Shorter lines must match exactly, since a single edit makes them a different
    line. Words are split on ASCII whitespace; characters are taken after stripping surrounding ASCII whitespace.
    """

    max_edits: int = 1
    unit: Literal["word", "character"] = "word"
    min_units: int = 8

    def __post_init__(self) -> None:
        if (
            self.unit not in ("word", "character")
            or not 0 <= self.max_edits < self.min_units
        ):
            raise ValueError(
                "unit must be 'word' or 'character', and 0 <= max_edits < min_units"
            )

    def units(self, line: bytes) -> list[bytes]:
        if self.unit == "word":
            return line.split()
        return [
            character.encode() for character in line.strip().decode(errors="replace")
        ]

    def segment_keys(self, units: list[bytes]) -> set[int]:
        """Return hashes of the segments that this line could share with a line of equal or shorter length.

        At least one segment of the shorter line is unedited and has no more edits than segments on each side of
        it, which bounds how far it can shift.
        """
        max_edits, keys = self.max_edits, set()
        for length in range(
            max(len(units) - max_edits, self.min_units), len(units) + 1
        ):
            length_diff = len(units) - length
            for index in range(max_edits + 1):
                start = index * length // (max_edits + 1)
                end = (index + 1) * length // (max_edits + 1)
                for shift in range(
                    max(-index, length_diff - max_edits + index),
                    min(index, length_diff + max_edits - index) + 1,
                ):
                    segment = b" ".join(units[start + shift : end + shift])
                    keys.add(
                        xxh3_64_intdigest(segment, length * (max_edits + 1) + index)
                        >> 1
                    )
        return keys

    def variants(self, line: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield hashes of all variants with up to ``max_edits`` deletions, and their gap codes padded with -1.

        A gap code identifies the remaining unit that a deletion precedes and the deletion's index within that gap.
        For two lines that share a variant, the number of distinct gap codes is an upper bound on their edit distance.
        """
        max_edits = self.max_edits
        base = np.uint64(HASH_BASE)
        hashes = hash_values(self.units(line))
        prefix_sums = np.cumsum(
            np.append(np.uint64(0), hashes * np.full(len(hashes), base).cumprod())
        )
        for num_deletions in range(max_edits + 1):
            deletion_sets = combinations(range(len(hashes)), num_deletions)
            while batch := list(islice(deletion_sets, _VARIANTS_PER_BATCH)):
                deleted_positions = np.fromiter(
                    chain.from_iterable(batch), np.int64
                ).reshape(len(batch), num_deletions)
                gaps = np.full((len(batch), max_edits), -1)
                variant_hash = np.zeros(len(batch), np.uint64)
                start = np.zeros(len(batch), np.int64)
                for i, position in enumerate(deleted_positions.T):
                    variant_hash = (
                        variant_hash + prefix_sums[position] - prefix_sums[start]
                    ) * base
                    is_consecutive = (position == start) & (i > 0)
                    gaps[:, i] = np.where(
                        is_consecutive, gaps[:, i - 1] + 1, (position - i) * max_edits
                    )
                    start = position + 1
                yield (variant_hash + prefix_sums[-1] - prefix_sums[start]) * np.uint64(
                    pow(HASH_BASE, max_edits - num_deletions, 1 << 64)
                ), gaps

    def distance(self, first: bytes, second: bytes) -> int | None:
        """Return the edit distance between two lines, or None if it exceeds ``max_edits``."""
        a, b = self.units(first), self.units(second)
        frontier = {(0, 0)}
        for edits in range(self.max_edits + 1):
            match_ends = set()
            for i, j in frontier:
                while i < len(a) and j < len(b) and a[i] == b[j]:
                    i, j = i + 1, j + 1
                match_ends.add((i, j))
            if (len(a), len(b)) in match_ends:
                return edits
            frontier = {
                (i + di, j + dj)
                for i, j in match_ends
                for di, dj in ((1, 1), (1, 0), (0, 1))
            }
        return None


def _hash_lines(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return a ``(*_LINE_KEY, *_DIGEST_COLUMNS, segments)`` row for each non-blank line."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashed_lines = [
                (
                    row,
                    line_no,
                    xxh3_128_digest(b" ".join(units)),
                    list(likeness.segment_keys(units)),
                )
                for row, text in enumerate(batch["text"].to_pylist())
                for line_no, line in enumerate(text.split(b"\n"))
                if (units := likeness.units(line))
            ]
            if hashed_lines:
                rows, line_nos, digests, segments = zip(*hashed_lines)
                yield pa.record_batch(
                    {
                        **{name: batch[name].take(list(rows)) for name in DOC_KEY},
                        "line_no": pa.array(line_nos, pa.int32()),
                        **dict(
                            zip(
                                _DIGEST_COLUMNS,
                                np.frombuffer(b"".join(digests), np.int64)
                                .reshape(-1, 2)
                                .T,
                            )
                        ),
                        "segments": pa.array(segments, pa.list_(pa.int64())),
                    }
                )

    schema = f"{DOC_KEY_SCHEMA}, line_no int, digest_high long, digest_low long, segments array<long>"
    return select_keyed_texts(docs).mapInArrow(hash_batches, schema)


def _line_key_struct() -> Column:
    return F.struct(*_LINE_KEY).alias("place")


def _join_line_text(docs: DataFrame, line_keys: Staged) -> DataFrame:
    """Return ``(*_LINE_KEY, text)`` rows for the given line keys."""

    def attach_text(lines: Column) -> Column:
        return F.transform(
            "findings",
            lambda line: line.withField("text", lines[line.line_no].cast("binary")),
        )

    matched_docs = join_findings(docs, line_keys, "line_no", how="inner")
    return matched_docs.select(
        *DOC_KEY, F.inline(evaluate_once(F.split("row.text", "\n"), attach_text))
    )


def _generate_deletion_variants(
    lines: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return each line's full deletion neighbourhood as ``(*_LINE_KEY, variant, gap_0, gap_1, ...)`` rows."""

    def build_record_batch(
        batch: pa.RecordBatch, buffer: list[tuple]
    ) -> pa.RecordBatch:
        rows, hashes, gaps = zip(*buffer)
        rows = np.array(rows)[segment_ids([len(chunk) for chunk in hashes])]
        return pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in _LINE_KEY},
                "variant": np.concatenate(hashes).view(np.int64),
                **{f"gap_{i}": codes for i, codes in enumerate(np.concatenate(gaps).T)},
            }
        )

    def generate_variants(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            buffer, num_buffered = [], 0
            for row, line in enumerate(batch["text"].to_pylist()):
                for hashes, gaps in likeness.variants(line):
                    if num_buffered >= _VARIANTS_PER_BATCH:
                        yield build_record_batch(batch, buffer)
                        buffer, num_buffered = [], 0
                    buffer.append((row, hashes, gaps))
                    num_buffered += len(hashes)
            yield build_record_batch(batch, buffer)

    gap_fields = "".join(f", gap_{i} long" for i in range(likeness.max_edits))
    return lines.mapInArrow(
        generate_variants, f"{DOC_KEY_SCHEMA}, line_no int, variant long{gap_fields}"
    )


def _candidate_join_keys(
    max_edits: int, get_key_specs: Callable[[int], Iterable[tuple[int, int]]]
) -> Column:
    """Generate ``(deletions, common)`` join keys: the earlier line's deletion count and the gaps both lines must share.

    ``get_key_specs`` maps a variant's number of ``gaps`` to pairs of ``deletions`` and the size of ``common``.
    """
    key_exprs = [
        f"if(size(gaps) = {num_gaps}, struct({deletions} AS deletions, array({common_gaps})::array<long> AS common), NULL)"
        for num_gaps in range(max_edits + 1)
        for deletions, num_common in get_key_specs(num_gaps)
        for common_gaps in map(
            ", ".join, combinations((f"gaps[{i}]" for i in range(num_gaps)), num_common)
        )
    ]
    return F.expr(f"inline(array_compact(array({', '.join(key_exprs)})))")


@keeps_only_result
def _find_candidate_pairs(lines: DataFrame, likeness: SimilarityConfig) -> Staged:
    """Find pairs of a line (``place``) and an earlier line (``source``) that share a deletion variant.

    Lines that produce the variant with ``p`` and ``q`` deletions are within ``max_edits`` edits if they share
    ``p + q - max_edits`` gaps.
    """
    max_edits = likeness.max_edits
    join_keys = ["variant", "deletions", "common"]
    shared_variants = filter_duplicated_rows(
        stage(_generate_deletion_variants(lines, likeness), "variants").frame, "variant"
    )
    gaps = F.array_remove(F.array(*(f"gap_{i}" for i in range(max_edits))), -1)
    neighbours = stage(
        shared_variants.select("variant", _line_key_struct(), gaps.alias("gaps")),
        "neighbours",
    ).frame
    index_side = neighbours.select(
        "*",
        _candidate_join_keys(max_edits, lambda q: ((q, size) for size in range(q + 1))),
    )
    probe_side = neighbours.select(
        "*",
        _candidate_join_keys(
            max_edits,
            lambda p: ((q, max(p + q - max_edits, 0)) for q in range(max_edits + 1)),
        ),
    )
    pairs = skew_join(
        probe_side,
        index_side.groupBy(join_keys).agg(F.min("place").alias("source")),
        join_keys,
    ).where("source < place")
    return stage(pairs.select("place", "source").distinct(), "line-pairs")


def _find_near_duplicates(
    docs: DataFrame, distinct_lines: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``(place, source, distance)`` for each of ``distinct_lines`` that is a near-duplicate of an earlier one."""

    @F.arrow_udf("int")
    def compute_edit_distance(first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array(
            map(likeness.distance, first.to_pylist(), second.to_pylist()), pa.int32()
        )

    segments = distinct_lines.select(*_LINE_KEY, F.explode("segments").alias("segment"))
    candidate_keys = stage(
        filter_duplicated_rows(segments, "segment").select(_LINE_KEY), "suspects"
    )
    lines = stage(
        _join_line_text(docs, candidate_keys).distinct(), "suspect-lines"
    ).frame
    pairs = _find_candidate_pairs(lines, likeness).frame
    for side in ("place", "source"):
        pairs = skew_join(
            pairs,
            lines.select(
                _line_key_struct().alias(side), F.col("text").alias(f"{side}_text")
            ),
            side,
        )
    scored_pairs = pairs.withColumn(
        "distance", compute_edit_distance("place_text", "source_text")
    )
    match = F.when(F.col("distance").isNotNull(), F.struct("source", "distance"))
    earliest_matches = scored_pairs.groupBy("place").agg(F.min(match).alias("match"))
    return earliest_matches.where("match IS NOT NULL").select("place", "match.*")


@keeps_only_result
def _find_duplicate_lines(docs: DataFrame, likeness: SimilarityConfig) -> Staged:
    """Stage ``(*_LINE_KEY, source_id, source_line_no, distance)`` rows for the lines to remove."""
    lines = stage(_hash_lines(docs, likeness), "lines").frame
    groups = lines.groupBy(_DIGEST_COLUMNS).agg(
        F.min(_line_key_struct()).alias("source"), F.count("*").alias("copies")
    )
    first_occurrences = stage(
        groups.where("copies > 1").select(*_DIGEST_COLUMNS, "source.*"),
        "repeated-lines",
    )
    sources = first_occurrences.side(
        first_occurrences.frame.select(
            *_DIGEST_COLUMNS, _line_key_struct().alias("source")
        )
    )
    is_duplicate = F.coalesce(F.col("source") < F.struct(*_LINE_KEY), F.lit(False))
    flagged = stage(
        lines.join(sources, _DIGEST_COLUMNS, "left")
        .drop(*_DIGEST_COLUMNS)
        .withColumn("is_copy", is_duplicate),
        "marked",
    ).frame
    duplicates = flagged.where("is_copy").select(
        _line_key_struct(), "source", F.lit(0).alias("distance")
    )
    if likeness.max_edits:
        duplicates = duplicates.unionByName(
            _find_near_duplicates(docs, flagged.where("NOT is_copy"), likeness)
        )
    source_columns = [
        doc_id_from_order("source.doc_order").alias("source_id"),
        F.col("source.line_no").alias("source_line_no"),
    ]
    return stage(
        duplicates.select("place.*", *source_columns, "distance"), "line-repeats"
    )


def _clean_documents(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def concat_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            index_range(F.size(lines)), F.col("findings.line_no")
        )
        return F.concat_ws(
            "\n", F.transform(remaining_line_nos, lambda line_no: lines[line_no])
        )

    with shuffles_freed_early(docs.sparkSession):
        duplicates = _find_duplicate_lines(docs, likeness)
    joined = join_findings(
        docs, duplicates, "line_no", "source_id", "source_line_no", "distance"
    )
    text = F.when(
        F.size("findings") > 0,
        evaluate_once(F.split("row.text", "\n"), concat_remaining_lines),
    ).otherwise(F.col("row.text"))
    return joined.select("row", "findings", F.explode(F.array(text)).alias("text"))


def dedup_lines(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Remove each line that matches an earlier line, even if that line is in the same document or is itself removed.

    Returns one ``(doc_id, text, removed)`` row per input row, so empty input gives empty output. Lines are split on
    line feeds, are numbered from 0 and may be of any length. Blank lines and null or empty texts are preserved.
    ``removed`` lists ``(line_no, source_id, source_line_no, distance)``: the source is the first exact match if there
    is one, and otherwise the earliest line within ``max_edits``. Exact matches are detected by 128-bit hash.
    """
    return _clean_documents(docs, likeness).select(
        "row.doc_id", "text", F.col("findings").alias("removed")
    )


def drop_duplicate_lines(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Replace each text with its :func:`dedup_lines` result, dropping documents that deduplication leaves blank."""
    cleaned = _clean_documents(docs, likeness).where(
        (F.size("findings") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    return cleaned.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
