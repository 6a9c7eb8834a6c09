"""Deduplicate exact substrings across documents using seed-and-extend matching.

Each window of ``min_words`` words has one *anchor*: its leftmost n-gram of ``anchor_words`` words with the minimum
hash (winnowing). Identical windows have the same anchor at the same offset, and adjacent windows usually share an
anchor, so this step shuffles only a fraction of the positions and no text. An anchor that occurs more than once is a
*seed*. Each seed is joined only to the earliest occurrence of its anchor, avoiding an all-pairs join, and the match
is extended word by word in both directions. Like a map-side combine, each task first matches its own texts locally,
which resolves repeats within a document before the shuffle.

A window outside the extended match may still match a window at another seed. These few windows are reseeded with
the whole window as the anchor. The result is therefore exact: hashes are only used to select candidates.

Words are delimited by ASCII whitespace and compared without normalization. See :mod:`triplemill.llm.documents` for
the ordering that defines *earlier*, including how nulls, ties and duplicate rows are handled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from triplemill.llm.batches import (
    HASH_BASE,
    Words,
    offsets,
    segment_ids,
    concat_ranges,
    split_batches,
)
from triplemill.llm.documents import (
    DOC_KEY,
    doc_id_from_order,
    select_keyed_texts,
    filter_duplicated_rows,
    join_findings,
)
from triplemill.llm.expressions import index_range, evaluate_once, words
from triplemill.operators.joins import skew_join, union_all
from triplemill.operators.staging import (
    Staged,
    keeps_only_result,
    shuffles_freed_early,
    stage,
    union_staged,
)

MIN_WORDS = 20
ANCHOR_WORDS = 8

# The windows sharing the ``anchor`` at ``position`` span ``length`` words, ``before`` of which precede the anchor.
# A row with a source instead of an anchor is a repeat that was already resolved locally.
_ANCHOR_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["doc_order", "anchor", "source_order"], pa.int64()),
        **dict.fromkeys(
            ["text_hash", "position", "before", "length", "source_position"], pa.int32()
        ),
    }
)


class _Anchors(NamedTuple):
    """A batch's anchors in text order. Each anchor's windows span the word range ``[start, end)``."""

    row: np.ndarray
    hash: np.ndarray
    position: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def take(self, selector: np.ndarray) -> "_Anchors":
        return _Anchors(*(values[selector] for values in self))


def _winnow(tokens: Words, min_words: int, anchor_words: int) -> _Anchors:
    windows_per_text = (np.diff(tokens.bounds) - min_words + 1).clip(min=0)
    hashes = np.zeros(len(tokens.codes) - anchor_words + 1, np.uint64)
    for column in sliding_window_view(
        tokens.hashes().view(np.uint64)[tokens.codes], anchor_words
    ).T:
        hashes = hashes * np.uint64(HASH_BASE) + column
    windows = concat_ranges(tokens.bounds[:-1], windows_per_text)
    min_positions = (
        windows
        + sliding_window_view(hashes, min_words - anchor_words + 1).argmin(axis=1)[
            windows
        ]
    )
    first_idx = np.flatnonzero(np.diff(min_positions, prepend=-1))
    positions = min_positions[first_idx]
    starts = windows[first_idx]
    ends = starts + np.diff(first_idx, append=len(min_positions)) + min_words - 1
    return _Anchors(
        segment_ids(windows_per_text)[first_idx],
        hashes[positions].view(np.int64),
        positions,
        starts,
        ends,
    )


def _find_local_sources(
    batch: pa.RecordBatch, tokens: Words, anchors: _Anchors
) -> np.ndarray:
    """Map each repeated anchor to its first occurrence in the batch if all its windows match there, and others to -1."""
    _, doc_ranks = np.unique(
        np.column_stack([batch[name] for name in DOC_KEY]), axis=0, return_inverse=True
    )
    sort_keys = (
        doc_ranks[anchors.row] << 32 | anchors.position - tokens.bounds[anchors.row]
    )
    order = np.argsort(sort_keys, kind="stable")
    _, first_idx, groups = np.unique(
        anchors.hash[order], return_index=True, return_inverse=True
    )
    target, source = anchors.take(order), anchors.take(
        source_idx := order[first_idx][groups]
    )
    shift = source.position - target.position
    in_bounds = (target.start + shift >= tokens.bounds[source.row]) & (
        target.end + shift <= tokens.bounds[source.row + 1]
    )
    candidates = np.flatnonzero(in_bounds & (sort_keys[source_idx] < sort_keys[order]))
    lengths = (target.end - target.start)[candidates]
    word_idx = concat_ranges(target.start[candidates], lengths)
    is_equal = (
        tokens.codes[word_idx]
        == tokens.codes[word_idx + np.repeat(shift[candidates], lengths)]
    )
    matched = candidates[np.logical_and.reduceat(is_equal, offsets(lengths)[:-1])]
    sources = np.full(len(sort_keys), -1)
    sources[order[matched]] = source_idx[matched]
    return sources


def _anchor_rows(
    batch: pa.RecordBatch, min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the batch's unresolved anchors, followed by its locally resolved repeats."""
    tokens = Words.split(batch["text"])
    if np.diff(tokens.bounds).max() < min_words:
        return

    def to_record_batch(
        subset: _Anchors, **columns: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        columns |= {name: batch[name].take(subset.row) for name in DOC_KEY} | {
            "length": subset.end - subset.start
        }
        columns |= {
            "position": subset.position - tokens.bounds[subset.row],
            "before": subset.position - subset.start,
        }
        return pa.record_batch(
            [
                columns.get(name, pa.nulls(len(subset.row)))
                for name in _ANCHOR_SCHEMA.names
            ],
            _ANCHOR_SCHEMA,
        )

    anchors = _winnow(tokens, min_words, anchor_words)
    sources = _find_local_sources(batch, tokens, anchors)
    yield to_record_batch(anchors.take(sources < 0), anchor=anchors.hash[sources < 0])
    resolved = anchors.take(sources >= 0)
    is_span_start = resolved.start >= np.append(0, resolved.end)[:-1]
    spans = resolved.take(is_span_start)
    source = anchors.take(sources[sources >= 0][is_span_start])
    yield to_record_batch(
        spans._replace(end=resolved.end[np.roll(is_span_start, -1)]),
        source_order=batch["doc_order"].take(source.row),
        source_position=source.position - tokens.bounds[source.row],
    )


@keeps_only_result
def _find_seeds(docs: DataFrame, min_words: int, anchor_words: int) -> Staged:
    """Return duplicated anchors and locally resolved repeats as ``_ANCHOR_SCHEMA`` rows.

    ``is_source`` flags each anchor's earliest occurrence, which is cheaper to compute before the context is attached.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield from _anchor_rows(batch, min_words, anchor_words)

    anchors = stage(
        select_keyed_texts(docs).mapInArrow(
            extract_anchors, from_arrow_schema(_ANCHOR_SCHEMA)
        ),
        "anchors",
    ).frame
    duplicates = filter_duplicated_rows(
        anchors.where("anchor IS NOT NULL").drop("source_order", "source_position"),
        "anchor",
    )
    duplicates = stage(duplicates, "shared-anchors").frame
    sort_key = F.struct(*DOC_KEY, "position")
    joined = skew_join(
        duplicates,
        duplicates.groupBy("anchor").agg(F.min(sort_key).alias("earliest")),
        "anchor",
    )
    seeds = joined.withColumn("is_source", sort_key == F.col("earliest")).drop(
        "earliest"
    )
    return stage(union_all(seeds, anchors.where("anchor IS NULL")), "seeds")


def _with_context(docs: DataFrame, seeds: Staged) -> DataFrame:
    """Add a ``context`` string holding the words spanned by each seed's windows."""

    def extract_contexts(tokens: Column) -> Column:
        def add_context(seed: Column) -> Column:
            context_words = F.slice(
                tokens, seed.position - seed.before + 1, seed.length
            )
            return seed.withField("context", F.concat_ws(" ", context_words))

        return F.transform("findings", add_context)

    seeded_docs = join_findings(
        docs, seeds, "position", "anchor", "before", "length", "is_source", how="inner"
    )
    return seeded_docs.select(
        *DOC_KEY, F.inline(evaluate_once(words(F.col("row.text")), extract_contexts))
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two arrays."""
    first_mismatch = F.array_position(
        F.zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False
    )
    return evaluate_once(
        first_mismatch,
        lambda pos: F.when(pos > 0, pos - 1).otherwise(F.size(left)).cast("int"),
    )


def _match_extent(target: Column, source: Column) -> Column:
    """Count the matching words before two seeds' anchors (``left``) and from the anchors onward (``right``)."""

    def reversed_left_context(seed: Column) -> Column:
        return F.reverse(F.slice(F.split(seed.context, " "), 1, seed.before))

    def right_context(seed: Column) -> Column:
        return F.slice(F.split(seed.context, " "), seed.before + 1, seed.length)

    full_match = F.struct(
        target.before.alias("left"), (target.length - target.before).alias("right")
    )
    partial_match = F.struct(
        _common_prefix_length(
            reversed_left_context(target), reversed_left_context(source)
        ).alias("left"),
        _common_prefix_length(right_context(target), right_context(source)).alias(
            "right"
        ),
    )
    return F.when(
        (target.context == source.context) & (target.before == source.before),
        full_match,
    ).otherwise(partial_match)


def _seed_struct() -> Column:
    return F.struct(*DOC_KEY, "position", "before", "length", "context")


def _extend_seeds(seeds: DataFrame, sources: DataFrame, min_words: int) -> DataFrame:
    """Join each seed to its anchor's ``source`` and extend the match. ``open_windows`` lists the unmatched windows."""
    target = F.col("own")
    source = F.col("source")
    start = F.col("start")
    end = F.col("end")
    pairs = skew_join(
        seeds.select("anchor", _seed_struct().alias("own")), sources, "anchor"
    ).where(target != source)
    matches = pairs.select(
        target, source, F.inline(F.array(_match_extent(target, source)))
    ).select(
        target,
        (target.position - F.col("left")).alias("start"),
        (target.position + F.col("right")).alias("end"),
        doc_id_from_order("source.doc_order").alias("source_id"),
        (source.position - F.col("left")).alias("source_start"),
    )

    def extract_window(offset: Column) -> Column:
        context = F.concat_ws(
            " ", F.slice(F.split(target.context, " "), offset + 1, min_words)
        )
        return F.struct(
            (span_start + offset).alias("position"), context.alias("context")
        )

    span_start = target.position - target.before
    unmatched = F.filter(
        index_range(target.length - min_words + 1),
        lambda i: ~(span_start + i).between(start, end - min_words),
    )
    unmatched_windows = F.transform(unmatched, extract_window).alias("open_windows")
    return matches.select(
        *(target[name].alias(name) for name in DOC_KEY),
        *matches.columns[1:],
        unmatched_windows,
    )


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping matches into maximal spans."""
    doc_window = Window.partitionBy(DOC_KEY).orderBy(
        "start", "end", "source_id", "source_start"
    )
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = matches.withColumn(
        "opens", F.coalesce(F.col("start") >= prev_max_end, F.lit(True))
    )
    numbered = flagged.withColumn("number", F.count_if("opens").over(doc_window))
    merged = numbered.groupBy(*DOC_KEY, "number").agg(
        F.min(F.struct("start", "source_id", "source_start")).alias("head"),
        F.max("end").alias("end"),
    )
    return merged.select(
        *DOC_KEY, "head.start", "end", "head.source_id", "head.source_start"
    )


@keeps_only_result
def _find_repeats(docs: DataFrame, min_words: int, anchor_words: int) -> Staged:
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must be at least 1 and at most min_words")
    staged_seeds = _find_seeds(docs, min_words, anchor_words)
    local_matches = staged_seeds.frame.where("anchor IS NULL").select(
        *DOC_KEY,
        F.expr("position - before AS start"),
        F.expr("position - before + length AS end"),
        doc_id_from_order("source_order").alias("source_id"),
        F.expr("source_position - before AS source_start"),
    )
    contexts = stage(
        _with_context(docs, staged_seeds.where("anchor IS NOT NULL")), "contexts"
    ).frame
    passes = []
    seeds = contexts.where("NOT is_source")
    sources = contexts.where("is_source").select(
        "anchor", _seed_struct().alias("source")
    )
    while not passes or passes[-1].measures["unsettled"]:
        passes.append(
            stage(
                _extend_seeds(seeds, sources, min_words),
                "matches",
                unsettled="sum(size(open_windows))",
            )
        )
        windows = passes[-1].frame.select(*DOC_KEY, F.inline("open_windows"))
        seeds = windows.withColumns(
            {
                "anchor": F.xxhash64("context"),
                "before": F.lit(0),
                "length": F.lit(min_words),
            }
        )
        sources = seeds.groupBy("anchor").agg(F.min(_seed_struct()).alias("source"))
    extended_matches = (
        union_staged(passes)
        .frame.where(F.col("end") - F.col("start") >= min_words)
        .drop("open_windows")
    )
    return stage(
        _merge_overlapping_matches(union_all(local_matches, extended_matches)),
        "repeats",
    )


def _remove_spans(text: bytes | None, repeats: list[dict]) -> tuple[bytes | None, int]:
    """Remove word spans and their trailing whitespace. Return the remaining text and the original word count."""
    if not text:
        return text, 0
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    bounds = [
        0,
        *(word_starts[repeat[key]] for repeat in repeats for key in ("start", "end")),
        len(text),
    ]
    return (
        b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
        len(word_starts) - 1,
    )


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that duplicates an earlier window.

    Returns one ``(doc_id, text, n_words, n_removed, repeats)`` row per input row; empty input produces no rows.
    ``text`` keeps its formatting, and null text stays null. ``repeats`` lists the maximal removed spans as ``(start,
    end, source_id, source_start)``: a zero-based, end-exclusive word range and the location of an earlier occurrence
    of the span's first window. Windows are matched against the original input, so periodic text keeps its first
    period. Long texts are never truncated. ``anchor_words`` affects only performance.
    """

    @F.arrow_udf("text binary, n_words long")
    def remove_spans_udf(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = map(_remove_spans, (text.as_py() for text in texts), repeats.to_pylist())
        return pa.array(
            list(rows), pa.struct({"text": pa.binary(), "n_words": pa.int64()})
        )

    with shuffles_freed_early(docs.sparkSession):
        repeats = _find_repeats(docs, min_words, anchor_words)
    docs_with_repeats = join_findings(
        docs, repeats, "start", "end", "source_id", "source_start"
    )
    return docs_with_repeats.withColumn(
        "kept", remove_spans_udf(F.col("row.text").cast("binary"), "findings")
    ).select(
        "row.doc_id",
        F.col("kept.text").cast("string").alias("text"),
        "kept.n_words",
        F.expr(
            "aggregate(findings, 0L, (n, repeat) -> n + repeat.end - repeat.start) AS n_removed"
        ),
        F.col("findings").alias("repeats"),
    )
