"""Identify languages by prediction by partial matching (PPM).

Each language has a tree of byte contexts with the counts of the bytes that follow them. A byte is encoded in the
longest context it was observed in, plus an escape cost for each longer context (method C, with exclusion). The
counts are static, so a text has one exact code length per language, and the language with the shortest is predicted.

A code length is a sum over bytes, so a model that is too large for one task can be partitioned. Each model partition
scans the texts separately and the partial code lengths are summed. No counts are pruned.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.llm.batches import (
    SLICE_BYTES,
    to_bytes_and_offsets,
    look_up,
    split_batches,
    slice_texts_by_size,
)
from triplemill.llm.documents import text_bytes
from triplemill.llm.expressions import expand_struct
from triplemill.operators.joins import staged_join
from triplemill.operators.staging import Staged, keeps_only_result, stage, union_staged

UNDETERMINED = "und"
ORDER = 3
MAX_GRAMS = 1_000_000
MIN_SCORE = 0.65
MAX_BITS_PER_BYTE = 8.0

# Pad with newlines so that the start of a text has the same context as the start of a paragraph.
_PADDING = ord("\n")
_GRAMS_PER_BATCH = 1 << 20
# The last byte of an n-gram's context, which identifies the top-level tree branch containing all of its contexts.
_BRANCH_EXPR = "shiftright(gram, 8) & 255"
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"
_UNDETERMINED_PREDICTION_EXPR = (
    f"struct('{UNDETERMINED}' AS lang_pred, 0D AS score, double(NULL) AS bits_per_byte)"
)


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of n-grams and their text indices. Each n-gram packs ``order + 1`` bytes into an integer."""
    data, text_offsets = to_bytes_and_offsets(texts)
    padded = np.insert(data, np.repeat(text_offsets[:-1], order), _PADDING)
    padded_starts = text_offsets[:-1] + order * np.arange(len(texts))
    for batch_start in range(0, len(padded) - order, _GRAMS_PER_BATCH):
        window = padded[batch_start : batch_start + _GRAMS_PER_BATCH + order]
        ngrams = np.zeros(len(window) - order, np.int64)
        for shift in range(order + 1):
            ngrams <<= 8
            ngrams |= window[shift : shift + len(ngrams)]
        # Drop the n-grams that end in the padding between two texts.
        boundaries = np.column_stack(
            [padded_starts, padded_starts + np.diff(text_offsets)]
        ).ravel()
        run_lengths = np.diff(
            (boundaries - batch_start).clip(0, len(ngrams)), append=len(ngrams)
        )
        yield ngrams[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ], np.repeat(np.arange(len(texts)), run_lengths[::2])


class _ContextLevel(NamedTuple):
    """Statistics for contexts of one length. ``covered`` sums the parent context's counts of a context's next bytes."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    covered: np.ndarray


class ContextTree:
    """Static PPM statistics for one language, built from counts of n-grams of ``order + 1`` bytes.

    A tree may be restricted to a range of ``branches``. In that case ``root`` must hold the bytes and counts of the
    entire language, and n-grams in other branches get a code length of zero.
    """

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        order: int,
        branches: slice = slice(0, 256),
        root: tuple[np.ndarray, np.ndarray] | None = None,
    ):
        self._branches = branches
        self._levels: list[_ContextLevel] = []
        for length in range(1, order + 2):
            source_ngrams, source_counts = (
                root if root and length == 1 else (ngrams, counts)
            )
            level_ngrams, inverse = np.unique(
                source_ngrams & ((1 << 8 * length) - 1), return_inverse=True
            )
            level_counts = parent_counts = np.bincount(inverse, source_counts)
            contexts, context_idx, num_symbols = np.unique(
                level_ngrams >> 8, return_inverse=True, return_counts=True
            )
            if self._levels:
                parent = self._levels[-1]
                parent_counts = parent.counts[
                    look_up(parent.grams, level_ngrams & ((1 << 8 * (length - 1)) - 1))
                ]
            totals = np.bincount(context_idx, level_counts)
            covered = np.bincount(context_idx, parent_counts)
            self._levels.append(
                _ContextLevel(
                    level_ngrams, level_counts, contexts, totals, num_symbols, covered
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits, excluded_total, excluded_symbols = np.zeros((3, len(ngrams)))
        branch = ngrams >> 8 & 255
        is_pending = (branch >= self._branches.start) & (branch < self._branches.stop)
        for length, level in reversed(list(enumerate(self._levels, 1))):
            rows = np.flatnonzero(is_pending)
            suffixes = ngrams[rows] & ((1 << 8 * length) - 1)
            context_idx = look_up(level.contexts, suffixes >> 8)
            rows = rows[context_idx >= 0]
            suffixes = suffixes[context_idx >= 0]
            context_idx = context_idx[context_idx >= 0]
            escape_count = level.kinds[context_idx] - excluded_symbols[rows]
            total = level.totals[context_idx] - excluded_total[rows] + escape_count
            ngram_idx = look_up(level.grams, suffixes)
            # Escaping from a context costs nothing if all of its bytes are already excluded.
            bits[rows] += np.log2(
                total.clip(min=1)
                / np.where(
                    ngram_idx >= 0, level.counts[ngram_idx], escape_count.clip(min=1)
                )
            )
            excluded_total[rows], excluded_symbols[rows] = (
                level.covered[context_idx],
                level.kinds[context_idx],
            )
            is_pending[rows] = ngram_idx < 0
        bits[is_pending] += np.log2(256 - excluded_symbols[is_pending])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """An in-memory model with one context tree per language, in alphabetical order."""

    trees: dict[str, ContextTree]
    order: int

    @property
    def languages(self) -> list[str]:
        return list(self.trees)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each binary text (rows) in each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for text_slice in slice_texts_by_size(texts):
            for ngrams, rows in _iter_ngrams(texts[text_slice], self.order):
                encoded = pa.array(ngrams).dictionary_encode()
                unique_ngrams = encoded.dictionary.to_numpy()
                codes = encoded.indices.to_numpy().astype(np.intp)
                starts = np.flatnonzero(np.diff(rows, prepend=-1))
                for column, tree in enumerate(self.trees.values()):
                    sums = np.add.reduceat(
                        tree.code_lengths(unique_ngrams)[codes], starts
                    )
                    bits[text_slice.start + rows[starts], column] += sums
        return bits

    def predict(self, text: Column) -> Column:
        """Return a struct ``(lang_pred, score, bits_per_byte)`` computed solely from the full text.

        ``score`` is the posterior probability of the predicted language under a uniform prior; ties are broken
        alphabetically. The result is ``und`` with score 0 and null ``bits_per_byte`` if the text is null or has no
        letters, or if the model has no languages.
        """

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict_language(texts: pa.Array) -> pa.Array:
            return _select_best_languages(
                self.languages, self.code_lengths(texts), pc.binary_length(texts)
            )

        undetermined = F.expr(_UNDETERMINED_PREDICTION_EXPR)
        if not self.trees:
            return undetermined
        return F.when(
            _has_letter(text),
            predict_language(F.coalesce(text, F.lit("")).cast("binary")),
        ).otherwise(undetermined)

    def predictions(self, docs: DataFrame, *columns: Column | str) -> DataFrame:
        """Select ``columns`` and the :meth:`predict` fields for each row's ``text``."""
        return docs.select(*columns, expand_struct(self.predict(F.col("text"))))


class _TreeShard(NamedTuple):
    """A contiguous range of branches in one language's tree, with its n-gram count."""

    lang: str
    branches: slice
    size: int


@dataclass(frozen=True)
class PartitionedModel:
    """A model that stores its ``(lang, gram, count)`` rows in a scratch table and loads one partition at a time."""

    counts: DataFrame
    parts: list[list[_TreeShard]]
    order: int

    @property
    def languages(self) -> list[str]:
        return sorted({shard.lang for partition in self.parts for shard in partition})

    def _first_pieces(self) -> np.ndarray:
        return np.flatnonzero(
            [
                shard.branches.start == 0
                for partition in self.parts
                for shard in partition
            ]
        )

    def _load(self, partition: list[_TreeShard]) -> LanguageModel:
        first_shard = partition[0]
        last_shard = partition[-1]
        branch = F.expr(_BRANCH_EXPR)
        lang_counts = self.counts.where(
            F.col("lang").isin([shard.lang for shard in partition])
        )
        is_before = (F.col("lang") == first_shard.lang) & (
            branch < first_shard.branches.start
        )
        is_after = (F.col("lang") == last_shard.lang) & (
            branch >= last_shard.branches.stop
        )
        counts = lang_counts.where(~is_before & ~is_after).toArrow()
        root_counts = (
            lang_counts.groupBy("lang", F.expr("gram & 255").alias("gram"))
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        trees = {
            lang: ContextTree(
                *_get_language_counts(counts, lang),
                self.order,
                branches,
                _get_language_counts(root_counts, lang),
            )
            for lang, branches, _ in partition
        }
        return LanguageModel(trees, self.order)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """See :meth:`LanguageModel.code_lengths`."""
        bits = np.hstack(
            [self._load(partition).code_lengths(texts) for partition in self.parts]
        )
        return np.add.reduceat(bits, self._first_pieces(), axis=1)

    def predictions(self, docs: DataFrame, *columns: Column | str) -> DataFrame:
        """See :meth:`LanguageModel.predictions`. Scans ``docs`` once per model partition and once for the result."""
        languages = self.languages
        first_shard_indices = self._first_pieces()

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict_language(shard_bits: pa.Array, byte_lengths: pa.Array) -> pa.Array:
            bits = shard_bits.flatten().to_numpy().reshape(len(shard_bits), -1)
            return _select_best_languages(
                languages,
                np.add.reduceat(bits, first_shard_indices, axis=1),
                byte_lengths,
            )

        @keeps_only_result
        def classify_texts(texts: DataFrame) -> Staged:
            partials = [
                _compute_partial_code_lengths(texts, self._load(partition), i)
                for i, partition in enumerate(self.parts)
            ]
            deduplicated = (
                union_staged(partials)
                .frame.groupBy("digest", "size", "part")
                .agg(F.min("bits").alias("bits"))
            )
            ordered_bits = F.flatten(
                F.sort_array(F.collect_list(F.struct("part", "bits")))["bits"]
            )
            bits_by_text = deduplicated.groupBy("digest", "size").agg(
                ordered_bits.alias("bits")
            )
            return stage(
                bits_by_text.select(
                    "digest", expand_struct(predict_language("bits", "size"))
                ),
                "languages",
            )

        digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")
        classified = classify_texts(
            docs.where(_has_letter(F.col("text"))).select(digest, text_bytes())
        )
        joined = staged_join(
            docs.select(digest, F.struct(*columns).alias("row")),
            classified,
            "digest",
            "left",
        )
        prediction = F.when(
            F.col("lang_pred").isNotNull(),
            F.struct("lang_pred", "score", "bits_per_byte"),
        )
        return joined.select(
            "row.*",
            expand_struct(prediction.otherwise(F.expr(_UNDETERMINED_PREDICTION_EXPR))),
        )


Model = LanguageModel | PartitionedModel


def _compute_partial_code_lengths(
    texts: DataFrame, partition_model: LanguageModel, partition_id: int
) -> Staged:
    """Stage ``(digest, size, part, bits)`` rows with each text's code length in each tree of one model partition."""

    @F.arrow_udf("array<double>")
    def compute_code_lengths(texts: pa.Array) -> pa.Array:
        bits = partition_model.code_lengths(texts)
        return pa.ListArray.from_arrays(
            np.arange(len(bits) + 1) * bits.shape[1], bits.ravel()
        )

    columns = {
        "size": F.octet_length("text"),
        "part": F.lit(partition_id),
        "bits": compute_code_lengths("text"),
    }
    return stage(texts.withColumns(columns).drop("text"), "partial-bits")


def _select_best_languages(
    languages: list[str], bits: np.ndarray, byte_lengths: pa.Array
) -> pa.Array:
    min_bits = bits.min(axis=1)
    columns = {
        "lang_pred": pa.array(languages).take(bits.argmin(axis=1)),
        "score": 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1),
        "bits_per_byte": min_bits / byte_lengths.to_numpy().clip(min=1),
    }
    return pa.record_batch(columns).to_struct_array()


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _get_language_counts(counts: pa.Table, lang: str) -> tuple[np.ndarray, np.ndarray]:
    lang_counts = counts.filter(pc.equal(counts["lang"], lang))
    return lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy()


def _filled(sizes: list[int], limit: int) -> list[slice]:
    """Greedily split a sequence into slices of total size at most ``limit``. An oversized element gets its own slice."""
    starts, current_size = [0], 0
    for index, size in enumerate(sizes):
        if current_size and size and current_size + size > limit:
            starts.append(index)
            current_size = 0
        current_size += size
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def _plan_model_partitions(counts: DataFrame, max_grams: int) -> list[list[_TreeShard]]:
    """Assign languages to partitions in alphabetical order, sharding only those too large for a single partition."""
    sizes_by_lang = defaultdict(lambda: [0] * 256)
    for lang, branch, size in (
        counts.groupBy("lang", F.expr(_BRANCH_EXPR)).count().collect()
    ):
        sizes_by_lang[lang][branch] = size
    shards = [
        _TreeShard(lang, branches, sum(branch_sizes[branches]))
        for lang, branch_sizes in sorted(sizes_by_lang.items())
        for branches in _filled(branch_sizes, max_grams)
    ]
    return [
        shards[shard_slice]
        for shard_slice in _filled([shard.size for shard in shards], max_grams)
    ]


def _count_ngrams(labelled_docs: DataFrame, order: int) -> Staged:
    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 4 * SLICE_BYTES):
            for lang in batch["lang"].unique():
                for ngrams, _ in _iter_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                ):
                    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(unique_ngrams)),
                            "gram": unique_ngrams,
                            "count": counts,
                        }
                    )

    texts = labelled_docs.where(F.col("lang").isNotNull() & _has_letter(F.col("text")))
    partial_counts = texts.select(
        F.col("lang").cast("string"), text_bytes()
    ).mapInArrow(count_batch_ngrams, "lang string, gram long, count long")
    return stage(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count")),
        "gram-counts",
    )


def train(
    labelled_docs: DataFrame, order: int = ORDER, max_grams: int = MAX_GRAMS
) -> Model:
    """Train a model on the full text of all ``(text, lang)`` rows, using contexts of up to ``order`` bytes.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time. ``max_grams``
    limits the number of n-gram counts per task without affecting results: a larger model is returned as a
    :class:`PartitionedModel`, which is valid only within the enclosing scratch scope. A single tree branch is never
    split, even if it exceeds the limit.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")
    staged = _count_ngrams(labelled_docs, order)
    if staged.rows > max_grams:
        return PartitionedModel(
            staged.frame, _plan_model_partitions(staged.frame, max_grams), order
        )
    counts = staged.frame.toArrow()
    staged.drop()
    languages = sorted(counts["lang"].unique().to_pylist())
    return LanguageModel(
        {
            lang: ContextTree(*_get_language_counts(counts, lang), order)
            for lang in languages
        },
        order,
    )


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Return ``doc_id`` and the :meth:`LanguageModel.predict` fields for every input row, regardless of its id."""
    return model.predictions(docs, "doc_id")


def filter_identified(
    docs: DataFrame,
    model: Model,
    min_score: float = MIN_SCORE,
    max_bits_per_byte: float = MAX_BITS_PER_BYTE,
) -> DataFrame:
    """Keep the rows whose text is confidently identified as one of the model's languages.

    A text is rejected if it has no letters, scores below ``min_score``, or compresses poorly even in the best
    language, as happens with unknown scripts. If the model has no languages, every text with a letter is kept.
    """
    if not model.languages:
        return docs.where(_has_letter(F.col("text")))
    predictions = model.predictions(docs, F.struct("*").alias("row"))
    return predictions.where(
        (F.col("score") >= min_score) & (F.col("bits_per_byte") <= max_bits_per_byte)
    ).select("row.*")
