"""Latent semantic analysis: TF-IDF vectors of passages, reduced by a distributed randomised SVD.

The passage matrix stays distributed. Each pass multiplies a thin basis by the matrix and its transpose, and Spark
sums the partial products. Only the basis is collected, and its size depends only on the vocabulary and rank. See
Halko, Martinsson and Tropp, "Finding structure with randomness" (SIAM Review 53, 2011).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.llm.batches import (
    Words,
    to_bytes_and_offsets,
    cut,
    look_up,
    offsets,
    segment_ids,
    concat_ranges,
    split_batches,
    slice_texts_by_size,
)
from triplemill.operators.staging import Staged, stage

_OVERSAMPLING = 8
# A task aggregates and flushes its partial counts once it has buffered this many rows.
_COUNTS_FLUSH_THRESHOLD = 1 << 20
# Lower-cases ASCII letters, maps non-alphanumeric ASCII to spaces, and leaves all other bytes unchanged.
_ASCII_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def sanitise_text(text: Column) -> Column:
    """Convert a column to non-null, valid UTF-8 strings, as required by :func:`split_terms`."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def split_terms(texts: pa.Array) -> Words:
    """Tokenise texts into lower-case alphanumeric terms. Only distinct non-ASCII words need Unicode processing."""
    data, text_offsets = to_bytes_and_offsets(texts)
    words = Words.split(
        cut(data.tobytes().translate(_ASCII_TRANSLATION_TABLE), text_offsets)
    )
    is_non_ascii = pc.invert(pc.string_is_ascii(words.vocabulary))
    if not is_non_ascii.true_count:
        return words
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary.filter(is_non_ascii)), r"[^\pL\pM\pN]+", " "
    )
    terms = Words.split(
        pc.replace_with_mask(words.vocabulary, is_non_ascii, normalised)
    )
    terms_per_word = np.diff(terms.bounds)[words.codes]
    codes = terms.codes[concat_ranges(terms.bounds[words.codes], terms_per_word)]
    return Words(terms.vocabulary, codes, offsets(terms_per_word)[words.bounds])


def term_hashes(text: Column) -> Column:
    """Return the hashes of a text's terms, in order."""

    @F.arrow_udf("array<long>")
    def hash_terms(texts: pa.Array) -> pa.Array:
        chunks = (
            split_terms(texts[text_slice]) for text_slice in slice_texts_by_size(texts)
        )
        return pa.concat_arrays(
            [
                pa.ListArray.from_arrays(chunk.bounds, chunk.hashes()[chunk.codes])
                for chunk in chunks
            ]
        )

    return hash_terms(sanitise_text(text))


def _count_partial_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial ``(term, documents)`` counts, pre-aggregated across batches because they share most terms."""

    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sums = (
            pa.Table.from_batches(partial_counts)
            .group_by("term", use_threads=False)
            .aggregate([("documents", "sum")])
        )
        return pa.table(
            {"term": sums["term"], "documents": sums["documents_sum"]}
        ).to_batches()

    buffer = []
    for batch in split_batches(batches):
        terms = split_terms(batch["text"])
        pairs = np.sort(segment_ids(np.diff(terms.bounds)) << 32 | terms.codes)
        counts = np.bincount(
            pairs[np.diff(pairs, prepend=-1) > 0] & 0xFFFFFFFF,
            minlength=len(terms.vocabulary),
        )
        buffer.append(
            pa.record_batch({"term": terms.hashes(), "documents": counts}).filter(
                counts > 0
            )
        )
        buffer.append(
            pa.record_batch(
                {"term": pa.nulls(1, pa.int64()), "documents": [len(batch)]}
            )
        )
        if sum(map(len, buffer)) >= _COUNTS_FLUSH_THRESHOLD:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def compute_document_frequencies(docs: DataFrame) -> Staged:
    """Stage ``(term, documents)`` counts. The null term and the ``documents`` metric hold the total document count."""
    texts = docs.select(sanitise_text(F.col("text")).alias("text"))
    partial_counts = texts.mapInArrow(
        _count_partial_frequencies, "term long, documents long"
    )
    counts = partial_counts.groupBy("term").agg(F.sum("documents").alias("documents"))
    return stage(
        counts, "document-frequencies", documents="coalesce(max(documents), 0)"
    )


@dataclass(frozen=True)
class Vocabulary:
    """Sorted term hashes and their inverse document frequencies."""

    terms: np.ndarray
    idf: np.ndarray

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each term, or -1 for out-of-vocabulary terms."""
        return look_up(self.terms, hashes).astype(np.int32)

    def unit_vectors(
        self, passages: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passages' L2-normalised TF-IDF vectors as a sparse COO matrix ``(rows, columns, values)``."""
        columns = self.numbers(passages.flatten().to_numpy())
        packed_coords = (
            segment_ids(passages.value_lengths().to_numpy()) << 32 | columns
        )[columns >= 0]
        packed_coords, counts = np.unique(packed_coords, return_counts=True)
        rows = packed_coords >> 32
        columns = packed_coords & 0xFFFFFFFF
        values = counts * self.idf[columns]
        return rows, columns, values / np.sqrt(np.bincount(rows, values**2))[rows]


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.astype(np.float32).ravel()
    )


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1).astype(np.float64)


def _multiply_by_gram_matrix(
    basis: np.ndarray, passages: DataFrame, vocabulary: Vocabulary
) -> np.ndarray:
    """Compute ``basis @ A.T @ A``, where each row of ``A`` is a passage's unit vector scaled by ``sqrt(weight)``."""
    basis_vectors = basis.astype(np.float32, order="C")

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(basis_vectors.shape)
        for batch in batches:
            rows, columns, values = vocabulary.unit_vectors(batch["terms"])
            weighted = values * batch["weight"].to_numpy()[rows]
            for vector, sums in zip(basis_vectors, product):
                sums += np.bincount(
                    columns,
                    weighted * np.bincount(rows, values * vector[columns])[rows],
                    len(sums),
                )
        yield pa.record_batch(
            {"direction": np.arange(len(product)), "sums": _to_list_array(product)}
        )

    def sum_partial_products(products: pa.Table) -> pa.Table:
        sums = _to_matrix(products["sums"]).sum(axis=0, keepdims=True)
        return pa.table(
            {"direction": products["direction"][:1], "sums": _to_list_array(sums)}
        )

    schema = "direction long, sums array<float>"
    product = (
        passages.mapInArrow(multiply_partition, schema)
        .groupBy("direction")
        .applyInArrow(sum_partial_products, schema)
    )
    return _to_matrix(product.toArrow().sort_by("direction")["sums"])


def randomised_svd(
    passages: DataFrame,
    vocabulary: Vocabulary,
    rank: int,
    power_iterations: int = 1,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and right singular vectors (as rows) of weighted passages ``(terms, weight)``.

    Fewer than ``rank`` components are returned if the passages span fewer dimensions.
    """
    sketch_size = min(rank + _OVERSAMPLING, len(vocabulary.terms))
    basis = np.random.default_rng(seed).standard_normal(
        (sketch_size, len(vocabulary.terms))
    )
    for _ in range(power_iterations + 1):
        basis = np.linalg.qr(
            _multiply_by_gram_matrix(basis, passages, vocabulary).T
        ).Q.T
    eigenvalues, eigenvectors = np.linalg.eigh(
        _multiply_by_gram_matrix(basis, passages, vocabulary) @ basis.T
    )
    top_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues[-1])[::-1][:rank]
    return np.sqrt(eigenvalues[top_indices]), eigenvectors[:, top_indices].T @ basis
