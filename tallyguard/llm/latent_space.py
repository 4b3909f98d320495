"""TF-IDF passage vectors and dimensionality reduction by randomised SVD.

The SVD follows Halko, Martinsson and Tropp (2011). The passage matrix is never materialized:
each task multiplies its rows by a fixed-size thin matrix, and Spark sums the partial products.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyguard.llm.runtime import ship_library
from tallyguard.llm.text import (
    to_list_array,
    map_blocks,
    lengths_to_offsets,
    offsets_to_parent_indices,
    word_hashes,
)

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
# Number of hash buckets for words. Term 0 is reserved for padding.
TERMS = 1 << 14
_BANDS = 128
_PASSAGE_BATCH_SIZE = 1 << 15
# Sized so that a batch of vectors fits in the CPU cache while it is summed.
_VECTOR_BATCH_SIZE = 1024
_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„–—…"


class Passages:
    """Texts split into sliding windows of 32 words, with a stride of 16 words.

    Words are lowercased and stripped of surrounding punctuation. ``terms`` has one row per
    passage, with its terms deduplicated so that a repeated word cannot dominate the vector.
    ``owners`` and ``starts`` hold each passage's text index and starting word offset.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.words, self.offsets = word_hashes(
            texts, lambda words: pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)
        )
        word_counts = np.diff(self.offsets)
        stride_counts = np.where(
            word_counts > 0, np.maximum(-(-word_counts // STRIDE), 2), 0
        )
        stride_offsets = lengths_to_offsets(stride_counts)
        pad_positions = np.repeat(
            self.offsets[1:], stride_counts * STRIDE - word_counts
        )
        terms_by_stride = np.insert(
            hashes_to_term_ids(self.words), pad_positions, 0
        ).reshape(-1, STRIDE)

        text_indices = offsets_to_parent_indices(stride_offsets)
        start_strides = np.flatnonzero(text_indices[:-1] == text_indices[1:])
        self.owners = text_indices[start_strides]
        self.starts = (start_strides - stride_offsets[self.owners]) * STRIDE
        self.terms = np.sort(
            np.hstack(
                [terms_by_stride[start_strides], terms_by_stride[start_strides + 1]]
            )
        )
        self.terms[:, 1:] *= self.terms[:, 1:] != self.terms[:, :-1]

    def __len__(self) -> int:
        return len(self.owners)

    def words_of(self, text_index: int) -> np.ndarray:
        return self.words[self.offsets[text_index] : self.offsets[text_index + 1]]

    def around(
        self, text_indices: np.ndarray, word_positions: np.ndarray
    ) -> np.ndarray:
        """Return the index of the last passage containing each (text, word position) pair."""
        starts, ends = (
            self.owners.searchsorted(text_indices, side) for side in ("left", "right")
        )
        return np.minimum(starts + word_positions // STRIDE, ends - 1)

    def packed_terms(self) -> pa.Array:
        """Serialize each text's rows of ``terms`` to a binary value, using two bytes per term."""
        passage_offsets = self.owners.searchsorted(np.arange(len(self.offsets)))
        arrays = (
            (passage_offsets * 2 * PASSAGE_WORDS).astype(np.int32),
            self.terms.astype("<u2").ravel(),
        )
        buffers = [None, *map(pa.py_buffer, arrays)]
        return pa.Array.from_buffers(pa.binary(), len(passage_offsets) - 1, buffers)


@dataclass(frozen=True)
class LatentSpace:
    """``idf`` holds the term weights; the columns of ``basis`` are the leading singular vectors."""

    idf: np.ndarray
    basis: np.ndarray
    singular_values: np.ndarray

    def project(
        self, passages: Passages, batch_size: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Project the passages' unit TF-IDF vectors, yielding (start index, vectors) per batch."""
        term_vectors = self.idf[:, None] * self.basis
        norms = np.sqrt(_squared_norms(passages.terms, self.idf))
        for start in range(0, len(passages), batch_size):
            rows = slice(start, start + batch_size)
            yield start, _sum_vectors_by_index(
                term_vectors, passages.terms[rows]
            ) / norms[rows, None]


def hashes_to_term_ids(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term ids, starting at 1."""
    return np.maximum(hashes.astype(np.int32) & (TERMS - 1), 1)


def extract_passage_terms(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column, if present, with the packed ``terms`` of its passages.

    IDF computation and fitting accept either form. Precomputed terms avoid tokenizing again.
    """
    ship_library(texts.sparkSession)
    if "text" not in texts.columns:
        return texts

    @arrow_udf("binary")
    def pack_terms(column: pa.Array) -> pa.Array:
        return map_blocks(column, lambda block: Passages(block).packed_terms())

    return texts.withColumn("terms", pack_terms("text")).drop("text")


def compute_idf(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's smoothed IDF over all passages, and the number of passages."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # No word maps to term 0, so index 0 is reused for the passage count.
        counts = np.zeros(TERMS, np.int64)
        for batch in batches:
            for passages, _ in _unpack_terms(batch["terms"]):
                counts[1:] += np.bincount(passages.ravel(), minlength=TERMS)[1:]
                counts[0] += len(passages)
        terms = np.flatnonzero(counts)
        yield pa.record_batch({"term": terms, "passages": counts[terms]})

    terms_df = extract_passage_terms(docs).select("terms")
    partial_counts = terms_df.mapInArrow(count_terms, "term long, passages long")
    frequencies = np.zeros(TERMS)
    for term, passage_count in partial_counts.groupBy("term").sum("passages").collect():
        frequencies[term] = passage_count
    idf = np.log1p((1 + frequencies[0]) / (1 + frequencies))
    idf[0] = 0
    return idf.astype(np.float32), int(frequencies[0])


def fit_latent_space(
    texts: DataFrame,
    idf: np.ndarray,
    rank: int,
    oversampling: int = 8,
    power_iterations: int = 0,
) -> LatentSpace:
    """Fit a truncated SVD to the passages of ``text``, weighted by the ``weight`` column.

    The first pass sketches the row space with a random projection, each power iteration refines
    the sketch, and a final pass rotates it onto the singular vectors.
    """
    # Limit the partitions: each task emits a product of the same size, however small its input.
    num_partitions = 2 * texts.sparkSession.sparkContext.defaultParallelism
    terms_df = (
        extract_passage_terms(texts).select("terms", "weight").coalesce(num_partitions)
    )
    sketch = np.random.default_rng(0).standard_normal(
        (TERMS, rank + oversampling), np.float32
    )
    for _ in range(1 + power_iterations):
        sketch, _ = np.linalg.qr(
            idf[:, None]
            * _sum_passage_products(terms_df, idf, sketch, _sum_rows_by_term, TERMS)
        )
    eigenvalues, eigenvectors = np.linalg.eigh(
        _sum_passage_products(
            terms_df, idf, sketch, _weighted_gram_matrix, sketch.shape[1]
        )
    )
    top_indices = np.argsort(-eigenvalues)[:rank]
    return LatentSpace(
        idf,
        sketch @ eigenvectors[:, top_indices],
        np.sqrt(np.maximum(eigenvalues[top_indices], 0)),
    )


def _sum_passage_products(
    terms_df: DataFrame,
    idf: np.ndarray,
    projection: np.ndarray,
    product_fn: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
    num_rows: int,
) -> np.ndarray:
    """Sum ``product_fn`` over all passages into a ``(num_rows, projection.shape[1])`` matrix.

    ``product_fn`` receives a batch of passage terms, their TF-IDF rows times ``projection``, and
    a scale factor per row: its weight divided by its squared TF-IDF norm.
    """
    broadcast_vectors = terms_df.sparkSession.sparkContext.broadcast(
        idf[:, None] * projection
    )
    shape = (num_rows, projection.shape[1])

    def multiply_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(shape)
        term_vectors = np.ascontiguousarray(broadcast_vectors.value)
        for batch in batches:
            for terms, text_indices in _unpack_terms(batch["terms"]):
                scales = batch["weight"].to_numpy()[text_indices] / _squared_norms(
                    terms, idf
                )
                rows = _sum_vectors_by_index(term_vectors, terms)
                product += product_fn(terms, rows, scales.astype(np.float32)[:, None])
        if product.any():
            bounds = np.arange(_BANDS + 1) * product.size // _BANDS
            bands = to_list_array(bounds, product.astype(np.float32).ravel())
            yield pa.record_batch({"band": np.arange(_BANDS), "values": bands})

    def sum_band(partials: pa.Table) -> pa.Table:
        values = (
            partials["values"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(partials), -1)
        )
        summed = to_list_array(
            np.array([0, values.shape[1]]), values.sum(axis=0, dtype=np.float64)
        )
        return pa.table(
            {
                "band": partials["band"][:1],
                "values": summed.cast(pa.list_(pa.float32())),
            }
        )

    schema = "band long, values array<float>"
    partial_products = terms_df.mapInArrow(multiply_partition, schema)
    bands = (
        partial_products.groupBy("band")
        .applyInArrow(sum_band, schema)
        .toArrow()
        .sort_by("band")
    )
    broadcast_vectors.destroy()
    if not len(bands):
        return np.zeros(shape, np.float32)
    return bands["values"].combine_chunks().flatten().to_numpy().reshape(shape)


def _sum_rows_by_term(
    terms: np.ndarray, rows: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Sum the scaled rows of the passages that contain each term.

    A term's passages are split into power-of-two blocks, one per set bit of their count. Blocks of
    the same size across all terms form a rectangular array and are summed in one vectorized call.
    """
    rows, flat_terms = rows * scales, terms.ravel()
    passage_indices = np.argsort(flat_terms, kind="stable") // PASSAGE_WORDS
    counts = np.bincount(flat_terms, minlength=TERMS)
    term_offsets = lengths_to_offsets(counts)[:-1]
    counts[0] = 0
    product = np.zeros((TERMS, rows.shape[1]), np.float32)
    for size in 1 << np.arange(int(counts.max()).bit_length()):
        term_ids = np.flatnonzero(counts & size)
        product[term_ids] += _sum_vectors_by_index(
            rows, passage_indices[term_offsets[term_ids, None] + np.arange(size)]
        )
        term_offsets[term_ids] += size
    return product


def _weighted_gram_matrix(
    _: np.ndarray, rows: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    return rows.T @ (rows * scales)


def _sum_vectors_by_index(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the vectors selected by each row of ``indices``."""
    summed = np.empty((len(indices), vectors.shape[1]), vectors.dtype)
    ones = np.ones(indices.shape[1], vectors.dtype)
    batch_size = max(_VECTOR_BATCH_SIZE // len(ones), 1)
    for start in range(0, len(indices), batch_size):
        rows = slice(start, start + batch_size)
        np.matmul(ones, vectors.take(indices[rows], axis=0), out=summed[rows])
    return summed


def _squared_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return np.square(idf).take(terms).sum(axis=1)


def _unpack_terms(packed: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Deserialize packed terms, yielding batches of passages with their source text indices."""
    byte_lengths = pc.binary_length(packed).to_numpy()
    text_indices = offsets_to_parent_indices(
        lengths_to_offsets(byte_lengths // (2 * PASSAGE_WORDS))
    )
    buffer = b"".join(packed.to_numpy(zero_copy_only=False))
    terms = np.frombuffer(buffer, "<u2").reshape(-1, PASSAGE_WORDS)
    for start in range(0, len(terms), _PASSAGE_BATCH_SIZE):
        rows = slice(start, start + _PASSAGE_BATCH_SIZE)
        yield terms[rows], text_indices[rows]
