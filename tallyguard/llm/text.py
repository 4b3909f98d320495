"""Vectorized helpers for Arrow text columns: size-based batching, byte access and word hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"
BLOCK_BYTES = 1 << 21


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Build a boolean lookup table that is true at the given byte values."""
    table = np.zeros(256, bool)
    table[list(byte_values)] = True
    return table


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``block_bytes`` of ``text`` each, never splitting a text."""
    for batch in batches:
        for start, end in _block_bounds(batch["text"], block_bytes):
            yield batch.slice(start, end - start)


def map_blocks(texts: pa.Array, func: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Compute one value per text, applying ``func`` block by block to bound memory usage."""
    bounds = _block_bounds(texts, BLOCK_BYTES)
    values = pa.concat_arrays([func(texts[start:end]) for start, end in bounds])
    # Arrow's memory pool would otherwise retain freed memory across the worker's later tasks.
    pa.default_memory_pool().release_unused()
    return values


def _block_bounds(texts: pa.Array, block_bytes: int) -> Iterator[tuple[int, int]]:
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    block_starts = np.flatnonzero(np.diff(byte_offsets // block_bytes, prepend=-1))
    return pairwise([*block_starts.tolist(), len(texts)])


def utf8_bytes(texts: pa.Array, suffix: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Append ``suffix`` to each text and return the bytes and offsets. Nulls count as empty."""
    suffixed = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), suffix, ""
    )
    _, offset_buffer, data = suffixed.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(suffixed) + 1).astype(np.int64)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def word_hashes(
    texts: pa.Array, normalize: Callable[[pa.Array], pa.Array] = pc.ascii_lower
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and each text's offsets into it.

    Texts are split on ASCII whitespace. Each distinct word is normalized and hashed once; words
    that are empty after ``normalize`` are skipped.
    """
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    dict_encoded = word_lists.flatten().dictionary_encode()
    normalized = normalize(dict_encoded.dictionary).cast(pa.binary())
    vocab = normalized.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))
    codes = dict_encoded.indices.to_numpy()
    is_word = (pc.binary_length(normalized).to_numpy() > 0).take(codes)
    return (
        hashes.take(codes[is_word]),
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
