"""Substring deduplication using content-defined chunking.

Chunk boundaries are the local maxima of a rolling gear hash (Xia et al., 2014). They depend only
on nearby bytes, so insertions elsewhere do not affect them, and a passage yields the same chunks
regardless of its position. Only the chunks' 64-bit digests are shuffled, not their text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    concat_ws,
    get,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tallyguard.llm.expressions import document_key, index_range, let, total
from tallyguard.llm.rewriting import apply_edits, original_text
from tallyguard.llm.runtime import prompt_shuffle_cleanup, ship_library
from tallyguard.llm.text import (
    WHITE_SPACE,
    byte_lookup_table,
    iter_blocks,
    splitmix64_mix,
    utf8_bytes,
)
from tallyguard.sources.scratch import Scratch, materialize

# The hash shifts by one bit per byte, so its bit width is also the rolling window size in bytes.
GEAR_BITS = 16
GEAR_TABLE = splitmix64_mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)

_IS_SPACE = byte_lookup_table(WHITE_SPACE)
_CHUNKS_SCHEMA = "id long, version long, start int, end int, digest long, again boolean"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 128, radius: int = 16
) -> DataFrame:
    """Remove duplicate passages from ``text``, keeping the first occurrence.

    A chunk is a duplicate if it occurs in a document with a smaller id or earlier in the same
    text; null ids sort last. Consecutive duplicates are removed if they span at least
    ``min_bytes``. Chunks average ``2 * radius`` bytes, and about ``5 * radius`` bytes of a passage
    go undetected in the chunks that straddle its ends. The defaults therefore preserve common
    phrases and detect passages of about forty words or more.

    Adds or replaces ``removed_spans`` (each span's ``start`` and exclusive ``end`` as UTF-8 byte
    offsets into the original text) and ``n_removed_bytes`` (their total length). All rows are
    kept, even if their text becomes empty. Null and empty texts are unchanged, and long texts are
    not truncated. Rows with the same id, including duplicate rows, are not deduplicated against
    each other. Other columns pass through. Empty input produces empty output.
    """
    if radius < 4:
        raise ValueError(
            "the radius must be at least 4, the length of the longest character"
        )
    spark = docs.sparkSession
    ship_library(spark)

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            doc_indices, starts, ends, digests = chunk_by_content(block["text"], radius)
            _, first_indices = np.unique(
                digests ^ splitmix64_mix(doc_indices.astype(np.uint64)),
                return_index=True,
            )
            is_duplicate = np.ones(len(doc_indices), bool)
            is_duplicate[first_indices] = False
            # Duplicates within a document are already known, so emit adjacent ones as one row.
            run_starts = np.flatnonzero(~(is_duplicate & np.roll(is_duplicate, 1)))
            yield pa.record_batch(
                {
                    "id": block["id"].take(doc_indices[run_starts]),
                    "version": block["version"].take(doc_indices[run_starts]),
                    "start": starts[run_starts].astype(np.int32),
                    "end": ends[np.roll(run_starts, -1) - 1].astype(np.int32),
                    "digest": digests[run_starts].view(np.int64),
                    "again": is_duplicate[run_starts],
                }
            )

    with Scratch(spark, "passage_work") as scratch, prompt_shuffle_cleanup(spark):
        keyed_docs = docs.select(*document_key(), "text")
        chunks = scratch.save(keyed_docs.mapInArrow(chunk_batches, _CHUNKS_SCHEMA)).rows
        distinct_doc_chunks = chunks.filter("NOT again")
        shared_digests = scratch.save(
            distinct_doc_chunks.groupBy("digest")
            .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
            .filter("first_id < last_id")
            .drop("last_id")
        ).rows
        cross_doc_duplicates = (
            distinct_doc_chunks.join(shared_digests, "digest")
            .filter("id > first_id")
            .drop("first_id")
        )
        merged_spans = _runs(sort_array(collect_set(struct("start", "end"))))
        long_spans = F.filter(
            merged_spans, lambda span: span["end"] - span["start"] >= min_bytes
        )
        edits = materialize(
            cross_doc_duplicates.unionByName(chunks.filter("again"))
            .groupBy("id", "version")
            .agg(long_spans.alias("spans"))
            .filter(size("spans") > 0),
            "repeated_passages",
        )

    text = original_text()
    spans = coalesce("spans", array())
    return apply_edits(
        docs,
        edits,
        {
            "text": when(size(spans) == 0, text).otherwise(_remove_spans(text, spans)),
            "removed_spans": spans,
            "n_removed_bytes": total(
                transform(spans, lambda span: span["end"] - span["start"])
            ),
        },
    )


def chunk_by_content(texts: pa.Array, radius: int) -> tuple[np.ndarray, ...]:
    """Return the text index, start offset, end offset and digest of every chunk, in order.

    A chunk ends after a byte whose hash is the maximum within ``radius``. Ties count as maxima;
    otherwise a run of one repeated word would never be split. Each boundary is aligned to the
    next word if it is nearby, or else to the next character.
    """
    # Pad with spaces so that adjacent texts cannot affect each other's chunk boundaries.
    padding = " " * (GEAR_BITS + 2 * radius)
    data, offsets = utf8_bytes(
        pa.concat_arrays([pa.array([""], texts.type), texts]), padding
    )
    text_starts = offsets[:-1]
    text_ends = offsets[1:] - len(padding)

    cut_points = _find_local_maxima(gear_hashes(data), radius) + 1
    word_starts = np.flatnonzero(_IS_SPACE.take(data)) + 1
    next_word_starts = word_starts[np.searchsorted(word_starts, cut_points)]
    cut_points = np.where(
        next_word_starts - cut_points <= radius, next_word_starts, cut_points
    )
    for _ in range(3):
        cut_points += data[np.minimum(cut_points, len(data) - 1)] >> 6 == 0b10

    starts = np.sort(np.concatenate([text_starts, cut_points]))
    doc_indices = np.searchsorted(text_starts, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), text_ends[doc_indices])
    doc_indices, starts, ends = (
        values[starts < ends] for values in (doc_indices, starts, ends)
    )
    content = data.tobytes()
    bounds = zip(starts.tolist(), ends.tolist())
    digests = [xxhash.xxh3_64_intdigest(content[start:end]) for start, end in bounds]
    base_offsets = text_starts[doc_indices]
    return (
        doc_indices - 1,
        starts - base_offsets,
        ends - base_offsets,
        np.array(digests, np.uint64),
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte by recursive doubling."""
    hashes = GEAR_TABLE.take(data)
    shift = 1
    while shift < GEAR_BITS:
        hashes[shift:] += hashes[:-shift] << shift
        shift *= 2
    return hashes


def _find_local_maxima(values: np.ndarray, radius: int) -> np.ndarray:
    """Return the indices of values that are maximal within ``radius`` on both sides, with ties."""
    window_max, width = values, 1
    while width < radius:
        step = min(width, radius - width)
        window_max = np.maximum(window_max[:-step], window_max[step:])
        width = width + step
    neighbor_max = np.maximum(window_max[: -radius - 1], window_max[radius + 1 :])
    return np.flatnonzero(values[radius:-radius] >= neighbor_max) + radius


def _runs(sorted_chunks: Column) -> Column:
    """Merge adjacent chunks into contiguous spans."""

    def has_gap(left: Column, right: Column) -> Column:
        return ~left["end"].eqNullSafe(right["start"])

    def merge_adjacent(chunks: Column) -> Column:
        first_chunks = F.filter(
            chunks, lambda chunk, i: has_gap(get(chunks, i - 1), chunk)
        )
        last_chunks = F.filter(
            chunks, lambda chunk, i: has_gap(chunk, get(chunks, i + 1))
        )
        return zip_with(
            first_chunks,
            last_chunks,
            lambda first, last: struct(
                first["start"].alias("start"), last["end"].alias("end")
            ),
        )

    return let(sorted_chunks, merge_adjacent)


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return ``text`` with the given sorted byte spans removed."""

    def concat_gaps(data: Column) -> Column:
        def extract_gap(index: Column) -> Column:
            start = coalesce(get(spans, index - 1)["end"], lit(0))
            end = coalesce(get(spans, index)["start"], length(data))
            return substring(data, start + 1, end - start).cast("string")

        return concat_ws("", transform(index_range(size(spans) + 1), extract_gap))

    return let(text.cast("binary"), concat_gaps)
