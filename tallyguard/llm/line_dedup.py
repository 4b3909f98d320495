"""Corpus-wide deduplication of blocks of lines, at any position in a document.

Content-defined chunking gives a block the same boundaries regardless of what precedes it. The
first occurrence of a chunk is kept. Later ones are removed, along with any adjacent lines that
match those around the first occurrence. Only built-in SQL functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    flatten,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyguard.llm.expressions import (
    WORD_PATTERN,
    document_key,
    index_range,
    let,
    text_or_empty,
)
from tallyguard.llm.rewriting import apply_edits, original_text
from tallyguard.llm.runtime import prompt_shuffle_cleanup
from tallyguard.sources.scratch import Scratch, materialize

# Number of lines on either side of a line that determine whether a chunk boundary follows it.
_CUT_RADIUS = 2


def remove_repeated_line_chunks(
    docs: DataFrame,
    min_lines: int = 2,
    fingerprint: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Remove duplicate chunks from ``text``, and add an ``n_removed_lines`` column.

    A chunk has at least ``min_lines`` non-blank lines. Its first occurrence is the earliest in the
    document with the smallest id; null ids sort last. Fingerprints only identify candidates, which
    are compared byte for byte with the first occurrence before removal. Across all runs of the same
    line, only the first ``min_lines`` lines of the earliest run are kept.

    Blank lines (those without a word) are not compared. They are kept or removed with the preceding
    line, or with the following line at the start of a text.

    No rows are dropped, even if their text becomes empty. Null, empty and single-line texts are
    unchanged, and long texts are not truncated. Rows with the same id and text are treated as one
    document and get the same result. Other columns pass through, except that an existing
    ``n_removed_lines`` is overwritten. Empty input yields empty output.
    """
    if min_lines < 1:
        raise ValueError("a chunk needs at least one line")
    chunks = (
        docs.select(
            *document_key(),
            split_line_chunks(text_or_empty(), min_lines).alias("chunks"),
        )
        .select("id", "version", inline_outer("chunks"))
        .filter("chunk IS NOT NULL")
        .withColumn("place", struct("id", "version", "start", "end"))
        .withColumn("fingerprint", fingerprint(col("chunk")))
    )
    spark = docs.sparkSession
    with Scratch(spark, "line_work") as scratch, prompt_shuffle_cleanup(spark):
        first_spans = scratch.save(
            chunks.groupBy("fingerprint", "chunk")
            .agg(
                F.min(struct("place", "reach")).alias("first"),
                count("*").alias("copies"),
            )
            .filter("copies > 1")
            .select("first.place.*", "first.reach")
            .groupBy("id", "version")
            .agg(collect_list(struct("start", "end", "reach")).alias("spans"))
        ).rows
        first_occurrences = _get_first_occurrences(docs, first_spans).withColumn(
            "fingerprint", fingerprint(col("chunk"))
        )
        repeated_chunks = materialize(
            first_occurrences.drop("chunk"), "repeated_chunks"
        )

    location = col("place")
    first_location = col("first")
    is_same_doc = (location["id"] == first_location["id"]) & (
        location["version"] == first_location["version"]
    )
    removal_candidate = struct(
        "place.start",
        "place.end",
        # Keep the first occurrence intact when a duplicate overlaps it.
        when(
            is_same_doc & (location["start"] < first_location["end"]),
            first_location["end"],
        ).alias("kept_until"),
        (location["start"] - col("lines_before")).alias("context_start"),
        "context",
    )
    candidates_by_doc = (
        chunks.select("fingerprint", "place")
        .join(repeated_chunks, "fingerprint")
        .filter("place > first AND place.end - place.start = first.end - first.start")
        .groupBy("place.id", "place.version")
        .agg(collect_set(removal_candidate).alias("proposed"))
    )

    text = original_text()
    candidates = col("proposed")
    unchanged = struct(text.alias("kept"), lit(0).alias("removed"))
    result = when(candidates.isNull(), unchanged).otherwise(
        _apply_line_removals(text, candidates)
    )
    return apply_edits(docs, candidates_by_doc, {"text": result}).withColumns(
        {"n_removed_lines": col("text.removed"), "text": col("text.kept")}
    )


def split_line_chunks(text: Column, min_lines: int = 2) -> Column:
    """Split a text into chunks of about three lines, or none if it has fewer than ``min_lines``.

    Each entry holds its lines as ``chunk``, and their index range from ``start`` to the exclusive
    ``end``. A chunk shorter than ``min_lines`` is extended to that length, overlapping its neighbour.
    Only non-blank lines are chunked and indexed.

    ``reach`` spans the chunk, its two neighbours and the lines that determine their boundaries. A
    text that matches through either end of it also produces that neighbouring chunk, which is then
    removed independently.
    """

    def chunk_lines(lines: Column) -> Column:
        def split_at_boundaries(ends: Column) -> Column:
            def chunk_start(chunk_index: Column) -> Column:
                previous_end = coalesce(get(ends, chunk_index - 1), lit(0))
                return greatest(
                    least(previous_end, get(ends, chunk_index) - min_lines), lit(0)
                )

            def build_chunk(end: Column, chunk_index: Column) -> Column:
                start = chunk_start(chunk_index)
                end = greatest(end, lit(min_lines))
                next_end = greatest(get(ends, chunk_index + 1), end)
                context_span = struct(
                    greatest(
                        chunk_start(chunk_index - 1) - 1 - _CUT_RADIUS, lit(0)
                    ).alias("start"),
                    least(next_end + _CUT_RADIUS, size(lines)).alias("end"),
                )
                return struct(
                    start.alias("start"),
                    end.alias("end"),
                    _join_lines(lines, start, end).alias("chunk"),
                    context_span.alias("reach"),
                )

            return transform(ends, build_chunk)

        has_min_lines = size(lines) >= min_lines
        return when(
            has_min_lines,
            let(_find_chunk_boundaries(lines, min_lines), split_at_boundaries),
        ).otherwise(array())

    return let(_non_blank_lines(text), chunk_lines)


def _find_chunk_boundaries(lines: Column, min_lines: int) -> Column:
    """Return the exclusive end index of each chunk.

    Chunks end at the local minima of a rolling hash over a two-line window. The hash is constant
    within a run of identical lines, so a run is split at both ends and after every ``min_lines``
    lines. This yields the same chunks regardless of the run's length or surrounding lines.
    """

    def compute_rolling_hashes(hashes: Column) -> Column:
        def combine_with_previous(current: Column, i: Column) -> Column:
            previous = coalesce(get(hashes, i - 1), lit(0))
            return current.bitwiseXOR(
                shiftleft(previous, 1) + shiftrightunsigned(previous, 63)
            )

        return transform(hashes, combine_with_previous)

    def find_boundaries(rolling_hashes: Column) -> Column:
        def split_runs(run_ends: Column) -> Column:
            def split_run(run_end: Column, run_index: Column) -> Column:
                run_start = coalesce(get(run_ends, run_index - 1) + 1, lit(0))
                starts = sequence(run_start, run_end, lit(min_lines))
                ends = transform(
                    starts, lambda start: least(start + min_lines, run_end + 1)
                )
                current = rolling_hashes[run_end]
                lines_after = size(rolling_hashes) - 1 - run_end
                is_local_min = (current < get(rolling_hashes, run_end - 1)) & (
                    current < get(rolling_hashes, run_end + 1)
                )
                is_repeat_edge = (run_end > run_start) | (
                    get(run_ends, run_index + 1) > run_end + 1
                )
                is_boundary = (
                    is_repeat_edge
                    | (lines_after == 0)
                    | (is_local_min & (lines_after > 1))
                )
                return when(is_boundary, ends).otherwise(array())

            return flatten(transform(run_ends, split_run))

        def is_run_end(i: Column) -> Column:
            return ~lines[i].eqNullSafe(get(lines, i + 1))

        return let(F.filter(index_range(size(lines)), is_run_end), split_runs)

    return let(
        let(transform(lines, lambda line: xxhash64(line)), compute_rolling_hashes),
        find_boundaries,
    )


def _get_first_occurrences(docs: DataFrame, first_spans: DataFrame) -> DataFrame:
    """Return one row per span in ``first_spans``, with the lines in its ``reach`` as ``context``."""

    def extract_spans(lines: Column) -> Column:
        def extract_span(span: Column) -> Column:
            start = span["start"]
            end = span["end"]
            context_span = span["reach"]
            return struct(
                struct("id", "version", start.alias("start"), end.alias("end")).alias(
                    "first"
                ),
                _join_lines(lines, start, end).alias("chunk"),
                _join_lines(lines, context_span["start"], context_span["end"]).alias(
                    "context"
                ),
                (start - context_span["start"]).alias("lines_before"),
            )

        return transform("spans", extract_span)

    join_keys = ["id", "version"]
    # Deduplicate before the join to avoid shuffling the texts a second time.
    texts = (
        docs.select(*document_key(), "text")
        .dropDuplicates(join_keys)
        .join(first_spans, join_keys)
    )
    return texts.select(inline_outer(let(_non_blank_lines(col("text")), extract_spans)))


def _apply_line_removals(text: Column, candidates: Column) -> Column:
    """Remove verified duplicates, returning the ``kept`` text and the ``removed`` line count."""

    def get_retained_indices(lines: Column) -> Column:
        duplicate_indices = transform(
            candidates, lambda candidate: _find_duplicate_lines(lines, candidate)
        )
        return array_except(index_range(size(lines)), flatten(duplicate_indices))

    def remove_lines(lines: Column) -> Column:
        def build_result(retained_indices: Column) -> Column:
            retained_text = concat_ws(
                "\n", transform(retained_indices, lambda i: lines[i])
            )
            return struct(
                retained_text.alias("kept"),
                (size(lines) - size(retained_indices)).alias("removed"),
            )

        def get_retained_with_blanks(non_blank_indices: Column) -> Column:
            def attach_blank_lines(position: Column) -> Column:
                end = coalesce(get(non_blank_indices, position + 1), size(lines))
                return sequence(
                    when(position == 0, 0).otherwise(non_blank_indices[position]),
                    end - 1,
                )

            retained_positions = let(
                transform(non_blank_indices, lambda i: lines[i]), get_retained_indices
            )
            return flatten(transform(retained_positions, attach_blank_lines))

        non_blank_indices = F.filter(
            index_range(size(lines)), lambda i: _has_word(lines[i])
        )
        return let(let(non_blank_indices, get_retained_with_blanks), build_result)

    return let(split(text, "\n"), remove_lines)


def _find_duplicate_lines(lines: Column, candidate: Column) -> Column:
    """Return the indices of the chunk's lines and adjacent lines that match the first occurrence.

    The result is empty unless the chunk itself matches the first occurrence byte for byte.
    """
    start = candidate["start"]
    end = candidate["end"]
    context_start = candidate["context_start"]

    def find_mismatches(context: Column) -> Column:
        def is_mismatch(i: Column) -> Column:
            return coalesce(get(lines, i) != get(context, i - context_start), lit(True))

        return F.filter(
            sequence(context_start - 1, context_start + size(context)), is_mismatch
        )

    def get_matching_range(mismatches: Column) -> Column:
        first = array_max(F.filter(mismatches, lambda i: i < end)) + 1
        last = array_min(F.filter(mismatches, lambda i: i >= end)) - 1
        indices = sequence(greatest(first, candidate["kept_until"]), last)
        return when(first <= start, indices).otherwise(array())

    return let(
        let(split(candidate["context"], "\n"), find_mismatches), get_matching_range
    )


def _join_lines(lines: Column, start: Column, end: Column) -> Column:
    return concat_ws("\n", transform(sequence(start, end - 1), lambda i: lines[i]))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), _has_word)


def _has_word(line: Column) -> Column:
    return line.rlike(WORD_PATTERN)
