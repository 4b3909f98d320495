"""Packing documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so the plan is computed from a length histogram. The
histogram's size is bounded by the sequence capacity regardless of corpus size, and any two pieces
in the corpus can be packed together. Executors then assign each piece to its slot in the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    flatten,
    inline,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyguard.functions.columns import integer_divide
from tallyguard.llm.expressions import array_literal
from tallyguard.llm.text import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from tallyguard.llm.tokens import Encoding, crc32_checksums
from tallyguard.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
# Pieces of equal length are ranked in groups of about this size, or sqrt(count) if that is larger.
PIECES_PER_GROUP = 256

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SLOTS_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, each long, offset long"


class SlotRange(NamedTuple):
    """Slots for a rank range of equal-length pieces, with ``each`` pieces per sequence."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    each: int
    offset: int


def tokenize_and_split(
    docs: DataFrame,
    encoding: Encoding,
    capacity: int = SEQUENCE_TOKENS,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize the documents and split them into pieces of at most ``capacity`` tokens.

    A piece has ``doc_id``, its index ``piece``, its ``start`` offset in the document, ``length``,
    ``ids_crc32`` and, with ``keep_ids``, ``ids``. A null or empty text yields one piece containing
    only the end token. Every row yields its own pieces, including duplicates and rows with a null
    id. Other columns are ignored.
    """

    def split_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, token_ids, token_offsets in encoding.encode(batches):
            piece_offsets = lengths_to_offsets(-(-np.diff(token_offsets) // capacity))
            doc_indices = offsets_to_parent_indices(piece_offsets)
            piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
            bounds = np.append(
                token_offsets[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            pieces = to_list_array(bounds, token_ids)
            columns = {
                "doc_id": block["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(bounds),
                "ids_crc32": crc32_checksums(pieces),
            }
            yield pa.record_batch(columns | {"ids": pieces} if keep_ids else columns)

    schema = f"{_PIECES_SCHEMA}, ids array<int>" if keep_ids else _PIECES_SCHEMA
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        split_documents, schema
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece from ``tokenize_and_split`` a ``sequence_id`` and an ``offset`` within it.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are assigned slots
    in a deterministic hash order, so the result does not depend on partitioning. Existing columns
    with those two names are overwritten. Empty input yields empty output.
    """
    materialized_pieces = materialize(
        pieces.select("length", struct("*").alias("row")), "pieces"
    )
    length_counts = dict(
        materialized_pieces.groupBy("length").count().take(capacity + 1)
    )
    if not all(length and 0 < length <= capacity for length in length_counts):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    plan = [slot_range._asdict() for slot_range in plan_slots(length_counts, capacity)]
    slots = pieces.sparkSession.range(0, 1, 1, 1).select(
        inline(array_literal(plan, f"array<struct<{_SLOTS_SCHEMA}>>"))
    )

    relative_rank = col("rank") - col("first_rank")
    per_sequence = col("each")
    assigned_row = (
        col("row")
        .withField(
            "sequence_id",
            col("first_sequence") + integer_divide(relative_rank, per_sequence),
        )
        .withField(
            "offset", col("offset") + relative_rank % per_sequence * col("length")
        )
    )
    return (
        _rank_within_length(materialized_pieces, length_counts, capacity)
        .join(broadcast(slots), "length")
        .filter((relative_rank >= 0) & (col("rank") < col("end_rank")))
        .select(assigned_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token ``ids`` and the ``offsets`` of its pieces."""
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            flatten("parts.ids").alias("ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def plan_slots(length_counts: Mapping[int, int], capacity: int) -> Iterator[SlotRange]:
    """Greedily fill each sequence as fully as the remaining pieces allow.

    Each sequence starts with the longest remaining piece, which would be the hardest to place later
    (Fleszar and Hindi, 2002). A packing pattern stays optimal until its pieces run out, so all of
    its repetitions are planned in one step.
    """
    remaining = dict(sorted(length_counts.items(), reverse=True))
    sequence_id = 0
    while remaining:
        longest = next(iter(remaining))
        available = remaining | {longest: remaining[longest] - 1}
        pattern = Counter([longest]) + solve_subset_sum(available, capacity - longest)
        repeats = min(
            remaining[length] // per_sequence
            for length, per_sequence in pattern.items()
        )
        offset = 0
        for length, per_sequence in pattern.items():
            first_rank = length_counts[length] - remaining[length]
            yield SlotRange(
                length,
                first_rank,
                first_rank + repeats * per_sequence,
                sequence_id,
                per_sequence,
                offset,
            )
            offset += length * per_sequence
            remaining[length] -= repeats * per_sequence
            if not remaining[length]:
                del remaining[length]
        sequence_id += repeats


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the piece counts by length that best fill ``capacity``, preferring earlier lengths.

    Bit ``s`` of ``reachable_sums`` is set if a subset of the pieces considered so far sums to ``s``.
    """
    reachable_sums = 1
    capacity_mask = (2 << capacity) - 1
    steps: list[tuple[int, int]] = []
    for length, count in available.items():
        if length > capacity:
            continue
        for _ in range(min(count, capacity // length)):
            next_sums = (reachable_sums | reachable_sums << length) & capacity_mask
            if next_sums == reachable_sums:
                break
            steps.append((length, reachable_sums))
            reachable_sums = next_sums
        if reachable_sums >> capacity:
            break

    selected: Counter[int] = Counter()
    remaining_sum = reachable_sums.bit_length() - 1
    for length, previous_sums in reversed(steps):
        if not previous_sums >> remaining_sum & 1:
            selected[length] += 1
            remaining_sum -= length
    return selected


def _rank_within_length(
    pieces: DataFrame, length_counts: Mapping[int, int], capacity: int
) -> DataFrame:
    """Rank the pieces of each length from 0, salting frequent lengths to avoid skew."""
    groups_per_length = [
        1 + min(count // PIECES_PER_GROUP, int(count**0.5))
        for count in (length_counts.get(length, 0) for length in range(capacity + 1))
    ]
    key_columns = ["row.doc_id", "row.piece", "row.ids_crc32"]
    salt = pmod(
        xxhash64(*key_columns),
        array_literal(groups_per_length, "array<long>")[col("length")],
    )
    salted_pieces = pieces.withColumn("group", salt)
    cumulative_window = Window.partitionBy("length").orderBy("group")
    group_offsets = (
        salted_pieces.groupBy("length", "group")
        .count()
        .select(
            "length",
            "group",
            (F.sum("count").over(cumulative_window) - col("count")).alias("first"),
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "group").orderBy(*key_columns)
    )
    return (
        salted_pieces.withColumn("number", row_number)
        .join(group_offsets, ["length", "group"])
        .select("length", "row", (col("first") + col("number") - 1).alias("rank"))
    )
