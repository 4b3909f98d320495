"""Join helpers for skewed keys and very large tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

# Each broadcast fingerprint (key hash) is eight bytes, regardless of key length.
MAX_BROADCAST_FINGERPRINTS = 2_000_000
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
MAX_FILTER_WORDS = 1_000_000
# Each salted key holds at most roughly 1 / SALT_BUCKETS of all rows.
SALT_BUCKETS = 20_000


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Join rows to a summary with few rows per key, using null-safe equality.

    Spark can split a skewed key across tasks only if both sides of the join come directly from a
    shuffle. A plain join to an aggregate on the same keys reuses the aggregate's partitioning,
    leaving the hot key in one task. A null-safe join shuffles on derived keys, so skew join
    handling still applies. Spark still broadcasts the summary if it is small enough.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    if also is not None:
        condition.append(also)
    return rows.join(summary.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_salted(
    rows: DataFrame, summary: DataFrame, key: str, count: str, row_count: int
) -> DataFrame:
    """Join rows to their own summary, salting hot keys to reduce skew.

    The summary has one row per key, with that key's row count in the column named by ``count``.
    A key gets one salt per ``row_count / SALT_BUCKETS`` rows. Fewer than ``SALT_BUCKETS`` keys can
    need more than one, which bounds both the hot key broadcast and the replicated summary rows.
    A retried task assigns the same salts to its rows.
    """
    num_salts = col("_salts")
    with_salt_counts = summary.withColumn(
        "_salts", ceil(col(count) / max(row_count / SALT_BUCKETS, 1))
    )
    hot_keys = broadcast(with_salt_counts.filter(num_salts > 1).select(key, num_salts))
    # Include the partition ID so that exact duplicates can get different salts.
    row_hash = xxhash64(spark_partition_id(), *rows.columns)
    salted = rows.join(hot_keys, key, "left").select(
        *rows.columns, pmod(row_hash, coalesce(num_salts, lit(1))).alias("_salt")
    )
    replicated = with_salt_counts.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, "_salt"]).drop("_salt", "_salts")


def prefilter_by_keys(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str], incoming_count: int
) -> DataFrame:
    """Return all existing rows that share a key with an incoming row, allowing false positives.

    For a small incoming batch, key fingerprints are broadcast, so a large table is only scanned
    and the subsequent join shuffles very little of it. Otherwise the existing rows are returned
    unfiltered, for a regular shuffle join.
    """
    if incoming_count > MAX_BROADCAST_FINGERPRINTS:
        return existing
    fingerprints = broadcast(incoming.select(xxhash64(*keys).alias("_fingerprint")))
    return existing.join(
        fingerprints, xxhash64(*keys) == col("_fingerprint"), "left_semi"
    )


class KeyBloomFilter:
    """A Bloom filter over keys, used to rule out non-matching rows without a shuffle.

    There are no false negatives, and null keys match each other. The false positive rate grows
    with the number of keys, so follow it with an exact join or aggregation of the candidates.
    Keys must have the same types on both sides.
    """

    def __init__(self, fingerprints: DataFrame) -> None:
        word_index, mask = _bloom_word_and_mask(col("_fingerprint"))
        self._words = fingerprints.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )

    @classmethod
    def of_all(cls, rows: DataFrame, keys: Sequence[str]) -> KeyBloomFilter:
        """Build a filter from the keys of all rows."""
        return cls(rows.select(xxhash64(*keys).alias("_fingerprint")))

    @classmethod
    def of_repeated(cls, rows: DataFrame, keys: Sequence[str]) -> KeyBloomFilter:
        """Build a filter from duplicate keys, shuffling only fingerprints to find them."""
        return cls(
            rows.groupBy(xxhash64(*keys).alias("_fingerprint"))
            .count()
            .filter("count > 1")
        )

    def split(
        self, rows: DataFrame, keys: Sequence[str | Column]
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches."""
        word_index, mask = _bloom_word_and_mask(col("_fingerprint"))
        hashed = rows.withColumn("_fingerprint", xxhash64(*keys))
        probed = hashed.join(broadcast(self._words), word_index == col("_word"), "left")
        might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        temp_cols = ("_fingerprint", "_word", "_bits")
        return probed.filter(might_match).drop(*temp_cols), probed.filter(
            ~might_match
        ).drop(*temp_cols)


def _bloom_word_and_mask(fingerprint: Column) -> tuple[Column, Column]:
    """Return the word index and bit mask for a fingerprint.

    The low 24 bits select four bit positions in the mask; the remaining bits select the word.
    """
    positions = (
        shiftright(fingerprint, shift).bitwiseAND(63).cast("int")
        for shift in range(0, 24, 6)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    word_index = shiftrightunsigned(fingerprint, 24) % MAX_FILTER_WORDS
    return word_index, reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
