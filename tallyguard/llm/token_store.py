"""ORC storage for a tokenized corpus, supporting parallel scans and lookups by document id.

ORC stores token ids with integer run-length encoding, in stripes that Spark reads as separate
tasks. Documents are sorted by id, so min/max statistics on files, stripes and row groups let a
lookup skip nearly all data; Bloom filters also prune lookups for missing ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    xxhash64,
)

from tallyguard.llm.text import to_list_array
from tallyguard.llm.tokens import Encoding

_ENCODED_SCHEMA = "doc_id long, shard_offset long, n_tokens long, ids array<int>"
_STORED_SCHEMA = f"{_ENCODED_SCHEMA}, shard int"
_MANIFEST_SCHEMA = "shard int, shard_start long"


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings that control read parallelism and data-skipping granularity."""

    stripe_bytes: int = 16 << 20
    rows_per_index_entry: int = 1_000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str | int | float]:
        return {
            "compression": self.compression,
            # This format version uses RLE v2 for integer columns.
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_index_entry,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_tokens(
    docs: DataFrame,
    corpus_dir: str,
    encoding: Encoding,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize ``docs`` and write them to ``corpus_dir``, which must not already hold a corpus.

    Each shard is a range of document ids, sorted and encoded by one task. A manifest with one row
    per shard records its global token offset. The manifest is written last, so a partially written
    corpus cannot be read.

    Null or empty texts are stored as just the end-of-document token, and long texts are not
    truncated. Duplicate rows are kept; ties on id are broken by a hash of the text, and null ids
    sort first. Other columns are ignored. Empty input produces an empty corpus.
    """

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for block, token_ids, offsets in encoding.encode(batches):
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "shard_offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_list_array(offsets, token_ids),
                }
            )
            tokens_written += len(token_ids)

    (
        docs.select(
            col("doc_id").cast("long"), xxhash64("text").alias("version"), "text"
        )
        .repartitionByRange("doc_id", "version")
        .sortWithinPartitions("doc_id", "version")
        .mapInArrow(encode_shard, _ENCODED_SCHEMA)
        .withColumn("shard", spark_partition_id())
        .write.options(**layout.options())
        .orc(f"{corpus_dir}/shards")
    )
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    (
        _read_shards(docs.sparkSession, corpus_dir)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn(
            "shard_start", coalesce(F.sum("n_tokens").over(preceding_shards), lit(0))
        )
        .write.orc(f"{corpus_dir}/manifest")
    )


def read_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read a corpus as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes. The manifest, which holds twelve
    bytes per writer task, is broadcast to avoid a shuffle.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).orc(f"{corpus_dir}/manifest")
    start = (col("shard_start") + col("shard_offset")).alias("start")
    joined_df = _read_shards(spark, corpus_dir).join(broadcast(manifest), "shard")
    return joined_df.select("doc_id", start, "n_tokens", "ids")


def _read_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.schema(_STORED_SCHEMA).orc(f"{corpus_dir}/shards")
