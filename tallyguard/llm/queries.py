"""Predefined corpus queries, each applying one operator to a full table in ``data_dir``."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tallyguard.llm.decontamination import find_leaks
from tallyguard.llm.jaccard_join import jaccard_join
from tallyguard.llm.line_dedup import remove_repeated_line_chunks
from tallyguard.llm.packing import tokenize_and_split, pack_pieces
from tallyguard.llm.quality_ranker import (
    QualityRanker,
    flag_low_scores,
    score_documents,
    train_from_labels,
)
from tallyguard.llm.quality_votes import classify_by_votes
from tallyguard.llm.secret_scan import (
    ENTROPY_KIND,
    KNOWN_SECRET_PATTERNS,
    SecretScanConfig,
    find_secrets,
)
from tallyguard.llm.shingles import ShingleSimilarity
from tallyguard.llm.substring_dedup import remove_repeated_passages
from tallyguard.llm.token_store import read_tokens, write_tokens
from tallyguard.llm.tokens import Encoding, crc32_checksums, tokenizer_path
from tallyguard.llm.url_filter import UrlRule, classify_urls, train_url_model
from tallyguard.sources.inputs import read_input
from tallyguard.sources.scratch import Scratch, materialize

VOCABULARY_FILE = "word_bpe_49k.json"
STORED_EOS_ID = 2
PACKED_EOS_ID = 0
# Documents scoring at or above this threshold count as good. One label in NUM_FOLDS is held out.
QUALITY_THRESHOLD = 0.3
NUM_FOLDS = 5
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with known-pattern counts and a digest.

    An assignment's span covers both keyword and value. The digest of the known-pattern matches
    allows two scans to be compared without revealing secret locations.
    """

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_secrets(kind: str) -> Column:
        return size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long")

    pattern_spans = F.filter("secrets", lambda span: span["kind"] != ENTROPY_KIND)
    return find_secrets(
        _read_documents(spark, data_dir), SecretScanConfig(whole_matches=True)
    ).select(
        "doc_id",
        *(
            count_secrets(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in KNOWN_SECRET_PATTERNS
        ),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the corpus as ORC token files and read back token offsets, counts and checksums.

    ``folder`` defaults to a scratch directory on the cluster's shared storage.
    """

    def with_checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", crc32_checksums(batch["ids"])
            )

    folder = folder or Scratch(spark, "token_ids").path
    encoding = Encoding.from_file(spark, tokenizer_path(VOCABULARY_FILE), STORED_EOS_ID)
    write_tokens(_read_documents(spark, data_dir), folder, encoding)
    return read_tokens(spark, folder).mapInArrow(
        with_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Classify each page's URL as allowed or blocked, reporting the rule unless the model decided.

    The model is trained on the ``url`` and ``blocked`` columns of ``labelled``, which defaults to
    the ``labelled_urls`` table.
    """
    if labelled is None:
        labelled = read_input(spark, data_dir, "labelled_urls")
    pages = read_input(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(pages, train_url_model(labelled), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good and whether it is in the rejected quantile.

    Labels of ``held_out`` documents are excluded from training, so they can be used for evaluation.
    """
    scored = score_documents(
        _read_documents(spark, data_dir), train_quality_ranker(spark, data_dir)
    )
    materialized = materialize(scored.select("doc_id", "score"), "quality_scores")
    return flag_low_scores(materialized, safe_from=QUALITY_THRESHOLD).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        "rejected",
    )


def train_quality_ranker(spark: SparkSession, data_dir: str) -> QualityRanker:
    """Train the quality ranker on the labelled documents that are not held out."""
    labels = read_input(spark, data_dir, "labels").filter(~_is_held_out())
    return train_from_labels(_read_documents(spark, data_dir), labels)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and report the removed spans per text."""
    return remove_repeated_passages(_read_documents(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks that occur earlier in the corpus and report the count per text."""
    return remove_repeated_line_chunks(_read_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs with four-word shingle Jaccard similarity >= 0.85."""
    joined = jaccard_join(
        _read_documents(spark, data_dir), ShingleSimilarity(words=4, percent=85)
    )
    return joined.members.select("doc_id", "n_shingles", "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain verbatim or paraphrased benchmark items and list the matches."""
    with_leaks = find_leaks(
        _read_documents(spark, data_dir), read_input(spark, data_dir, "benchmark")
    )
    return with_leaks.select(
        "doc_id", (size("leaks") > 0).alias("contaminated"), "leaks"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2048-token training sequences."""
    pieces = tokenize_and_split(
        _read_documents(spark, data_dir), packing_encoding(spark), keep_ids=False
    )
    return pack_pieces(pieces)


def packing_encoding(spark: SparkSession) -> Encoding:
    """Load the encoding (vocabulary and EOS id) used for training sequences."""
    return Encoding.from_file(spark, tokenizer_path(VOCABULARY_FILE), PACKED_EOS_ID)


def voted_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents to keep based on the weighted votes of the quality rules.

    Texts with fewer than 20 words, or over 30% of words in repeated n-grams, are always rejected.
    """
    word_count = col("n_words")
    base_failed = (word_count < 20) | (100 * col("n_repeat_words") > 30 * word_count)
    return classify_by_votes(_read_documents(spark, data_dir)).rows.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & col("accepted")).alias("kept"),
        "quality_probability",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "documents").select("doc_id", "text")
