"""Learn document quality from pairwise preferences with the Bradley-Terry model (1952).

A document's strength is a weighted sum of its text features, and the probability that it is
preferred to another is the sigmoid of their difference. The weights are fitted on a bounded sample
of pairs; scoring and the rejection quantile use all documents.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    explode,
    floor,
    xxhash64,
)

from tallyguard.llm.runtime import ship_library
from tallyguard.llm.text import (
    byte_lookup_table,
    to_list_array,
    map_blocks,
    splitmix64_mix,
    utf8_bytes,
    word_hashes,
)

MAX_EXAMPLES = 20_000
SCORE_BINS = 10_000

# Byte classes whose relative frequencies are features. Each punctuation mark has its own class.
_BYTE_CLASSES = np.column_stack(
    [
        byte_lookup_table(members)
        for members in (
            string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
            string.ascii_uppercase.encode(),
            string.digits.encode(),
            b" \t",
            b"\n",
            *(char.encode() for char in string.punctuation),
        )
    ]
).astype(float)
_NUM_WORD_FEATURES = 6
NUM_FEATURES = _BYTE_CLASSES.shape[1] + _NUM_WORD_FEATURES


@dataclass(frozen=True)
class QualityRanker:
    """Linear model that scores texts between 0 and 1, where higher means better quality."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(
                (extract_text_features(texts) * self.weights).sum(axis=1) + self.bias
            )
        )


def train_from_preferences(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_EXAMPLES
) -> QualityRanker:
    """Train a ranker on ``winner_id`` and ``loser_id`` pairs.

    A score is the probability of being preferred to the average text. At most ``max_pairs`` pairs
    are sampled by hash. Pairs with a null or unknown id are ignored. With no pairs, every score
    is 0.5.
    """
    id_cols = ["winner_id", "loser_id"]
    valid_pairs = preferences.select(*id_cols).dropna()
    sampled = valid_pairs.orderBy(xxhash64(*id_cols), *id_cols).limit(max_pairs)
    doc_ids = sampled.select(explode(array(*id_cols)).alias("doc_id")).distinct()
    examples, features = _collect_with_features(docs, doc_ids)
    row_idx = {doc_id: row for row, doc_id in enumerate(examples["doc_id"].to_pylist())}
    pairs = [
        (row_idx[a], row_idx[b])
        for a, b in sampled.collect()
        if a in row_idx and b in row_idx
    ]
    weights = _fit_bradley_terry(features, *np.array(pairs, np.int64).reshape(-1, 2).T)
    return QualityRanker(
        weights, -float((features @ weights).sum()) / max(len(features), 1)
    )


def train_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_EXAMPLES,
    pairs_per_doc: int = 4,
) -> QualityRanker:
    """Train a ranker on ``doc_id`` and ``quality``, treating label 1 as preferred to label 0.

    Each document is paired with at least ``pairs_per_doc`` random documents of the other class.
    Platt scaling (1999) then calibrates the scores to the probability of label 1.

    At most ``max_labels`` labels are sampled by hash. Null labels and null or unknown ids are
    ignored. With fewer than two classes, every score is the smoothed positive rate.
    """
    sampled = (
        labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .orderBy(xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_labels)
    )
    examples, features = _collect_with_features(docs, sampled)
    is_positive = examples["quality"].to_numpy() == 1
    pos = np.flatnonzero(is_positive)
    neg = np.flatnonzero(~is_positive)
    num_pairs = pairs_per_doc * max(len(pos), len(neg)) if len(pos) and len(neg) else 0
    shuffle = np.random.default_rng(0).permutation
    weights = _fit_bradley_terry(
        features, np.resize(pos, num_pairs), shuffle(np.resize(neg, num_pairs))
    )

    targets = np.where(is_positive, (len(pos) + 1) / (len(pos) + 2), 1 / (len(neg) + 2))
    strengths = np.column_stack([features @ weights, np.ones(len(features))])
    slope, bias = _fit_logistic(strengths, targets, ridge=1e-6)
    return QualityRanker(slope * weights, float(bias))


def score_documents(docs: DataFrame, ranker: QualityRanker) -> DataFrame:
    """Add a ``score`` column computed only from the full text. Null text is scored as empty.

    All rows, including duplicates, and all columns are preserved. Any existing ``score`` is
    overwritten.
    """
    ship_library(docs.sparkSession)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return map_blocks(texts, ranker.scores)

    return docs.withColumn("score", score("text"))


def flag_low_scores(
    scored: DataFrame, quantile: float | None = None, safe_from: float = 1.0
) -> DataFrame:
    """Add a ``rejected`` flag for rows at or below a score quantile.

    The quantile defaults to the expected fraction of bad documents implied by the scores. The
    cutoff has a resolution of 0.0001, and all ties at the cutoff are rejected. Scores of at least
    ``safe_from`` are never rejected, so a clean corpus is left intact. Empty input returns no rows.

    Computing the quantile takes an extra pass. Materialize the scores first to avoid recomputation.
    """
    score = col("score")
    histogram = scored.groupBy(floor(score * SCORE_BINS)).agg(
        F.count("*"), F.sum(1 - score)
    )
    bins = sorted(histogram.collect())
    cum_counts = np.cumsum([0, *(count for _, count, _ in bins)])
    target_count = (
        sum(bad for *_, bad in bins) if quantile is None else quantile * cum_counts[-1]
    )
    cutoff = [0, *(bin_idx + 1 for bin_idx, *_ in bins)][
        np.searchsorted(cum_counts, target_count)
    ]
    return scored.withColumn(
        "rejected", score * SCORE_BINS < min(cutoff, safe_from * SCORE_BINS)
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: byte class frequencies, repetition and length.

    Frequencies are square-rooted so that even a small fraction of a rare class has an effect.
    """
    data, byte_offsets = utf8_bytes(texts)
    hashes, word_offsets = word_hashes(texts)
    byte_counts = np.zeros((len(texts), 256))
    repeat_counts = np.zeros((len(texts), _NUM_WORD_FEATURES - 2))
    for row, (start, end) in enumerate(pairwise(byte_offsets)):
        byte_counts[row] = np.bincount(data[start:end], minlength=256)
    trigrams = splitmix64_mix(splitmix64_mix(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
    for row, (start, end) in enumerate(pairwise(word_offsets)):
        words = hashes[start:end]
        _, word_freqs = np.unique(words, return_counts=True)
        sorted_trigrams = np.sort(trigrams[start : max(start, end - 2)])
        repeat_counts[row] = (
            len(words) - len(word_freqs),
            word_freqs.max(initial=1) - 1,
            np.count_nonzero(words[1:] == words[:-1]),
            np.count_nonzero(sorted_trigrams[1:] == sorted_trigrams[:-1]),
        )
    sizes = np.diff(byte_offsets)[:, None]
    word_counts = np.diff(word_offsets)[:, None]
    return np.hstack(
        [
            np.sqrt(byte_counts @ _BYTE_CLASSES / np.maximum(sizes, 1)),
            repeat_counts / np.maximum(word_counts, 1),
            np.log1p(word_counts),
            np.log1p(sizes / np.maximum(word_counts, 1)),
        ]
    )


def _collect_with_features(
    docs: DataFrame, sample: DataFrame
) -> tuple[pa.Table, np.ndarray]:
    """Join a bounded sample to ``docs`` on ``doc_id`` and collect its rows and feature matrix."""
    ship_library(docs.sparkSession)

    @arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        def featurize_block(block: pa.Array) -> pa.Array:
            return to_list_array(
                np.arange(len(block) + 1) * NUM_FEATURES,
                extract_text_features(block).ravel(),
            )

        return map_blocks(texts, featurize_block)

    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select(*sample.columns, featurize("text").alias("features"))
        # Keep one feature vector per duplicated id so the collected result stays bounded.
        .groupBy(*sample.columns)
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by([(name, "ascending") for name in sample.columns])
    )
    matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    return examples, matrix


def _fit_bradley_terry(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> np.ndarray:
    """Fit weights that minimize logistic loss on winner-minus-loser feature differences."""
    if not len(winners):
        return np.zeros(NUM_FEATURES)
    scale = np.maximum(features.std(axis=0), 0.01)
    differences = (features[winners] - features[losers]) / scale
    ridge = len(winners) ** 0.5 / 10
    return _fit_logistic(differences, np.ones(len(winners)), ridge) / scale


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + ridge * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, features.T @ (probs - targets) + ridge * weights
        )
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-7:
            break
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
