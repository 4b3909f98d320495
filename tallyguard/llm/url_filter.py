"""Classify pages by URL using explicit rules, falling back to a model when no rule matches.

The model is a logistic regression on hashed character n-grams of the host and path. It is trained
on a bounded set of labeled URLs and applied as one SQL expression, so scoring needs no shuffle.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    flatten,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract,
    split,
    sqrt,
    transform,
    translate,
    when,
    xxhash64,
)

from tallyguard.llm.expressions import array_literal, index_range, let

NGRAM_SIZES = (3, 4, 5)
NUM_BUCKETS = 1 << 15
MAX_EXAMPLES = 20_000


class UrlRule(NamedTuple):
    """An allow or block rule for a path prefix on a lowercase host and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression with one weight per hash bucket, over L2-normalized feature vectors."""

    weights: tuple[float, ...]
    bias: float

    def block_probability(self, host: Column, path: Column) -> Column:
        weights = array_literal(self.weights, "array<double>")

        def compute_logit(buckets: Column) -> Column:
            weight_sum = aggregate(
                buckets, lit(0.0), lambda acc, bucket: acc + weights[bucket]
            )
            return self.bias + weight_sum / sqrt(greatest(F.size(buckets), lit(1)))

        return 1 / (1 + exp(-let(_ngram_buckets(host, path), compute_logit)))


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path, without query or fragment. Both are empty if ``://`` is absent."""
    pattern = r"://([^/?#]*)([^?#]*)"
    host, path = (
        regexp_extract(coalesce(url, lit("")), pattern, group) for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` for each ``url``.

    The longest matching rule applies, with ties broken by list order. If none matches, ``rule`` is
    null and the URL is blocked when its probability exceeds ``threshold``. URLs are not truncated.
    Null or malformed URLs get an empty host and path and the model's prior probability. All rows
    are kept, and existing columns with these five names are replaced.
    """
    host, path = parse_host_and_path(col("url"))
    parsed_df = pages.withColumns({"host": host, "path": path})
    host, path = col("host"), col("path")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))

    def get_matching_rule_field(field: str, default: Column) -> Column:
        cases = (
            when(rule.fits(host, path), getattr(rule, field)) for rule in sorted_rules
        )
        return coalesce(*cases, default)

    scored_df = parsed_df.withColumns(
        {
            "rule": get_matching_rule_field("name", lit(None).cast("string")),
            "block_probability": model.block_probability(host, path),
        }
    )
    model_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return scored_df.withColumn(
        "verdict", get_matching_rule_field("verdict", model_verdict)
    )


def train_url_model(
    labeled_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    prior: float = 0.1,
    l2_penalty: float = 1e-4,
    num_steps: int = 400,
) -> UrlModel:
    """Fit the model to ``url`` and ``blocked`` (0 or 1) by Nesterov accelerated gradient descent.

    A small training set does not reflect a crawl's class balance, so the bias is fixed: a URL with
    no known n-grams gets probability ``prior``, as does every URL if the training set is empty.
    Rows with nulls and duplicate rows are dropped. Larger inputs are sampled by hash down to
    ``max_examples`` rows.
    """
    examples = (
        labeled_df.select("url", col("blocked").cast("int"))
        .dropna()
        .distinct()
        .orderBy(xxhash64("url"), "url", "blocked")
        .limit(max_examples)
        .select(
            _ngram_buckets(*parse_host_and_path(col("url"))).alias("buckets"), "blocked"
        )
        .collect()
    )
    sizes = np.array([len(row.buckets) for row in examples], np.int64)
    row_indices = np.repeat(np.arange(len(examples)), sizes)
    buckets = np.array([bucket for row in examples for bucket in row.buckets], np.int64)
    values = sizes[row_indices] ** -0.5
    labels = np.array([row.blocked for row in examples])
    bias = math.log(prior / (1 - prior))

    weights = lookahead = np.zeros(NUM_BUCKETS)
    for step in range(num_steps):
        logits = bias + np.bincount(
            row_indices, values * lookahead[buckets], len(examples)
        )
        errors = (1 / (1 + np.exp(-logits)) - labels) / len(examples)
        gradient = (
            np.bincount(buckets, values * errors[row_indices], NUM_BUCKETS)
            + l2_penalty * lookahead
        )
        # Feature vectors have unit norm, so the curvature of the log loss is at most 0.25.
        prev_weights = weights
        weights = lookahead - gradient / (0.25 + l2_penalty)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return UrlModel(tuple(weights.round(6).tolist()), bias)


def _ngram_buckets(host: Column, path: Column) -> Column:
    """Return the distinct hash buckets of all n-grams. Host and path share one feature space."""

    def hash_url_part(chars: Column) -> Column:
        def hash_ngrams(size: int) -> Column:
            def hash_ngram_at(start: Column) -> Column:
                return pmod(
                    F.hash(*(chars[start + i] for i in range(size))), NUM_BUCKETS
                )

            return transform(index_range(F.size(chars) - size + 1), hash_ngram_at)

        return concat(*map(hash_ngrams, NGRAM_SIZES))

    parts = array(split(concat(lit("."), host), ""), split(lower(path), ""))
    return array_distinct(flatten(transform(parts, hash_url_part)))
