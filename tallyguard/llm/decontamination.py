"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Each corpus passage is compared with the benchmark passages in a low-dimensional space. Where cosine
similarity is high, the surrounding words are verified against the whole item, using their longest
common subsequence and the presence of the item's answer. A short quotation may be too small a part
of a passage to give high similarity, so quotations are also found by exact n-gram matching.

The corpus is read twice and never shuffled: once to store the passage terms used to fit the space,
and once to search. The benchmark is broadcast in bounded-size blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    concat_ws,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from tallyguard.llm.latent_space import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    fit_latent_space,
    compute_idf,
    extract_passage_terms,
    hashes_to_term_ids,
)
from tallyguard.llm.quotations import NgramIndex
from tallyguard.llm.text import map_blocks
from tallyguard.sources.scratch import Scratch, materialize

# Minimum item length needed to rule out chance matches. For an item with no answer, this many
# trailing words are used as the answer.
MIN_ITEM_WORDS = 4
# Items shorter than this must match verbatim.
MIN_PARAPHRASE_WORDS = 10

_LEAKS_SCHEMA = (
    "array<struct<item_id: long, overlap: double, cosine: double, has_answer: boolean>>"
)
_LEAK_ARROW_TYPES = (pa.int64(), pa.float64(), pa.float64(), pa.bool_())
_COSINE_BATCH_SIZE = 1 << 18
_QUERY_BATCH_SIZE = 12_500


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for fitting the latent space, retrieving candidates and verifying leaks.

    The space has ``rank`` dimensions and is fitted to the benchmark and the full corpus, weighted
    equally. ``min_cosine`` is the candidate threshold for a full-length item passage; shorter
    passages use a lower one. A candidate is a leak if it covers ``min_weight`` of the item's TF-IDF
    weight, which stop words alone cannot reach, and contains either ``min_overlap`` of its words in
    order, or ``min_overlap_with_answer`` plus the answer. An exact match of ``min_quoted_words``
    consecutive words is a leak regardless of overlap or cosine similarity.
    """

    rank: int = 96
    min_cosine: float = 0.35
    min_weight: float = 0.4
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_quoted_words: int = 13
    benchmark_block_bytes: int = 8 << 20


class Leak(NamedTuple):
    item_id: int | None
    overlap: float
    cosine: float
    has_answer: bool


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add a ``leaks`` column listing the ``benchmark`` items in each text, sorted by ``item_id``.

    The benchmark has ``item_id``, ``text`` and an optional ``answer``. Each leak reports ``cosine``
    at the match, ``overlap`` (longest common subsequence over item length) and ``has_answer``.

    Texts are searched in full. Null or empty texts and items under four words never match.
    Duplicate items are each reported, and identical texts get identical results. All rows and
    columns are preserved, except that an existing ``leaks`` column is replaced. An empty benchmark
    produces no leaks.
    """
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    )
    item_bytes = items.agg(
        F.sum(octet_length(concat_ws("", "text", "answer")))
    ).first()[0]
    num_blocks = math.ceil((item_bytes or 0) / config.benchmark_block_bytes)

    result = docs.withColumn("leaks", array().cast(_LEAKS_SCHEMA))
    with Scratch(docs.sparkSession, "leak_work") as scratch:
        terms = scratch.save(extract_passage_terms(docs.select("text"))).rows
        idf, passage_count = compute_idf(terms)
        corpus = terms.withColumn("weight", lit(1 / max(passage_count, 1)))
        for block_id in range(num_blocks):
            if block_id:
                # Materialize so that no job needs more than one benchmark block in memory.
                result = materialize(result, "searched_documents")
            block = items.filter(
                pmod(xxhash64("item_id", "text"), num_blocks) == block_id
            )
            index = index_benchmark(block.distinct(), corpus, idf, config)
            result = result.withColumn(
                "leaks", concat("leaks", _build_leaks_column(docs, index))
            )
    return result.withColumn("leaks", sort_array("leaks"))


def index_benchmark(
    items: DataFrame, corpus: DataFrame, idf: np.ndarray, config: LeakSearchConfig
) -> BenchmarkIndex:
    """Fit a latent space to a bounded block of items and the full corpus, then index the items.

    The items are included in the fit so the space retains the rare words that distinguish them.
    """
    item_table = items.toArrow().sort_by(
        [(name, "ascending") for name in items.columns]
    )
    passages, answers = (
        Passages(item_table[name].combine_chunks()) for name in ("text", "answer")
    )
    weighted_items = items.select(
        "text", lit(1 / max(len(passages), 1)).alias("weight")
    )
    with Scratch(items.sparkSession, "benchmark_terms") as scratch:
        # Extracting terms and multiplying in one task would leave a second Python worker running.
        item_terms = scratch.save(extract_passage_terms(weighted_items)).rows
        space = fit_latent_space(
            extract_passage_terms(corpus).unionByName(item_terms), idf, config.rank
        )
    return BenchmarkIndex(
        item_table["item_id"].to_pylist(), passages, answers, space, config
    )


class BenchmarkIndex:
    """A search index over one benchmark block, used by tasks to find leaks in texts."""

    def __init__(
        self,
        item_ids: Sequence[int | None],
        items: Passages,
        answers: Passages,
        space: LatentSpace,
        config: LeakSearchConfig,
    ) -> None:
        self._item_ids = item_ids
        self.items = items
        self._answers = answers
        self._space, self._search = space, config
        batches = [batch for _, batch in space.project(items, _QUERY_BATCH_SIZE)]
        queries = np.concatenate([space.basis[:0], *batches])
        # As in standard LSI fold-in, divide both sides' coordinates by the singular values so the
        # few stop-word directions do not dominate. The projection retains only part of a query, so
        # scale each query to a self-similarity of 1; its dot product with a passage then estimates
        # their cosine similarity in the full space.
        squared_singular_values = np.square(space.singular_values)
        folded = queries / np.maximum(
            squared_singular_values, 1e-6 * squared_singular_values.max() + 1e-12
        )
        self_similarities = np.maximum((folded * queries).sum(axis=1), 1e-6)
        self._queries = np.ascontiguousarray(folded.T / self_similarities)
        fill_ratios = np.count_nonzero(items.terms, axis=1) / PASSAGE_WORDS
        self._min_cosines = (config.min_cosine * np.sqrt(fill_ratios)).astype(
            np.float32
        )
        self._min_cosines[np.diff(items.offsets)[items.owners] < MIN_ITEM_WORDS] = (
            np.inf
        )
        self._quotations = NgramIndex(items, config.min_quoted_words, MIN_ITEM_WORDS)

    def candidates(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        """Yield (passage, item passage, cosine) for each pair that meets the cosine threshold."""
        batch_size = max(_COSINE_BATCH_SIZE // max(len(self.items), 256), 64)
        for batch_start, vectors in self._space.project(passages, batch_size):
            cosines = vectors @ self._queries
            for flat_index in np.flatnonzero(cosines >= self._min_cosines).tolist():
                row, query = divmod(flat_index, len(self.items))
                yield batch_start + row, query, min(float(cosines[row, query]), 1.0)

    def quoted_places(self, passages: Passages) -> dict[tuple[int, int, int], float]:
        """Return each exact match's cosine, keyed by (text, item, item's word offset in text)."""
        matches = np.fromiter(self._quotations.found_in(passages), (np.int64, 4))
        texts, text_offsets, items, item_offsets = matches.T
        rows = passages.around(texts, text_offsets)
        queries = self.items.around(items, item_offsets)
        locations = zip(
            texts.tolist(), items.tolist(), (text_offsets - item_offsets).tolist()
        )
        return {
            location: self._cosine(passages.terms[row], query)
            for location, row, query in zip(locations, rows, queries)
        }

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return each text's best match for every benchmark item it contains."""
        passages = Passages(texts)
        cosine_by_location = self.quoted_places(passages)
        for passage, query, cosine in self.candidates(passages):
            start = passages.starts[passage] - self.items.starts[query]
            location = (
                int(passages.owners[passage]),
                int(self.items.owners[query]),
                int(start),
            )
            cosine_by_location[location] = max(
                cosine, cosine_by_location.get(location, 0)
            )

        best_matches: list[dict[int, Leak]] = [{} for _ in range(len(texts))]
        for (text, item, start), cosine in cosine_by_location.items():
            end = start + len(self.items.words_of(item)) + PASSAGE_WORDS
            context = passages.words_of(text)[
                max(start - PASSAGE_WORDS, 0) : end
            ].tolist()
            if leak := self._verify(item, context, cosine):
                best_matches[text][item] = max(leak, best_matches[text].get(item, leak))
        rows = [list(leaks.values()) for leaks in best_matches]
        return pa.array(rows, pa.list_(pa.struct(zip(Leak._fields, _LEAK_ARROW_TYPES))))

    def _cosine(self, terms: np.ndarray, query: int) -> float:
        weights = self._space.idf[terms]
        vector = weights @ self._space.basis[terms] / np.linalg.norm(weights)
        return min(float(vector @ self._queries[:, query]), 1.0)

    def _verify(self, item: int, context: list[int], cosine: float) -> Leak | None:
        config = self._search
        hashes = self.items.words_of(item)
        words = hashes.tolist()
        context_words = set(context)
        is_present = [word in context_words for word in words]
        ngram_size = min(config.min_quoted_words, len(words))
        is_quoted = sum(is_present) >= ngram_size and not _runs(
            words, ngram_size
        ).isdisjoint(_runs(context, ngram_size))
        weights = np.square(self._space.idf[hashes_to_term_ids(hashes)])
        meets_min_weight = weights @ is_present >= config.min_weight * weights.sum()
        if not (is_quoted or meets_min_weight and len(words) >= MIN_PARAPHRASE_WORDS):
            return None

        answer = self._answers.words_of(item).tolist() or words[-MIN_ITEM_WORDS:]
        has_answer = tuple(answer) in _runs(context, len(answer))
        overlap = longest_common_subsequence(words, context) / len(words)
        min_overlap = (
            config.min_overlap_with_answer if has_answer else config.min_overlap
        )
        leak = Leak(self._item_ids[item], overlap, round(cosine, 3), has_answer)
        return leak if is_quoted or overlap >= min_overlap else None


def longest_common_subsequence(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the LCS length, bit-packing each DP table column into one integer (Hyyrö, 2004)."""
    match_masks: dict[int, int] = {}
    for position, word in enumerate(first):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    column = all_ones = (1 << len(first)) - 1
    for word in second:
        if matched := column & match_masks.get(word, 0):
            column = ((column + matched) | (column - matched)) & all_ones
    return len(first) - column.bit_count()


def _runs(words: list[int], length: int) -> set[tuple[int, ...]]:
    return set(zip(*(words[start:] for start in range(length))))


def _build_leaks_column(docs: DataFrame, index: BenchmarkIndex) -> Column:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    @arrow_udf(_LEAKS_SCHEMA)
    def find_leaks_udf(texts: pa.Array) -> pa.Array:
        return map_blocks(texts, broadcast_index.value.leaks)

    return find_leaks_udf("text")
