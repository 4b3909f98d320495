"""An exact Jaccard self-join on word n-grams, using vertical partitioning (Rong et al., 2017).

N-grams are sorted by frequency. That order is partitioned into fragments, and each set into one
segment per fragment. The overlap of two sets is computed per fragment and then summed.
Three steps prune the candidate pairs without introducing false negatives:

1. Identical texts are deduplicated, and texts with too many unique shingles are filtered out.
2. The remaining texts are paired only if they share one of their rarest shingles.
3. Texts already known to be connected are not compared, unless all links are requested.

Shingles are compared by 64-bit hashes. Each step is materialized in the cluster's shared directory.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    nullif,
    percentile_approx,
    pmod,
    posexplode,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from tallyguard.llm.components import connected_components
from tallyguard.llm.expressions import NULL_ID_SENTINEL, document_key, text_or_empty
from tallyguard.llm.jaccard_candidates import (
    generate_cross_component_pairs,
    generate_pivot_pairs,
    prefix_postings,
)
from tallyguard.llm.runtime import prompt_shuffle_cleanup, ship_library
from tallyguard.llm.shingles import ShingleSimilarity
from tallyguard.llm.text import iter_blocks, to_list_array, lengths_to_offsets
from tallyguard.operators.joins import join_summary, prefilter_by_keys
from tallyguard.sources.scratch import MaterializedResult, Scratch, materialize

FRAGMENTS = 4
# A sketch holds size / divisor more shingles than a matching set could leave unshared.
_SKETCH_MARGIN_DIVISOR = 25
# Shingles are sampled with probability frequency / divisor to estimate the fragment boundaries.
_SAMPLING_DIVISOR = 64


class JaccardJoinResult(NamedTuple):
    """One ``members`` row per input row, and one ``links`` row per linked pair of distinct texts.

    A member has ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component),
    its text's ``digest`` and ``text_id``, and ``is_first``, which flags the component's canonical
    document. A link has the text ids ``a`` and ``b``, and their ``overlap`` and ``union`` sizes.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    all_links: bool = False,
    fragments: int = FRAGMENTS,
) -> JaccardJoinResult:
    """Cluster documents into connected components by Jaccard similarity.

    By default ``links`` holds enough links to connect every component. With ``all_links`` it holds
    every matching pair, and grows quadratically with the size of a near-duplicate cluster.

    Texts are not truncated, and the similarity threshold is inclusive. A null or wordless text
    forms its own component. Duplicate rows each get a member row. ``component_id`` is null
    only if every member's id is null. Other columns are ignored. Empty input yields empty output.
    """
    spark = docs.sparkSession
    ship_library(spark)
    keyed_docs = _with_id_and_digest(docs, "text")
    with Scratch(spark, "jaccard_work") as scratch, prompt_shuffle_cleanup(spark):
        with Scratch(spark, "jaccard_sketches") as sketch_scratch:
            sketches = sketch_scratch.save(_build_sketches(keyed_docs, similarity)).rows
            doc_metadata = scratch.save(sketches.select("id", "digest", "size")).rows
            distinct_texts = scratch.save(
                _prefilter_texts(sketches), contenders=count_if("may_link")
            )
        candidate_sets = _build_candidate_sets(keyed_docs, distinct_texts, similarity)
        sets = _segment_shingle_sets(candidate_sets, similarity, fragments, scratch)
        postings = prefix_postings(sets, similarity)

        links_scratch = Scratch(spark, "jaccard_links")
        link_results: list[MaterializedResult] = []
        components = None
        if not all_links:
            link_results.append(
                links_scratch.save(
                    _verify_candidate_pairs(
                        generate_pivot_pairs(postings), sets, similarity
                    )
                )
            )
            components = connected_components(
                link_results[0].rows, link_results[0].row_count, scratch
            )
        link_results.append(
            links_scratch.save(
                _verify_candidate_pairs(
                    generate_cross_component_pairs(postings, components),
                    sets,
                    similarity,
                )
            )
        )
        links = links_scratch.read_together(link_results)
        if components is None or link_results[-1].row_count:
            components = connected_components(
                links, sum(result.row_count for result in link_results), scratch
            )
        return JaccardJoinResult(
            materialize(
                _assign_components(doc_metadata, distinct_texts.rows, components),
                "members",
            ),
            links,
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` component, with all its columns.

    Rows with the same id and text are deduplicated. Texts without words match nothing and are kept.
    """
    members = jaccard_join(docs, similarity).members
    canonical_keys = members.filter("is_first").select(document_key()[0], "digest")
    return (
        _with_id_and_digest(docs, struct("*").alias("row"))
        .dropDuplicates(["id", "digest"])
        .join(canonical_keys, ["id", "digest"], "left_semi")
        .select("row.*")
    )


def _with_id_and_digest(docs: DataFrame, content: Column | str) -> DataFrame:
    digest = unhex(substring(sha2(text_or_empty(), 256), 1, 32))
    return docs.select(document_key()[0], digest.alias("digest"), content)


def _build_sketches(keyed_docs: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Compute each row's unique ``node``, set ``size``, and ``sketch`` of smallest shingle hashes.

    The sketch length is the maximum number of shingles a match can leave unshared, plus a margin.
    The sketches of two matching sets therefore overlap by at least the smaller set's margin
    (Wang et al., 2012), so at most ``most_private`` shingles can be unique to such a sketch.
    """

    def sketch_margin(size: int) -> int:
        return -(-size // _SKETCH_MARGIN_DIVISOR)

    def compute_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            sets = list(similarity.shingle_sets(block["text"]))
            sizes = np.array([len(shingles) for shingles in sets])
            min_overlaps = similarity.least_overlap(sizes)
            lengths = np.minimum(sizes - min_overlaps + sketch_margin(sizes), sizes)
            smallest_hashes = np.concatenate(
                [shingles[:length] for shingles, length in zip(sets, lengths)]
            )
            yield pa.record_batch(
                {
                    "id": block["id"],
                    "digest": block["digest"],
                    "size": sizes,
                    "most_private": lengths - sketch_margin(min_overlaps),
                    "sketch": to_list_array(
                        lengths_to_offsets(lengths), smallest_hashes
                    ),
                }
            )

    schema = "id long, digest binary, size long, most_private long, sketch array<long>"
    return keyed_docs.mapInArrow(compute_sketches, schema).withColumn(
        "node", monotonically_increasing_id()
    )


def _prefilter_texts(sketches: DataFrame) -> DataFrame:
    """Return the first row of each distinct text with words, plus a ``may_link`` candidate flag.

    A text is ruled out if too many of its sketch's shingles appear in no other row's sketch. The
    check needs only aggregations, so very frequent shingles do not cause skew.
    """
    unique_shingle_counts = (
        sketches.select("node", explode("sketch").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    return (
        sketches.filter("size > 0")
        .groupBy("digest", "most_private")
        .agg(F.min(struct("id", "node")).alias("first"))
        .select("digest", "most_private", "first.*")
        .join(unique_shingle_counts, "node", "left")
        .selectExpr(
            "digest", "id", "node", "coalesce(private, 0) <= most_private AS may_link"
        )
    )


def _build_candidate_sets(
    keyed_docs: DataFrame,
    distinct_texts: MaterializedResult,
    similarity: ShingleSimilarity,
) -> DataFrame:
    """Return ``node``, ``size`` and ``shingles`` for each text flagged ``may_link``."""

    def compute_shingle_sets(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            sets = list(similarity.shingle_sets(block["text"]))
            sizes = np.array([len(shingles) for shingles in sets])
            shingles = to_list_array(lengths_to_offsets(sizes), np.concatenate(sets))
            yield pa.record_batch(
                {"node": block["node"], "size": sizes, "shingles": shingles}
            )

    join_keys = ["id", "digest"]
    candidates = distinct_texts.rows.filter("may_link")
    return (
        prefilter_by_keys(
            keyed_docs, candidates, join_keys, distinct_texts.measures["contenders"]
        )
        .dropDuplicates(join_keys)
        .join(candidates, join_keys)
        .select("node", "text")
        .mapInArrow(compute_shingle_sets, "node long, size long, shingles array<long>")
    )


def _segment_shingle_sets(
    sets: DataFrame, similarity: ShingleSimilarity, fragments: int, scratch: Scratch
) -> DataFrame:
    """Split shared shingles into ordered ``segments``, dropping sets that share too few to match.

    A shingle's global rank is its document frequency, with its hash as a fractional tiebreaker.
    Fragment boundaries are quantiles of the ranks in a frequency-weighted sample, which balances
    the work across fragments.
    """
    count, shingle = col("count"), col("shingle")

    def global_rank(frequency: Column, shingle_hash: Column) -> Column:
        return frequency + shingle_hash / 2.0**64

    with Scratch(sets.sparkSession, "jaccard_order") as order_scratch:
        exploded_sets = order_scratch.save(sets).rows.withColumn(
            "shingle", explode("shingles")
        )
        sampled_rank = when(
            pmod(shingle, _SAMPLING_DIVISOR) < count, global_rank(count, shingle)
        )
        quantiles = [i / fragments for i in range(fragments)]
        shared_shingles = order_scratch.save(
            exploded_sets.groupBy("shingle").count().filter(count > 1),
            borders=percentile_approx(sampled_rank, quantiles, accuracy=100),
        )
        boundaries = [
            -math.inf,
            *(shared_shingles.measures["borders"] or [])[1:],
            math.inf,
        ]

        def build_segment(low: float, high: float) -> Column:
            def in_range(entry: Column) -> Column:
                rank = global_rank(entry["count"], entry["shingle"])
                return (low <= rank) & (rank < high)

            return F.filter("ordered", in_range)["shingle"]

        return scratch.save(
            exploded_sets.join(shared_shingles.rows, "shingle")
            .groupBy("node", "size")
            .agg(
                F.count("*").alias("shared"),
                sort_array(collect_list(struct(count, shingle))).alias("ordered"),
            )
            .filter(100 * col("shared") >= similarity.percent * col("size"))
            .withColumn(
                "segments", array(*starmap(build_segment, pairwise(boundaries)))
            )
            .drop("ordered")
        ).rows


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Sum each pair's overlap across fragments, and keep the pairs that meet the threshold."""
    segments = sets.select("node", posexplode("segments")).filter(F.size("col") > 0)
    return (
        pairs.join(segments.toDF("a", "fragment", "of_a"), "a")
        .join(segments.toDF("b", "fragment", "of_b"), ["b", "fragment"])
        .groupBy("a", "b", "sizes")
        .agg(F.sum(F.size(array_intersect("of_a", "of_b"))).alias("overlap"))
        .select("a", "b", "overlap", (col("sizes") - col("overlap")).alias("union"))
        .filter(100 * col("overlap") >= similarity.percent * col("union"))
    )


def _assign_components(
    doc_metadata: DataFrame, distinct_texts: DataFrame, components: DataFrame
) -> DataFrame:
    doc_key = struct("id", "digest")
    labelled_texts = distinct_texts.join(components, "node", "left").select(
        "digest",
        col("node").alias("text_id"),
        doc_key.alias("own"),
        coalesce("component", "node").alias("component"),
    )
    canonical_by_component = labelled_texts.groupBy("component").agg(
        F.min("own").alias("first")
    )
    canonical_by_digest = join_summary(
        labelled_texts, canonical_by_component, ["component"]
    ).select("digest", "text_id", "first")
    canonical_key = coalesce("first", doc_key)
    return join_summary(doc_metadata, canonical_by_digest, ["digest"], "left").select(
        nullif("id", lit(NULL_ID_SENTINEL)).alias("doc_id"),
        col("size").alias("n_shingles"),
        nullif(canonical_key["id"], lit(NULL_ID_SENTINEL)).alias("component_id"),
        "digest",
        "text_id",
        (canonical_key == doc_key).alias("is_first"),
    )
