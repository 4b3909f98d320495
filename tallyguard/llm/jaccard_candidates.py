"""Candidate pair generation for the Jaccard join by prefix filtering, with no false negatives.

Under a global shingle order, two matching sets share a shingle in their prefixes (Chaudhuri et al.,
2006). Rare shingles sort first, so common boilerplate does not generate candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    flatten,
    get,
    lit,
    min_by,
    nullif,
    pmod,
    posexplode_outer,
    sequence,
    struct,
    xxhash64,
)

from tallyguard.functions.columns import integer_divide
from tallyguard.llm.shingles import ShingleSimilarity
from tallyguard.operators.joins import join_summary

# Longer posting lists are split into blocks of about this size and joined in separate tasks.
POSTINGS_PER_BLOCK = 256


def prefix_postings(sets: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Return a ``posting`` for each shared shingle in each set's prefix.

    ``segments`` holds a set's shared shingles in order; ``size`` also counts the shingles unique
    to the set, which sort first. A posting contains the set's ``oddness`` (its proportion of unique
    shingles), ``node`` and ``size``, the ``previous`` shared shingle, and ``reach``: the size of
    the largest set it can still match if the two have no earlier shingle in common.
    """
    percent = similarity.percent
    size = col("size")
    shared = col("shared")
    prefix_length = shared - integer_divide(size * percent + 99, 100) + 1
    max_match_size = (
        integer_divide((shared - col("position")) * (100 + percent), percent) - size
    )
    posting = struct(
        integer_divide(1000 * (size - shared), size).alias("oddness"),
        "node",
        "size",
        max_match_size.alias("reach"),
        get("prefix", col("position") - 1).alias("previous"),
    )
    return (
        sets.withColumn(
            "prefix", F.slice(flatten("segments"), 1, prefix_length.cast("int"))
        )
        .select("*", posexplode_outer("prefix").alias("position", "shingle"))
        .select("shingle", posting.alias("posting"))
    )


def generate_pivot_pairs(postings: DataFrame) -> DataFrame:
    """Pair each posting with its shingle's pivot, the posting with the lowest ``oddness``.

    This small set of pairs is enough to connect most of a near-duplicate cluster.
    """
    pivots = (
        postings.groupBy("shingle")
        .agg(F.min("posting").alias("other"), count("*").alias("postings"))
        .filter("postings > 1")
    )
    return _filter_candidate_pairs(join_summary(postings, pivots, ["shingle"]))


def generate_cross_component_pairs(
    postings: DataFrame, components: DataFrame | None = None
) -> DataFrame:
    """Return all candidate pairs except those within one of the known ``components``.

    A shingle's ``home`` is its pivot's component. Only postings outside that component are on the
    probe side of the join, which avoids pairwise comparisons within a large cluster.
    """
    labelled = postings.withColumn("node", col("posting.node"))
    if components is None:
        labelled = labelled.withColumn("component", col("node"))
    else:
        with_components = labelled.join(components, "node", "left")
        labelled = with_components.withColumn(
            "component", coalesce("component", "node")
        )
    cross_component_shingles = (
        labelled.groupBy("shingle")
        .agg(
            min_by("component", "posting").alias("home"),
            (F.min("component") < F.max("component")).alias("is_divided"),
            F.min("posting.size").alias("least_size"),
            F.max("posting.reach").alias("widest_reach"),
            ceil(count("*") / POSTINGS_PER_BLOCK).alias("blocks"),
        )
        .filter("is_divided")
    )
    eligible_postings = join_summary(
        labelled, cross_component_shingles, ["shingle"]
    ).filter("least_size <= posting.reach AND posting.size <= widest_reach")
    probe_postings = eligible_postings.filter("component != home").select(
        "shingle",
        explode(sequence(lit(0), col("blocks") - 1)).alias("block"),
        "posting",
        "component",
    )
    salted_postings = eligible_postings.select(
        "shingle",
        pmod(xxhash64("node"), "blocks").alias("block"),
        col("posting").alias("other"),
        nullif("component", "home").alias("other_component"),
    )
    # Two postings outside the pivot's component join in both directions; component order keeps one.
    posting_pairs = probe_postings.join(salted_postings, ["shingle", "block"])
    return _filter_candidate_pairs(
        posting_pairs.filter("other_component IS NULL OR component < other_component")
    )


def _filter_candidate_pairs(posting_pairs: DataFrame) -> DataFrame:
    """Return the pairs ``a``, ``b`` that could match with this as their first common shingle."""

    def within_size_bound(left: str, right: str) -> Column:
        return col(f"{right}.size") <= col(f"{left}.reach")

    already_paired = coalesce(
        col("posting.previous") == col("other.previous"), lit(False)
    )
    return (
        posting_pairs.filter(
            within_size_bound("posting", "other")
            & within_size_bound("other", "posting")
            & ~already_paired
        )
        .selectExpr(
            "greatest(posting, other).node AS a",
            "least(posting, other).node AS b",
            "posting.size + other.size AS sizes",
        )
        .filter("a != b")
        .distinct()
    )
