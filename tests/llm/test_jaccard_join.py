"""Test the Jaccard join and its connected components against an all-pairs comparison."""

import random
import string
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tallyguard.llm import jaccard_candidates
from tallyguard.llm.components import connected_components
from tallyguard.llm.jaccard_join import jaccard_join
from tallyguard.llm.shingles import ShingleSimilarity
from tallyguard.operators import joins
from tallyguard.sources.scratch import Scratch
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
    table,
    words_of,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text, size):
    words = words_of((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def find_similar_pairs(rows, similarity):
    shingle_sets = [get_shingles(text, similarity.words) for _, text in rows]
    return [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= similarity.percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def compute_expected_members(rows, similarity):
    components = find_connected_components(
        range(len(rows)), find_similar_pairs(rows, similarity)
    )
    return Counter(
        (
            doc_id,
            len(get_shingles(text, similarity.words)),
            min(
                {rows[member][0] for member in components[index]} - {None}, default=None
            ),
        )
        for index, (doc_id, text) in enumerate(rows)
    )


def make_similarity_edge_cases():
    """Build a dense near-threshold cluster, a transitive chain, repetitive texts and edge cases."""
    rng = random.Random(0)
    chain_words = generate_text("chain", 400).split()
    texts = [
        replace_random_words(generate_text("base", 150), n, n % 5 / 100)
        for n in range(150)
    ]
    texts += [" ".join(chain_words[i : i + 100 + i % 9]) for i in range(0, 300, 4)]
    texts += [" ".join(rng.choices("aAb", k=rng.randrange(40))) for _ in range(150)]
    # With four-word shingles, these two texts have a Jaccard similarity of exactly 17/20.
    texts += [
        " ".join(generate_text("edge", 23).split()[:count]) for count in (20, 23)
    ] + ["É", "é"]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (950, replace_random_words(generate_text("long", 40_000), 1, 0.005)),
    ]


@pytest.mark.parametrize(
    "similarity", [ShingleSimilarity(4, 85), ShingleSimilarity(2, 50)]
)
def test_components_match_all_pairs_reference(spark, similarity):
    rows = make_similarity_edge_cases()
    members_df = jaccard_join(
        documents(spark, rows, CONFLICTING_COLUMN_NAMES), similarity
    ).members
    actual = members_df.select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, actual)) == compute_expected_members(rows, similarity)


def test_finds_all_similar_pairs_with_small_blocks_and_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_FINGERPRINTS", 0)
    monkeypatch.setattr(jaccard_candidates, "POSTINGS_PER_BLOCK", 5)
    rows = list(enumerate({text or "" for _, text in make_similarity_edge_cases()}))
    members_df, edges_df = jaccard_join(
        documents(spark, rows), all_links=True, fragments=7
    )
    doc_ids = dict(members_df.select("text_id", "doc_id").collect())
    actual = sorted(
        tuple(sorted((doc_ids[edge.a], doc_ids[edge.b]))) for edge in edges_df.collect()
    )
    assert actual == find_similar_pairs(rows, ShingleSimilarity())


def test_finds_connected_components_when_edges_exceed_group_size(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 140)]
        + [(-1, -2)]
    )
    with Scratch(spark, "test") as scratch:
        edges_df = table(spark, edges, a=pa.int64(), b=pa.int64())
        labels = dict(connected_components(edges_df, len(edges), scratch, 20).collect())
    actual = {
        node: {other for other in labels if labels[other] == labels[node]}
        for node in labels
    }
    assert actual == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
