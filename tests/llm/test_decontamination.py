"""Test leak detection on injected items, and its SVD, retrieval and LCS against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallyguard.llm import decontamination
from tallyguard.llm.decontamination import (
    LeakSearchConfig,
    find_leaks,
    index_benchmark,
    longest_common_subsequence,
)
from tallyguard.llm.latent_space import TERMS, Passages, fit_latent_space, compute_idf
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
    table,
)
from tests.support import get_executed_plan

# Synthetic benchmark items. There are more items than latent space dimensions.
BENCHMARK_ITEMS = [
    (item_id, generate_text(f"item {item_id}", 15 + item_id % 60), None)
    for item_id in range(150)
]


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string(), answer=pa.string())


def make_contaminated_text(seed, passage):
    return f"{generate_text(seed, 20 + seed % 37)} {passage} {generate_text(seed + 0.5, seed % 50)}"


def compute_tfidf_vectors(texts, idf):
    term_counts = [
        np.bincount(terms, minlength=TERMS) for terms in Passages(pa.array(texts)).terms
    ]
    vectors = np.array(term_counts, np.float32) * idf
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def long_documents(spark):
    """Create synthetic documents with 60,000 passages in total."""
    return documents(
        spark, [(doc_id, generate_text(doc_id, 16 * 301)) for doc_id in range(200)]
    )


def fitted_passage_counts(monkeypatch):
    """Spy on ``fit_latent_space`` and return a list that records each call's passage count."""
    counts = []

    def fit_and_record_count(texts, idf, rank):
        counts.append(compute_idf(texts)[1])
        return fit_latent_space(texts, idf, rank)

    monkeypatch.setattr(decontamination, "fit_latent_space", fit_and_record_count)
    return counts


def test_latent_space_is_fitted_on_all_passages(spark, monkeypatch):
    passage_counts = fitted_passage_counts(monkeypatch)
    find_leaks(long_documents(spark), benchmark(spark, BENCHMARK_ITEMS[:1]))
    assert passage_counts == [60_001]


def test_fit_does_not_require_second_python_worker_per_task(spark, monkeypatch):
    plans = []

    def fit_and_record_plan(texts, idf, rank):
        plans.append(get_executed_plan(texts))
        return fit_latent_space(texts, idf, rank)

    monkeypatch.setattr(decontamination, "fit_latent_space", fit_and_record_plan)
    docs_df = documents(
        spark,
        [
            (0, make_contaminated_text(0, BENCHMARK_ITEMS[20][1])),
            (1, generate_text(1, 100)),
        ],
    )
    results = find_leaks(docs_df, benchmark(spark, BENCHMARK_ITEMS)).collect()
    assert {r.doc_id: [leak.item_id for leak in r.leaks] for r in results} == {
        0: [20],
        1: [],
    }
    assert ["EvalPython" in plan or "InArrow" in plan for plan in plans] == [False]


def test_longest_common_subsequence_matches_dynamic_programming_reference():
    rng = random.Random(0)
    for _ in range(200):
        first, second = (rng.choices(range(5), k=rng.randrange(80)) for _ in range(2))
        row = [0] * (len(second) + 1)
        for word in first:
            prev_row, row = row, [0]
            for i, other in enumerate(second):
                row.append(
                    prev_row[i] + 1 if word == other else max(prev_row[i + 1], row[i])
                )
        assert longest_common_subsequence(first, second) == row[-1]


def test_randomized_svd_matches_exact_svd_on_low_rank_matrix(spark):
    texts = [
        generate_text(topic, 30) for topic in range(10) for _ in range(1 + 3 * topic)
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    idf, passage_count = compute_idf(docs_df)
    latent_space = fit_latent_space(docs_df.withColumn("weight", lit(1.0)), idf, rank=5)
    _, singular_values, singular_vectors = np.linalg.svd(
        compute_tfidf_vectors(texts, idf), full_matrices=False
    )
    assert passage_count == len(texts)
    assert latent_space.singular_values == pytest.approx(singular_values[:5], rel=1e-3)
    assert np.abs(singular_vectors[:5] @ latent_space.basis) == pytest.approx(
        np.eye(5), abs=1e-2
    )


def test_retrieval_has_high_recall_against_exact_cosine_similarity(spark):
    texts = [
        make_contaminated_text(item_id, replace_random_words(text, item_id, 0.25))
        for item_id, text, _ in BENCHMARK_ITEMS
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    idf, passage_count = compute_idf(docs_df)
    sample_df = docs_df.select("text", lit(1 / passage_count).alias("weight"))
    index = index_benchmark(
        benchmark(spark, BENCHMARK_ITEMS), sample_df, idf, LeakSearchConfig()
    )
    candidate_pairs = {
        (passage, query)
        for passage, query, _ in index.candidates(Passages(pa.array(texts)))
    }
    similarities = (
        compute_tfidf_vectors(texts, idf)
        @ compute_tfidf_vectors([text for _, text, _ in BENCHMARK_ITEMS], idf).T
    )
    exact_pairs = set(zip(*np.nonzero(similarities >= LeakSearchConfig().min_cosine)))
    assert len(candidate_pairs & exact_pairs) >= 0.9 * len(exact_pairs)
    assert len(candidate_pairs) < 0.01 * similarities.size


def test_detects_copied_and_reworded_items_without_false_positives(spark):
    question = generate_text("question", 40)
    partial_question = " ".join(
        [*question.split()[:10], "perhaps", *question.split()[10:20]]
    )
    items = [
        *BENCHMARK_ITEMS,
        (200, question, "Blue whale"),
        (201, "Name five large rivers", None),
    ]
    items += [
        (202, None, None),
        (203, "the", None),
        BENCHMARK_ITEMS[0],
        (None, BENCHMARK_ITEMS[1][1], None),
    ]
    rows = [
        (n, make_contaminated_text(n, text.upper() if n % 2 else text))
        for n, text, _ in BENCHMARK_ITEMS
    ]
    rows += [
        (300 + n, make_contaminated_text(n, replace_random_words(text, n, 0.15)))
        for n, text, _ in BENCHMARK_ITEMS[10:60]
    ]
    rows += [
        (500 + n, generate_text(500 + n, 300)) for n in range(100)
    ] + make_edge_case_rows()
    rows += [
        (700, make_contaminated_text(1, f"{partial_question} It is the blue whale.")),
        (701, make_contaminated_text(2, f"{partial_question} It is the grey seal.")),
        (702, make_contaminated_text(3, "name five large rivers!")),
        (703, make_contaminated_text(4, "name five very large rivers")),
        (704, f"{generate_text('long', 40_000)} {BENCHMARK_ITEMS[5][1]}"),
        (
            705,
            make_contaminated_text(5, " ".join(BENCHMARK_ITEMS[59][1].split()[30:48])),
        ),
    ]
    expected = {n: [n] for n, *_ in BENCHMARK_ITEMS} | {
        300 + n: [n] for n in range(10, 60)
    }
    expected |= {1: [None, 1], 700: [200], 702: [201], 704: [5], 705: [59]}

    docs_df = documents(spark, rows, (*CONFLICTING_COLUMN_NAMES, "leaks"))
    for config in (LeakSearchConfig(), LeakSearchConfig(benchmark_block_bytes=25_000)):
        results = find_leaks(docs_df, benchmark(spark, items), config).collect()
        assert len(results) == len(rows)
        assert_extra_columns_preserved(results)
        assert {
            r.doc_id: [leak.item_id for leak in r.leaks] for r in results if r.leaks
        } == expected


def test_detects_shortest_verbatim_matches_regardless_of_cosine_similarity(spark):
    stop_words = "of the and to in the of and in to the to".split()
    short_items = [
        (200 + size, " ".join(stop_words[-size:]), None) for size in range(3, 13)
    ]
    rows = [(0, make_contaminated_text(0, " ".join(stop_words)))]
    expected = {0: list(range(204, 213))}
    for item_id, text, _ in BENCHMARK_ITEMS[25:60]:
        for size in (13, 14, 15, 16):
            words = text.split()
            for start in (0, item_id % 20, len(words) - size):
                expected[len(rows)] = [item_id]
                rows.append(
                    (
                        len(rows),
                        make_contaminated_text(
                            len(rows), " ".join(words[start : start + size])
                        ),
                    )
                )
    # A 12-word overlap is too short to match, even if the next document starts with the 13th word.
    words = BENCHMARK_ITEMS[59][1].split()
    rows += [(1000, " ".join(words[:12])), (1001, " ".join(words[12:24]))]

    docs_df = documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    results = find_leaks(
        docs_df, benchmark(spark, BENCHMARK_ITEMS + short_items)
    ).collect()
    assert {
        r.doc_id: [leak.item_id for leak in r.leaks] for r in results if r.leaks
    } == expected
