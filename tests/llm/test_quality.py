"""Test the quality ranker on held-out texts and the voting rules against a Python reference."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from tallyguard.llm.quality_ranker import (
    flag_low_scores,
    score_documents,
    train_from_labels,
    train_from_preferences,
)
from tallyguard.llm.quality_votes import (
    fit_vote_model,
    classify_by_votes,
    compute_text_metrics,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    assert_extra_columns_preserved,
    documents,
    junk,
    make_edge_case_rows,
    generate_text,
    table,
    words_of,
)

HIGH_QUALITY_DOCS = [
    (doc_id, generate_text(doc_id, 30 + doc_id)) for doc_id in range(200)
]
LOW_QUALITY_DOCS = [(doc_id, junk(doc_id)) for doc_id in range(200, 240)]


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def test_ranker_trained_on_labels_separates_held_out_documents(spark):
    docs_df = documents(
        spark,
        HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + make_edge_case_rows(),
        (*CONFLICTING_COLUMN_NAMES, "score", "quality"),
    )
    label_rows = [(n, 1) for n in range(100)] + [(n, 0) for n in range(200, 220)]
    label_rows += [(None, 1), (150, None), (5000, 0), (907, 1), (907, 1)]
    scored_rows = score_documents(
        docs_df, train_from_labels(docs_df, labels(spark, label_rows))
    ).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == docs_df.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert min(scores[n] for n in range(100, 200)) > 0.7
    assert max(scores[n] for n in range(220, 240)) < 0.3
    assert scores[901] == scores[902]
    assert_extra_columns_preserved(scored_rows)


def test_ranker_trained_on_preferences_ranks_low_quality_documents_last(spark):
    docs_df = documents(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS)
    pairs = [(n, 200 + n % 20) for n in range(100)] + [(None, 1), (1, 5000)]
    preferences_df = table(spark, pairs, winner_id=pa.int64(), loser_id=pa.int64())
    ranker = train_from_preferences(docs_df, preferences_df, max_pairs=80)
    lowest_scored = (
        score_documents(docs_df, ranker).orderBy("score").take(len(LOW_QUALITY_DOCS))
    )
    assert {row.doc_id for row in lowest_scored} == set(dict(LOW_QUALITY_DOCS))


def test_single_class_labels_predict_smoothed_prior(spark):
    ranker = train_from_labels(
        documents(spark, HIGH_QUALITY_DOCS), labels(spark, [(n, 1) for n in range(8)])
    )
    scores = ranker.scores(pa.array(["any text", None])).to_pylist()
    assert scores == pytest.approx([0.9, 0.9], 1e-3)


def test_quantile_cutoff_rejects_ties_but_keeps_safe_scores(spark):
    scored_df = table(
        spark, zip([0.1, 0.2, 0.2, 0.2, 0.6, 0.7, 0.8, 0.9]), score=pa.float64()
    )

    def count_rejected(*args):
        return flag_low_scores(scored_df, *args).filter("rejected").count()

    assert [
        count_rejected(0.0),
        count_rejected(0.25),
        count_rejected(None),
        count_rejected(1.0, 0.65),
    ] == [0, 4, 5, 5]


def compute_expected_text_stats(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    duplicate_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    duplicate_positions = {
        start + offset for start in duplicate_starts for offset in range(8)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(duplicate_positions),
    )


def test_text_metrics_match_python_reference(spark):
    rng = random.Random(4)
    fragments, weights = ["a ", "b\n", "#é\t", "\n \n", "\u00a0"], [12, 6, 1, 1, 1]
    rows = [(n, "".join(rng.choices(fragments, weights, k=n))) for n in range(120)]
    rows += LOW_QUALITY_DOCS + make_edge_case_rows()
    metric_rows = compute_text_metrics(
        documents(spark, rows, CONFLICTING_COLUMN_NAMES), ["text"]
    ).collect()
    assert len(metric_rows) == len(rows)
    for row in metric_rows:
        assert row[1:6] == compute_expected_text_stats(row.text)


def test_expectation_maximisation_recovers_simulated_rule_accuracies():
    rng = random.Random(5)
    accuracies = (0.95, 0.85, 0.7, 0.55, 0.9)

    def simulate_votes(true_label):
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        return tuple(vote if rng.random() < 0.7 else 0 for vote in votes)

    model = fit_vote_model(
        Counter(simulate_votes(1 if n % 4 else -1) for n in range(40_000)), 5
    )
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)


def test_voting_rejects_low_quality_documents_but_tolerates_one_failed_rule(spark):
    repeated_line_doc = (300, generate_text(300, 120).replace("\n", "\nSo it goes\n"))
    docs_df = documents(
        spark,
        [
            *HIGH_QUALITY_DOCS,
            *LOW_QUALITY_DOCS,
            repeated_line_doc,
            *make_edge_case_rows(),
        ],
        CONFLICTING_COLUMN_NAMES,
    )
    results_by_id = {
        row.doc_id: row for row in classify_by_votes(docs_df).rows.collect()
    }
    assert all(results_by_id[doc_id].accepted for doc_id, _ in HIGH_QUALITY_DOCS)
    assert not any(results_by_id[doc_id].accepted for doc_id, _ in LOW_QUALITY_DOCS)
    assert -1 in results_by_id[300].votes and results_by_id[300].accepted
