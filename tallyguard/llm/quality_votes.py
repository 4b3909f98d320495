"""Quality filtering with weak supervision: rules vote and are weighted by their agreement.

No labels are needed. Expectation-maximization estimates each rule's accuracy, as in data
programming (Ratner et al., 2016), and documents are classified by their posterior probability of
being good. A single failed rule therefore does not reject a document that the other rules accept.

Text metrics are computed once, with built-in SQL functions. Fitting uses only the document count
per vote combination: at most 3 ** rules rows, regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    exp,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyguard.llm.expressions import (
    WORD_PATTERN,
    index_range,
    let,
    text_or_empty,
    total,
)
from tallyguard.sources.scratch import materialize

REPEAT_WINDOW = 8
MAX_RULES = 12


class VotingRule(NamedTuple):
    """A pair of SQL conditions on the text metrics. The rule abstains when neither is true."""

    name: str
    bad_if: str
    good_if: str = "false"

    def vote(self) -> Column:
        return when(expr(self.bad_if), -1).when(expr(self.good_if), 1).otherwise(0)


# In prose, vocabulary size grows at least as the square root of the word count. Below that
# threshold, letter and punctuation ratios are not evidence of good quality.
_LEXICAL_DIVERSITY_CONDITION = (
    "n_distinct_words >= least(0.5 * n_words, 2 * sqrt(n_words))"
)

DEFAULT_RULES = (
    VotingRule("length", "n_words < 20"),
    VotingRule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"),
    VotingRule("symbols", "n_symbols > 0.1 * n_words"),
    VotingRule("shouting", "n_capitals > 0.3 * word_chars"),
    VotingRule(
        "plain_letters",
        "n_capitals + n_non_letters > 0.3 * word_chars",
        f"n_capitals + n_non_letters < 0.1 * word_chars AND {_LEXICAL_DIVERSITY_CONDITION}",
    ),
    VotingRule(
        "punctuation",
        "n_mark_runs NOT BETWEEN 0.02 * n_words AND 0.45 * n_words",
        f"n_mark_runs > 0.05 * n_words AND n_mark_runs < 0.35 * n_words AND {_LEXICAL_DIVERSITY_CONDITION}",
    ),
    VotingRule("stacked_marks", "n_stacked_marks > 0.1 * n_words"),
    VotingRule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    VotingRule("repeated_passages", "n_repeat_words > 0.3 * n_words"),
    VotingRule("vocabulary", f"NOT {_LEXICAL_DIVERSITY_CONDITION}"),
)


@dataclass(frozen=True)
class VoteModel:
    """The prior probability of a good document and each rule's accuracy when not abstaining."""

    good_share: float
    accuracies: tuple[float, ...]

    def log_odds[Vote: (int, Column)](self, votes: Sequence[Vote]) -> Vote:
        weighted_votes = (
            vote * _logit(accuracy) for vote, accuracy in zip(votes, self.accuracies)
        )
        return sum(weighted_votes, _logit(self.good_share))


class VotingResult(NamedTuple):
    rows: DataFrame
    model: VoteModel


def classify_by_votes(
    docs: DataFrame,
    rules: Sequence[VotingRule] = DEFAULT_RULES,
    min_probability: float = 0.5,
    keep_cols: Sequence[str] = ("doc_id",),
) -> VotingResult:
    """Fit a vote model and classify each document by its weighted rule votes.

    Output rows contain ``keep_cols``, the text metrics, ``votes``, ``quality_probability`` and
    ``accepted``. Other input columns are dropped.

    Metrics cover the full text; null or empty text has no words. Every row is classified and
    counted, including duplicates and null ids, and identical texts get the same result. Empty
    input returns no rows and the initial model parameters.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give 1 to {MAX_RULES} rules")
    metrics = materialize(compute_text_metrics(docs, keep_cols), "text_measures")
    voted = metrics.withColumn("votes", array(*(rule.vote() for rule in rules)))
    vote_counts = {
        tuple(votes): count for votes, count in voted.groupBy("votes").count().collect()
    }
    model = fit_vote_model(vote_counts, len(rules))
    log_odds = model.log_odds([col("votes")[i] for i in range(len(rules))])
    probability = 1 / (1 + exp(-log_odds))
    output_cols = {
        "quality_probability": probability,
        "accepted": probability >= min_probability,
    }
    return VotingResult(voted.withColumns(output_cols), model)


def fit_vote_model(
    vote_counts: Mapping[tuple[int, ...], int],
    rule_count: int,
    prior_accuracy: float = 0.8,
    prior_votes: float = 10,
    max_iter: int = 500,
) -> VoteModel:
    """Fit the model by expectation-maximization on document counts per vote combination.

    Each rule starts with ``prior_votes`` pseudo-counts at the prior accuracy. These identify which
    class is the good one and prevent a rule that rarely votes from appearing perfectly accurate.
    """
    patterns = sorted(vote_counts.items())
    num_docs = sum(vote_counts.values())
    model = VoteModel(0.5, (prior_accuracy,) * rule_count)
    for _ in range(max_iter):
        num_good = 1.0
        correct, totals = [prior_accuracy * prior_votes] * rule_count, [
            prior_votes
        ] * rule_count
        for votes, count in patterns:
            probability = 1 / (1 + math.exp(-model.log_odds(votes)))
            num_good += count * probability
            for rule_idx, vote in enumerate(votes):
                if vote:
                    totals[rule_idx] += count
                    correct[rule_idx] += count * (
                        probability if vote > 0 else 1 - probability
                    )
        prev_params = (model.good_share, *model.accuracies)
        model = VoteModel(
            num_good / (num_docs + 2), tuple(c / n for c, n in zip(correct, totals))
        )
        if math.dist(prev_params, (model.good_share, *model.accuracies)) < 1e-9:
            break
    return model


def compute_text_metrics(
    docs: DataFrame, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols`` and the text metrics available to rules.

    ``n_words``, ``n_distinct_words`` and ``word_chars`` use words split on ASCII whitespace.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a repeated 8-gram. ``n_symbols`` (``#*$%&|<>``),
    ``n_capitals`` and ``n_non_letters`` count characters. ``n_mark_runs`` counts runs of
    punctuation and symbols, and ``n_stacked_marks`` those runs with two or more characters.
    """
    text = text_or_empty()
    # Strip lowercase letters and whitespace first so the other regexes scan less text.
    parts = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_replace(text, r"[a-z\s\p{Ll}\p{Lo}\p{M}]+", " ").alias("rest"),
    )

    def build_metrics(parsed: Column) -> Column:
        words = parsed["words"]
        lines = parsed["lines"]
        rest = parsed["rest"]

        def count_chars(members: str) -> Column:
            return length(regexp_replace(rest, f"[^{members}]+", ""))

        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(words, _count_repeated_words),
            "n_distinct_words": size(array_distinct(words)),
            "n_lines": size(lines),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_non_letters": count_chars(r"\p{N}\p{P}\p{S}"),
            "n_mark_runs": regexp_count(rest, lit(r"[\p{P}\p{S}]+")),
            "n_stacked_marks": regexp_count(rest, lit(r"[\p{P}\p{S}]{2,}")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return docs.select(*keep_cols, inline(transform(array(parts), build_metrics)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    A cheap hash check rules out most texts. For the rest, n-grams are sorted by their words so
    that duplicates are adjacent.
    """
    starts = index_range(size(words) - REPEAT_WINDOW + 1)

    def get_ngram(items: Column, start: Column) -> list[Column]:
        return [
            items[start],
            *(items[start + offset] for offset in range(1, REPEAT_WINDOW)),
        ]

    def has_repeated_ngram(hashes: Column) -> Column:
        ngram_hashes = transform(
            starts, lambda start: xxhash64(*get_ngram(hashes, start))
        )
        return size(array_distinct(ngram_hashes)) < size(words) - REPEAT_WINDOW + 1

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, idx: Column) -> Column:
            prev_ngram = get(sorted_ngrams, idx - 1)
            next_ngram = get(sorted_ngrams, idx + 1)
            return (ngram["words"] == prev_ngram["words"]) | (
                ngram["words"] == next_ngram["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered(repeat_starts: Column) -> Column:
        def count_new_words(start: Column, idx: Column) -> Column:
            return least(lit(REPEAT_WINDOW), start - get(repeat_starts, idx - 1))

        return total(transform(repeat_starts, count_new_words))

    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", *get_ngram(words, start)).alias("words"),
            start.alias("start"),
        ),
    )
    may_repeat = let(transform(words, lambda word: xxhash64(word)), has_repeated_ngram)
    return when(
        may_repeat, let(let(sort_array(ngrams), find_repeat_starts), count_covered)
    ).otherwise(0)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
