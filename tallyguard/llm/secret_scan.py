"""Detect credentials in text using known patterns and the entropy of candidate strings.

The scan uses only built-in SQL functions and processes each row independently, with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    char,
    coalesce,
    concat,
    exists,
    least,
    length,
    lit,
    overlay,
    regexp_extract_all,
    repeat,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tallyguard.llm.expressions import (
    array_literal,
    index_range,
    let,
    prefix_sums,
    text_or_empty,
)

ENTROPY_KIND = "entropy"


class SecretPattern(NamedTuple):
    """A regex for a known secret format.

    The secret is the full match by default, or a capture ``group`` that must end the match.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0


class CharacterClass(NamedTuple):
    """The minimum entropy, in bits per character, to flag a candidate that matches ``pattern``."""

    name: str
    pattern: str
    min_entropy: float


# The assignment regex matches values of any length so that short values are consumed too.
KNOWN_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=12,
        group=2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}", min_length=18),
    SecretPattern("hex", r"[0-9a-f]{16,}", min_length=16),
)

# The first matching class applies. Twenty random characters average 3.35 bits in hex, 3.8 in
# base32 or base36 and 4.05 in base64. Camel-case identifiers come close, so letter-only candidates
# need a higher threshold.
CHARACTER_CLASSES = (
    CharacterClass("hex", r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 3.0),
    CharacterClass(
        "one_case", r"^(?=.*[0-9])(?=.*[A-Za-z])([0-9A-Z]+|[0-9a-z]+)=*$", 3.5
    ),
    CharacterClass("base64", r"^(?=.*[0-9])(?=.*[A-Za-z])", 3.75),
    CharacterClass("letters", r"^(?=.*[a-z][A-Z]{2})", 4.0),
)

# High-entropy strings that are not secrets.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(1|256|384|512)-",  # integrity hashes
    r"(?i)example|sample|dummy|placeholder|changeme|xxxxx",  # documentation placeholders
    r"(?i)abcdefgh|01234567|12345678",  # sequential characters
    r"^[/_-]*+(?:(?:[A-Z]?[a-z]++[0-9]{0,2}+|[A-Z]++|[0-9]++)(?:[/_-]++|$))++$",  # paths, slugs
)


@dataclass(frozen=True)
class SecretScanConfig:
    """Secret scan settings. The allow-list suppresses entropy findings, never pattern matches.

    By default, a pattern's span covers only the secret. With ``whole_matches`` it covers the full
    match, such as an assignment including its keyword. The minimum length always applies to the
    secret itself.
    """

    forms: Sequence[SecretPattern] = KNOWN_SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    window: int = 20
    whole_matches: bool = False

    def __post_init__(self) -> None:
        if not 2 <= self.window <= 127:
            raise ValueError("the window must have 2 to 127 characters")


def find_secrets(
    docs: DataFrame, config: SecretScanConfig = SecretScanConfig()
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each finding.

    Offsets are zero-based code points, and ``end`` is exclusive. Findings are sorted by start, then
    by pattern order, with ``entropy`` last; different kinds may overlap. The full text is scanned,
    and null or empty text has no findings. All rows and columns are preserved, except that any
    existing ``secrets`` is overwritten.
    """
    text = text_or_empty()
    kinds = lit([*(pattern.kind for pattern in config.forms), ENTROPY_KIND])
    pattern_spans = [
        _find_pattern_secrets(text, pattern, config.whole_matches)
        for pattern in config.forms
    ]
    findings = [*pattern_spans, _find_high_entropy_spans(text, config)]

    def with_rank(matches: Column, rank: int) -> Column:
        return transform(
            matches,
            lambda match: struct(
                match["start"].alias("start"),
                lit(rank).alias("rank"),
                match["end"].alias("end"),
            ),
        )

    ordered = sort_array(
        concat(*(with_rank(matches, rank) for rank, matches in enumerate(findings)))
    )
    secrets = transform(
        ordered,
        lambda span: struct(
            kinds[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return docs.withColumn("secrets", secrets)


def max_window_entropy(candidate: Column, window: int) -> Column:
    """Return the maximum Shannon entropy over a sliding ``window`` of an ASCII string.

    Given the window's character counts c, the entropy is log2(window) - sum(c log2 c) / window.
    Each step changes two counts, so the sum is updated incrementally. Counts are stored as the
    character codes of a string because SQL can replace a single character but not an array element.
    Returns null for strings shorter than the window.
    """
    terms = [0.0, *(count * math.log2(count) for count in range(1, window + 1))]
    term_lookup = array_literal(terms, "array<double>")

    def update_count(state: Column, character: Column, delta: int) -> Column:
        slot = F.ascii(character)
        return let(
            F.ascii(substring(state["counts"], slot, 1)),
            lambda count: struct(
                overlay(state["counts"], char(count + delta), slot).alias("counts"),
                (state["sum"] + term_lookup[count + delta] - term_lookup[count]).alias(
                    "sum"
                ),
                state["least"].alias("least"),
            ),
        )

    def find_min_sum(characters: Column) -> Column:
        def slide(state: Column, idx: Column) -> Column:
            def close_window(extended: Column) -> Column:
                with_min = extended.withField(
                    "least", least(extended["least"], extended["sum"])
                )
                trimmed = update_count(with_min, characters[idx - window + 1], -1)
                return when(idx + 1 >= window, trimmed).otherwise(extended)

            return let(update_count(state, characters[idx], 1), close_window)

        initial_state = struct(
            repeat(char(lit(0)), 127).alias("counts"),
            lit(0.0).alias("sum"),
            lit(None).cast("double").alias("least"),
        )
        return aggregate(index_range(size(characters)), initial_state, slide)["least"]

    return math.log2(window) - let(split(candidate, ""), find_min_sum) / window


def _find_pattern_secrets(
    text: Column, spec: SecretPattern, whole_matches: bool
) -> Column:
    def trim_to_secret(match: Column) -> Column:
        return match.withField("start", match["end"] - length(match["value"]))

    matches = _find_match_spans(text, spec.pattern, spec.group)
    valid_matches = F.filter(
        matches, lambda match: length(match["value"]) >= spec.min_length
    )
    return valid_matches if whole_matches else transform(valid_matches, trim_to_secret)


def _find_high_entropy_spans(text: Column, config: SecretScanConfig) -> Column:
    """Find base64-like strings with a window that meets their class's entropy threshold."""
    alphabet = "[A-Za-z0-9+/_-]"
    candidates = _find_match_spans(
        text, rf"(?<!{alphabet}){alphabet}{{{config.window},}}+={{0,2}}", 0
    )

    def is_secret(match: Column) -> Column:
        value = match["value"]
        allowed = exists(
            array(lit(False), *map(value.rlike, config.allow_list)), lambda x: x
        )
        threshold = coalesce(
            *(when(value.rlike(c.pattern), c.min_entropy) for c in config.classes)
        )
        return let(
            when(~allowed, threshold),
            lambda bits: bits.isNotNull()
            & (max_window_entropy(value, config.window) >= bits),
        )

    return F.filter(candidates, is_secret)


def _find_match_spans(text: Column, pattern: str, group: int) -> Column:
    """Return ``start``, ``end`` and the capture group's ``value`` for each non-overlapping match.

    SQL does not return offsets for all matches, so they are derived from the cumulative lengths of
    the matches and the gaps between them.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        values = regexp_extract_all(text, lit(pattern), group) if group else matches
        spans = zip_with(
            zip_with(values, matches, lambda value, match: array(value, match)),
            prefix_sums(lengths),
            lambda pair, end: struct(
                pair[0].alias("value"),
                (end - length(pair[1])).alias("start"),
                end.alias("end"),
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)
