"""Test the secret scanner against a Python regex reference. All credentials here are fake."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tallyguard.llm.secret_scan import (
    SecretScanConfig,
    find_secrets,
    max_window_entropy,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
)

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
RANDOM_KEY = "q7Zp3LmX9vTb2RwK8yNc5HdJ"


def find_expected_spans(text):
    spans = [
        (match.start(group), pattern_index, match.end(group))
        for pattern_index, (_, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        (SECRET_PATTERNS[pattern_index][0], start, end)
        for start, pattern_index, end in sorted(spans)
    ]


def test_known_patterns_are_reported_with_code_point_offsets(spark):
    rng = random.Random(1)
    fragments = ["token", "API_KEY", "Secret", "=", " : ", '"']
    fragments += ["AKIA", "Q7" * 7, "0a1b2c3d", "😀", " ", "\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=80))) for n in range(200)
    ] + make_edge_case_rows()
    rows += [
        (300, 'token=secret="a-long-hidden-value"'),
        (301, f"{generate_text(1, 30_000)} passwd: {'x' * 12} passwd: {'x' * 11}"),
        (302, "é 0a1b2c3d4e5f6a7b" * 3000),
    ]
    results = find_secrets(
        documents(spark, rows, (*CONFLICTING_COLUMN_NAMES, "secrets"))
    ).collect()
    assert len(results) == len(rows)
    assert {span.kind for row in results for span in row.secrets} >= {
        "assign",
        "access",
        "hex",
    }
    assert_extra_columns_preserved(results)
    for row in results:
        assert [
            span for span in row.secrets if span.kind != "entropy"
        ] == find_expected_spans(row.text)


def test_incremental_entropy_matches_per_window_recomputation(spark):
    def compute_entropy(window):
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(2)
    strings = [
        "".join(rng.choices("aB3+/z_Q"[: 1 + n % 8], k=7 + n)) for n in range(50)
    ]
    df = table(spark, [(value,) for value in strings], value=pa.string())
    for value, max_entropy in df.select(
        "value", max_window_entropy(col("value"), 8)
    ).collect():
        entropies = [
            compute_entropy(value[start : start + 8]) for start in range(len(value) - 7)
        ]
        assert max_entropy == (
            pytest.approx(max(entropies), abs=1e-9) if entropies else None
        )


def test_high_entropy_strings_are_detected_unless_allowlisted(spark):
    secrets = [RANDOM_KEY, "a" * 60 + RANDOM_KEY + "a" * 60, "9F3A7C1E5B8D2046FA93C7E1"]
    allowlisted = [f"sha384-{RANDOM_KEY}", f"{RANDOM_KEY}EXAMPLE"]
    allowlisted += ["3f2b8c1e-9a4d-4e7f-b6c5-0d1a2e3f4b5c"]
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean",
        "a1" * 20,
    ]
    docs_df = documents(
        spark, [(1, f"é {value} .") for value in (*secrets, *allowlisted, *non_secrets)]
    )

    def find_entropy_matches(config):
        rows = find_secrets(docs_df, config).collect()
        return {
            r.text[s.start : s.end]
            for r in rows
            for s in r.secrets
            if s.kind == "entropy"
        }

    assert find_entropy_matches(SecretScanConfig()) == set(secrets)
    assert find_entropy_matches(SecretScanConfig(allow_list=())) >= {
        *secrets,
        *allowlisted[:2],
    }
