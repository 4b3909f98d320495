"""Test line chunk and passage deduplication against a sequential scan of the corpus."""

import random
from collections import Counter
from itertools import accumulate, takewhile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tallyguard.llm.line_dedup import split_line_chunks, remove_repeated_line_chunks
from tallyguard.llm.substring_dedup import (
    GEAR_TABLE,
    chunk_by_content,
    gear_hashes,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    words_of,
)

BLOCK = generate_text("block", 360)


def sort_by_doc_id(rows):
    return sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))


def find_adjacent_matching_lines(lines, start, source_lines, source_start):
    def matches_source(index):
        source_index = index - start + source_start
        return (
            0 <= source_index < len(source_lines)
            and lines[index] == source_lines[source_index]
        )

    scan_ranges = (range(start, len(lines)), range(start, -1, -1))
    return {
        index
        for scan_range in scan_ranges
        for index in takewhile(matches_source, scan_range)
    }


def run_line_dedup(spark, texts, min_lines=2):
    deduped_df = remove_repeated_line_chunks(
        documents(spark, list(enumerate(texts))), min_lines
    )
    return [row.text for row in sorted(deduped_df.collect())]


@pytest.mark.parametrize("fingerprint", [xxhash64, lambda chunk: F.length(chunk) % 3])
def test_removes_duplicate_line_chunks_despite_fingerprint_collisions(
    spark, fingerprint
):
    rows = [
        (n, f"{generate_text(n, 12 * n)}\n{BLOCK}\n{generate_text(-n - 0.5, 30)}")
        for n in range(1, 8)
    ]
    rows += [
        (20, rows[0][1]),
        (21, "a\n\n\n"),
        (22, "a\n\n\n"),
        (23, f"{generate_text(23, 200)}\n" * 2),
    ]
    rows += [(None, BLOCK), *make_edge_case_rows()]
    docs_df = documents(spark, rows, (*CONFLICTING_COLUMN_NAMES, "n_removed_lines"))
    chunks_by_text = dict(
        docs_df.select("text", split_line_chunks(col("text"))).collect()
    )

    first_occurrences, expected = {}, {}
    for doc_id, text in sort_by_doc_id(rows):
        all_lines, removed_indices = (text or "").split("\n"), set()
        lines = [line for line in all_lines if words_of(line)]
        for start, end, *_ in chunks_by_text[text] or []:
            chunk = tuple(lines[start:end])
            if chunk in first_occurrences:
                removed_indices.update(
                    find_adjacent_matching_lines(
                        lines, start, *first_occurrences[chunk]
                    )
                )
            first_occurrences.setdefault(chunk, (lines, start))
        nonblank_counts = accumulate(bool(words_of(line)) for line in all_lines)
        retained_lines = [
            line
            for line, count in zip(all_lines, nonblank_counts)
            if max(count - 1, 0) not in removed_indices
        ]
        num_removed = text.count("\n") + 1 - len(retained_lines) if text else 0
        expected[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            num_removed,
        )

    deduped_rows = remove_repeated_line_chunks(
        docs_df, fingerprint=fingerprint
    ).collect()
    actual = Counter(
        (row.doc_id, row.text, row.n_removed_lines) for row in deduped_rows
    )
    assert actual == Counter(expected[row] for row in rows)
    assert_extra_columns_preserved(deduped_rows)
    num_removed = {row.doc_id: row.n_removed_lines for row in deduped_rows}
    assert num_removed[1] == num_removed[22] == num_removed[907] == 0
    assert all(num_removed[n] == 30 for n in range(2, 8))
    assert expected[rows[7]][1] == ""


@pytest.mark.parametrize("min_lines", [2, 3])
def test_deduplicates_runs_of_identical_lines_regardless_of_length_and_context(
    spark, min_lines
):
    def make_text_with_run(doc_id, line, run_length):
        before = [f"before {doc_id} {i}" for i in range(doc_id % 4)]
        after = [f"after {doc_id} {i}" for i in range(doc_id // 4 % 4)]
        return "\n".join([*before, *[line] * run_length, *after])

    lengths = list(enumerate([181, 3, 4, 5, 10] * 16))
    texts = [make_text_with_run(n, "shared", length) for n, length in lengths]
    texts += [make_text_with_run(100 + n, f"own {n}", length) for n, length in lengths]
    expected = [
        make_text_with_run(n, "shared", 0 if n else min_lines) for n, _ in lengths
    ]
    expected += [make_text_with_run(100 + n, f"own {n}", min_lines) for n, _ in lengths]
    assert run_line_dedup(spark, texts, min_lines) == expected


@pytest.mark.parametrize("min_lines", [2, 3])
def test_fully_removes_duplicates_with_blank_lines_between_paragraphs(spark, min_lines):
    separators = ["\n\n", "\n \t\n", "\r\n\r\n", "\n\n\n\n"] * 5
    texts = [
        sep * (n % 2) + generate_text(n, 36 + 12 * n).replace("\n", sep) + sep * (n % 3)
        for n, sep in enumerate(separators)
    ]
    assert run_line_dedup(spark, texts * 2, min_lines) == texts + [""] * len(texts)


def test_removes_entire_duplicate_block_when_one_chunk_matches(spark):
    sizes = [*range(2, 17)] * 20
    blocks = [
        generate_text(f"block {n}", 12 * size) for n, size in enumerate(sizes)
    ] * 2
    parts = [
        (generate_text(n, 60), block, generate_text(n + 0.5, 60))
        for n, block in enumerate(blocks)
    ]
    texts = ["\n".join(part) for part in parts]
    docs_df = documents(spark, list(enumerate(texts)))
    chunks_by_doc_id = dict(
        docs_df.select("doc_id", split_line_chunks(col("text"))["chunk"]).collect()
    )

    expected = texts.copy()
    for original_id, size in enumerate(sizes):
        duplicate_id = original_id + len(sizes)
        if size >= 14 or set(chunks_by_doc_id[original_id]) & set(
            chunks_by_doc_id[duplicate_id]
        ):
            before, _, after = parts[duplicate_id]
            expected[duplicate_id] = f"{before}\n{after}"
    assert run_line_dedup(spark, texts) == expected


def test_gear_hashes_match_sequential_rolling_hash():
    data = np.frombuffer(random.Random(0).randbytes(500), np.uint8)
    rolling_hash, expected = 0, []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) & 0xFFFF
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


def test_chunks_align_to_characters_and_are_stable_under_insertions_and_batching():
    rng = random.Random(1)
    cjk_text = "".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(300))
    texts = [BLOCK, None, cjk_text, "", "x", f"{BLOCK[:900]}inserted{BLOCK[900:]}"]
    text_indices, starts, ends, digests = chunk_by_content(pa.array(texts), 16)
    for index, text in enumerate(texts):
        mask, data = text_indices == index, (text or "").encode()
        assert "".join(
            data[a:b].decode() for a, b in zip(starts[mask], ends[mask])
        ) == (text or "")
        assert (
            digests[mask].tolist()
            == chunk_by_content(pa.array([text], pa.string()), 16)[3].tolist()
        )
    assert len(set(digests[text_indices == 0]) - set(digests[text_indices == 5])) <= 3


def test_removes_duplicate_passages_and_preserves_other_text(spark):
    passages = [generate_text(f"passage {n}", 51) for n in range(40)]
    header = (
        "All rights reserved. No part of this page may be copied without permission."
    )
    rows = [
        (
            n,
            f"{header}\n{generate_text(n, 5 + n)} {passages[n % 40]} {generate_text(n + 0.5, 40)}",
        )
        for n in range(120)
    ]
    rows += [(200, rows[0][1]), (201, f"{BLOCK} and again {BLOCK}"), (202, "la " * 900)]
    rows += make_edge_case_rows()
    docs_df = documents(spark, rows, (*CONFLICTING_COLUMN_NAMES, "removed_spans"))
    deduped_rows = remove_repeated_passages(docs_df).collect()
    assert_extra_columns_preserved(deduped_rows)

    changed = {row.doc_id: row for row in deduped_rows if row.n_removed_bytes}
    assert set(changed) == {*range(40, 120), 200, 201, 202}
    assert 0 < len(changed[202].text) < 50
    unchanged = Counter(
        (row.doc_id, row.text) for row in deduped_rows if not row.n_removed_bytes
    )
    assert unchanged == Counter(row for row in rows if row[0] not in changed)
    assert changed[200].text == "" and changed[201].text.startswith(
        f"{BLOCK} and again"
    )
    for doc_id, text in rows[40:120]:
        ((start, end),) = changed[doc_id].removed_spans
        data = text.encode()
        assert data[start:end].decode() in f"{passages[doc_id % 40]} "
        assert changed[doc_id].text == (data[:start] + data[end:]).decode()
