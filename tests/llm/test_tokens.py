"""Test token storage and packing against the tokenizer, and the planner against brute force."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from tallyguard.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    solve_subset_sum,
    pack_pieces,
    plan_slots,
)
from tallyguard.llm.queries import VOCABULARY_FILE
from tallyguard.llm.token_store import OrcLayout, read_tokens, write_tokens
from tallyguard.llm.tokens import Encoding, WordEncoder, tokenizer_path
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    generate_text,
)


@cache
def tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


def ids_of(text, name=VOCABULARY_FILE):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def test_word_encoder_matches_full_text_encoding_despite_cache_eviction():
    rng = random.Random(0)
    fragments = [
        *"aJsTΣİé19'.,!|<> \n\t\x1c\x85\u00a0\u030c\u0301\u0338😀",
        "'ll",
        "<|endoftext|>",
    ]
    encoder = WordEncoder(tokenizer(VOCABULARY_FILE), capacity=500)
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == list(map(ids_of, texts))


@pytest.mark.parametrize("vocabulary", [VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_token_files_round_trip_in_document_order(spark, tmp_path, vocabulary):
    rows = [
        (n * 7 % 50, generate_text(n, n)) for n in range(50)
    ] + make_edge_case_rows()
    encoding = Encoding.from_file(spark, tokenizer_path(vocabulary), end_id=2)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        write_tokens(
            documents(spark, rows, CONFLICTING_COLUMN_NAMES), str(tmp_path), encoding
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list(tmp_path.glob("shards/*.orc"))) > 1

    stored_rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    expected = Counter(
        (doc_id, (*ids_of(text, vocabulary), 2)) for doc_id, text in rows
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in stored_rows) == expected
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [None, None, *non_null_ids]
    end_offsets = np.cumsum([len(row.ids) for row in stored_rows]).tolist()
    assert [row.start + row.n_tokens for row in stored_rows] == end_offsets


def test_point_lookup_scans_one_row_group_and_none_for_missing_id(spark, tmp_path):
    rows = [(2 * n, generate_text(n, 30)) for n in range(5000)]
    encoding = Encoding.from_file(spark, tokenizer_path(VOCABULARY_FILE), end_id=2)
    write_tokens(
        documents(spark, rows), str(tmp_path), encoding, OrcLayout(stripe_bytes=1 << 16)
    )
    assert max(orc.ORCFile(path).nstripes for path in tmp_path.glob("shards/*.orc")) > 1

    def count_scanned_rows(doc_id):
        lookup_df = spark.read.orc(f"{tmp_path}/shards").filter(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(4002) <= 1000
    assert count_scanned_rows(4003) == 0
    (result,) = read_tokens(spark, str(tmp_path)).filter("doc_id = 4002").collect()
    assert result.ids == [*ids_of(generate_text(2001, 30)), 2]


def test_subset_sum_matches_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        lengths, capacity = [rng.randint(1, 40) for _ in range(8)], rng.randint(0, 90)
        selected = solve_subset_sum(Counter(lengths), capacity)
        subset_sums = (
            sum(subset) for size in range(9) for subset in combinations(lengths, size)
        )
        assert selected <= Counter(lengths)
        assert sum(selected.elements()) == max(
            total for total in subset_sums if total <= capacity
        )


@pytest.mark.parametrize("copies", [1, 10**12])
def test_packing_plan_beats_best_fit_at_any_corpus_size(copies):
    # Best fit needs three sequences (5+4, 4+3+2, 2); the optimum is two (5+3+2, 4+4+2).
    *_, last_slot = plan_slots({5: copies, 4: 2 * copies, 3: copies, 2: 2 * copies}, 10)
    assert (
        last_slot.first_sequence
        + (last_slot.end_rank - last_slot.first_rank) // last_slot.each
        == 2 * copies
    )


def test_packed_sequences_contain_every_piece_once_without_gaps(spark):
    rows = [(n, generate_text(n, n % 40)) for n in range(200)] + [
        (n, "a copy") for n in range(1000, 1700)
    ]
    rows += make_edge_case_rows()
    encoding = Encoding.from_file(spark, tokenizer_path(VOCABULARY_FILE), end_id=0)
    packed_df = pack_pieces(
        tokenize_and_split(
            documents(spark, rows, CONFLICTING_COLUMN_NAMES), encoding, 128
        ),
        128,
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    expected = Counter()
    for doc_id, text in rows:
        ids = [*ids_of(text), 0]
        for start in range(0, len(ids), 128):
            expected[doc_id, start // 128, start, tuple(ids[start : start + 128])] += 1
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for piece in packed_df.orderBy("offset").collect():
        ids = sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        assert piece.offset == sequence_lengths[piece.sequence_id]
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        sequence_lengths[piece.sequence_id] += piece.length
        actual[piece.doc_id, piece.piece, piece.start, tuple(ids)] += 1
    assert actual == expected
    assert max(sequence_lengths.values()) <= 128
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert len(sequence_lengths) <= -(-sum(sequence_lengths.values()) // 128) + 1
