"""Test the outputs that the built-in corpus queries derive from their operators."""

import struct
import zlib
from hashlib import sha256

import pytest
from pyspark.sql.functions import avg, expr

from tallyguard.llm import __main__ as command_line
from tallyguard.llm import queries
from tests.llm.corpus import (
    junk,
    labelled_urls,
    make_edge_case_rows,
    generate_text,
    write_tables,
)
from tests.llm.test_tokens import ids_of

NATIVE_QUERIES = [
    queries.secret_spans,
    queries.url_verdicts,
    queries.voted_quality,
    queries.deduplicated_lines,
]
OTHER_QUERIES = [
    queries.stored_token_ids,
    queries.quality_scores,
    queries.deduplicated_passages,
    queries.packed_sequences,
    queries.near_duplicate_groups,
    queries.benchmark_leaks,
]


@pytest.mark.parametrize(
    "query", NATIVE_QUERIES + OTHER_QUERIES, ids=lambda query: query.__name__
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize("query", NATIVE_QUERIES, ids=lambda query: query.__name__)
def test_native_query_plans_contain_no_python_operators(spark, tmp_path, query):
    urls = labelled_urls()
    pages = [(page_id, url) for page_id, (url, _) in enumerate(urls)]
    data_dir = write_tables(
        tmp_path, documents=make_edge_case_rows(), pages=pages, labelled_urls=urls
    )
    plan = query(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )


def test_quality_scores_predict_held_out_labels(spark, month_dir):
    labels_df = spark.read.parquet(f"{month_dir}/labels.parquet")
    held_out_df = (
        queries.quality_scores(spark, month_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    recalls = (
        held_out_df.groupBy("quality")
        .agg(avg(expr("int(predicted = quality)")))
        .collect()
    )
    assert len(recalls) == 2 and all(recall > 0.95 for _, recall in recalls)


def test_secret_counts_and_digest_include_only_known_patterns(spark, tmp_path):
    # Both credentials are fake.
    rows = [(1, "é token=0a1b2c3d4e5f6a7b q7Zp3LmX9vTb2RwK8yNc5HdJ"), (2, None)]
    pattern_spans = "assign:2:24,hex:8:24"
    spans_df = queries.secret_spans(spark, write_tables(tmp_path, documents=rows))
    assert sorted(spans_df.collect()) == [
        (
            1,
            1,
            0,
            1,
            sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},entropy:25:49",
        ),
        (2, 0, 0, 0, sha256().hexdigest(), ""),
    ]


def test_assignment_span_includes_keyword_but_min_length_applies_to_value(
    spark, tmp_path
):
    # All credentials are fake.
    rows = [(1, f"😀 Api_Key' : '{'x' * 12}' password={'x' * 11} AKIA{'Z' * 14}")]
    (result,) = queries.secret_spans(
        spark, write_tables(tmp_path, documents=rows)
    ).collect()
    pattern_spans = "assign:2:26,access:49:67"
    assert result == (
        1,
        1,
        1,
        0,
        sha256(pattern_spans.encode()).hexdigest(),
        pattern_spans,
    )


def test_stored_token_ids_reports_offset_and_checksum(spark, tmp_path):
    data_dir = write_tables(tmp_path, documents=[(9, "Some words."), (4, None)])
    ids = [*ids_of("Some words."), 2]
    assert sorted(
        queries.stored_token_ids(spark, data_dir, f"{tmp_path}/ids").collect()
    ) == [
        (4, 0, 1, zlib.crc32(struct.pack("<I", 2))),
        (9, 1, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))),
    ]


def test_short_and_repetitive_texts_are_rejected_regardless_of_votes(spark, tmp_path):
    def make_repetitive_text(filler_words):
        return f"{generate_text('refrain', 15)} {generate_text('other', filler_words)} {generate_text('refrain', 15)}"

    texts = [
        None,
        generate_text(1, 19),
        make_repetitive_text(69),
        junk(0),
        generate_text(1, 20),
        make_repetitive_text(70),
    ]
    texts += [generate_text(seed, 100) for seed in range(20)]
    result_df = queries.voted_quality(
        spark, write_tables(tmp_path, documents=enumerate(texts))
    )
    verdicts = result_df.orderBy("doc_id").select("base_failed", "kept").take(6)
    assert verdicts == [(True, False)] * 3 + [(False, False)] + [(False, True)] * 2


def test_cli_exposes_every_query_and_writes_output(spark, tmp_path, monkeypatch):
    assert set(command_line.QUERIES) == {*NATIVE_QUERIES, *OTHER_QUERIES}
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    data_dir = write_tables(tmp_path, documents=[(4, None)])
    output_dir = f"{tmp_path}/result"
    token_dir = f"{tmp_path}/ids"
    command_line.main(["stored_token_ids", data_dir, output_dir, "--folder", token_dir])
    assert spark.read.parquet(output_dir).select("doc_id", "n_tokens").collect() == [
        (4, 1)
    ]
    assert list(tmp_path.glob("ids/shards/*.orc"))
