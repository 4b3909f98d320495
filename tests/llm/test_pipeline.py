"""Test the corpus pipeline on injected cases, edge-case rows, empty tables and failure recovery."""

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import lit

import corpus_pipeline
from tallyguard.sources.scratch import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    junk,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
    write_tables,
)
from tests.llm.test_decontamination import long_documents, fitted_passage_counts


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path):
    benchmark_text = generate_text("item", 30)
    block = generate_text("block", 360)
    injected_rows = [
        *((doc_id, junk(doc_id)) for doc_id in range(100, 112)),
        (200, generate_text(1, 200)),
        (201, f"{generate_text(201, 400)}\n{block}"),
        (202, f"{block}\n{generate_text(202, 400)}"),
        (300, replace_random_words(generate_text(2, 200), 1, 0.005)),
        (400, f"{generate_text(400, 100)} {benchmark_text}"),
    ]
    rows = (
        [(doc_id, generate_text(doc_id, 200)) for doc_id in range(40)]
        + injected_rows
        + make_edge_case_rows()
    )
    labels = [(doc_id, 1) for doc_id in (*range(30), *range(901, 909))]
    labels += [(doc_id, 0) for doc_id in range(100, 108)]
    data_dir = write_tables(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )

    docs_df, id_columns = spark.read.parquet(f"{data_dir}/documents.parquet"), [
        "doc_id"
    ]
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), removed_ids in zip(
        filter_stages, (range(100, 112), [200], [300, 907], [400])
    ):
        input_df = docs_df.select(
            "*", *(lit(1).alias(name) for name in CONFLICTING_COLUMN_NAMES)
        )
        output_df = materialize(stage(spark, input_df, data_dir), "test")
        assert output_df.dtypes == docs_df.dtypes
        assert sorted(
            docs_df[id_columns].exceptAll(output_df[id_columns]).collect()
        ) == [(doc_id,) for doc_id in removed_ids]
        docs_df = output_df

    changed = [row for row in docs_df.collect() if (row.doc_id, row.text) not in rows]
    assert [(row.doc_id, row.n_chars) for row in changed] == [
        (202, len(changed[0].text))
    ]
    assert (
        pack_stage(spark, docs_df, data_dir).filter("piece = 0").count()
        == docs_df.count()
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    stage_calls = []

    def make_filter_stage(condition):
        def stage(spark, docs_df, sf_dir):
            stage_calls.append(condition)
            return docs_df.filter(condition)

        return stage

    def run_pipeline(data_dir, second_condition):
        stages = [
            ("first", make_filter_stage("doc_id > 1")),
            ("second", make_filter_stage(second_condition)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, data_dir, f"{tmp_path}/stages")

    data_dir = write_tables(tmp_path, documents=[(1, "a"), (2, "b"), (3, "c")])
    with pytest.raises(ArithmeticException):
        run_pipeline(data_dir, "1 / (3 - doc_id) > 0")
    assert [row.text for row in run_pipeline(data_dir, "doc_id < 3").collect()] == ["b"]
    assert stage_calls.count("doc_id > 1") == 1
    with pytest.raises(ValueError, match="was made from"):
        run_pipeline(f"{tmp_path}/other", "true")


def test_decontamination_fits_latent_space_on_all_passages(
    spark, tmp_path, monkeypatch
):
    metadata_columns = {name: lit(None) for name in ("lang", "source", "n_chars")}
    docs_df = long_documents(spark).withColumns(metadata_columns)
    passage_counts = fitted_passage_counts(monkeypatch)
    data_dir = write_tables(tmp_path, benchmark=[(1, generate_text(7, 30))])
    decontaminated_df = corpus_pipeline.drop_benchmark_leaks(spark, docs_df, data_dir)
    assert passage_counts == [60_001]
    assert {row.doc_id for row in decontaminated_df.select("doc_id").collect()} == set(
        range(200)
    ) - {7}
