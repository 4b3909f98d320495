from pathlib import Path

import pytest

from tallyguard import cli
from tallyguard.sources.scratch import generate_unique_name
from tests.support import at, bag, write_landing_csv, tx, write_tables


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Provide a function that runs a CLI command in the test Spark session and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        cli.main(args)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def environment(tmp_path):
    settings = (
        f"mine: {{database: {generate_unique_name('mine')}, gold_tables: [summary]}}"
    )
    (tmp_path / "settings.yaml").write_text(settings)
    return ["mine", f"--settings={tmp_path}/settings.yaml", f"--root={tmp_path}/lake"]


def test_batch_reports_row_count_per_layer(run, environment, tmp_path):
    rows = [
        tx(),
        tx(amount=20000.0, isFraud=1),
        tx(type="DEBIT"),
        tx(amount=0.0, isFraud=9),
    ]
    write_landing_csv(tmp_path / "lake" / "landing", "a.csv", rows)
    assert (
        run("batch", *environment)
        == "bronze: 4 rows\nsilver: 3 rows\ngold.summary: 2 rows\n"
    )


def test_stream_ingests_exported_files(spark, run, environment, tmp_path):
    data_dir = write_tables(tmp_path, transactions_raw=[tx(), tx(), tx(), tx(step=30)])
    source_path = f"{data_dir}/transactions_raw.parquet"
    assert run("export", *environment, source_path, "--rows-per-file=2").endswith(
        ": 3 new files\n"
    )
    run("stream", *environment, "--layers", "bronze")
    run("compact", *environment)
    bronze_df = spark.read.parquet(f"{tmp_path}/lake/tables/transactions_raw")
    assert bag(bronze_df, "step") == {(1,): 3, (30,): 1}


def test_merge_supports_insert_upsert_and_restate_modes(
    spark, run, environment, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        transactions_raw=[tx(), tx(step=2)],
        transactions_incoming=[
            tx(isFraud=1, ingestion_timestamp=at(days=1)),
            tx(step=3),
        ],
        transactions_restated=[tx(step=2, amount=None)],
    )
    loads = [
        ("raw", "insert", 2),
        ("incoming", "upsert", 3),
        ("restated", "restate", 2),
    ]
    for load_id, mode, row_count in loads:
        delivery_path = f"{data_dir}/transactions_{load_id}.parquet"
        stdout = run(
            "merge",
            *environment,
            delivery_path,
            f"--load-id={load_id}",
            f"--mode={mode}",
        )
        assert stdout.endswith(f": {row_count} rows\n")
    silver_df = spark.table(stdout.splitlines()[-1].partition(":")[0])
    assert bag(silver_df, "step", "isFraud") == {(1, 1): 1, (3, 0): 1}


def test_publish_writes_masked_export_to_target_folder(
    spark, run, environment, tmp_path
):
    write_landing_csv(tmp_path / "lake" / "landing", "a.csv", [tx(), tx(amount=None)])
    (tmp_path / "secret").write_text("made up for the test\n")
    run("batch", *environment, "--layers", "bronze")
    stdout = run(
        "publish",
        *environment,
        f"{tmp_path}/shared",
        f"--secret-file={tmp_path}/secret",
    )
    assert "account_tokens" in stdout
    exported_df = spark.read.parquet(f"{tmp_path}/shared")
    assert bag(exported_df.selectExpr("length(nameOrig)")) == {(64,): 2}


def test_query_accepts_parameters_and_writes_output(spark, run, sample_dir, tmp_path):
    date_args = ["--set", "first_date=2024-01-10", "last_date=2024-01-10"]
    run(
        "query",
        "report_range_by_type",
        sample_dir,
        *date_args,
        f"--output={tmp_path}/totals",
    )
    assert set(bag(spark.read.parquet(f"{tmp_path}/totals"), "active_days")) == {(1,)}
    assert "|isFraud|row_count|" in run("query", "fraud_split", sample_dir)
    with pytest.raises(SystemExit, match="no parameter first_date"):
        run("query", "fraud_split", sample_dir, *date_args)


def test_queries_are_listed_and_described(run):
    assert "fraud_split: Transactions per fraud label." in run("list")
    assert "last_training_step=504" in run("describe", "fraud_classifier")


def test_every_query_is_documented():
    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert [
        name for name in cli.discover_queries() if f"| `{name}` |" not in query_docs
    ] == []
