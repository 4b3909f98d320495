import json
import os
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from tallyguard.jobs.bronze import (
    append_with_schema_evolution,
    infer_schema,
    validate_and_load_lines,
    load_landing,
    ingest_deliveries,
)
from tallyguard.operators.profiling import infer_types
from tallyguard.plans import ingestion, ingestion_sql
from tallyguard.settings import Pace, Settings
from tallyguard.sources.archive import restore_files
from tallyguard.sources.catalog import BRONZE
from tallyguard.sources.export import export_by_day
from tallyguard.sources.inputs import read_bronze, read_input
from tallyguard.sources.lake import Lake
from tallyguard.sources.landing import read_landing, read_untyped
from tallyguard.sources.schema import SOURCE_FIELDS
from tallyguard.streaming.layers import start_bronze
from tallyguard.streaming.replay import drain_and_stop, replay_file_arrivals
from tests.support import (
    HEADER,
    make_landing_lines,
    assert_matches_sql,
    at,
    bag,
    bronze,
    csv_line,
    write_landing_csv,
    sql,
    tx,
    write_tables,
)


def test_load_landing_adds_source_file_and_ingestion_timestamp(lake):
    write_landing_csv(lake.landing_folder, "a b+c%.csv", [tx(), tx(amount=None)])
    assert load_landing(lake) == load_landing(lake) == 2
    row = lake.table(BRONZE).read().filter("amount IS NOT NULL").first().asDict()
    age = datetime.now(UTC) - row["ingestion_timestamp"].replace(tzinfo=UTC)
    assert abs(age) < timedelta(minutes=5)
    assert row == tx(
        source_file="a b+c%.csv", ingestion_timestamp=row["ingestion_timestamp"]
    )


def test_batch_load_accepts_custom_schema_file(spark, sample_dir, tmp_path):
    fields = [{"name": "hour.no", "type": "long"}, {"name": "kind", "type": "string"}]
    (tmp_path / "schema.json").write_text(
        json.dumps({"type": "struct", "fields": fields})
    )
    loaded_df = ingestion.bronze_batch_load(
        spark, sample_dir, str(tmp_path / "schema.json")
    )
    assert loaded_df.dtypes[:3] == [
        ("hour.no", "bigint"),
        ("kind", "string"),
        ("ingestion_timestamp", "timestamp_ntz"),
    ]


def test_restore_splits_large_files_into_parts_with_headers(
    spark, awkward_dir, tmp_path
):
    folder = tmp_path / "landing"
    restore_files(
        read_input(spark, awkward_dir, "landing_lines"), str(folder), lines_per_part=10
    )
    parts = [path.read_text().split("\n") for path in folder.rglob("part-*")]
    assert parts and all(lines[0] == HEADER and len(lines) <= 12 for lines in parts)
    assert_matches_sql(
        read_landing(spark, str(folder)), awkward_dir, ingestion_sql.LOADED_BRONZE
    )


@pytest.mark.parametrize("pace", [Pace("once", 1), Pace("100 milliseconds", 2)])
def test_stream_ingests_each_file_once_across_restarts(spark, pace):
    lake = Lake.fresh(spark, "test", Settings(pace=pace))
    for name in "abc":
        write_landing_csv(lake.landing_folder, f"{name}.csv", [tx(), tx()])
    batch_sizes = [
        progress.numInputRows
        for progress in drain_and_stop(start_bronze(lake)).recentProgress
    ]
    assert max(batch_sizes) == 2 * pace.max_files_per_trigger
    write_landing_csv(lake.landing_folder, "d.csv", [tx()])
    drain_and_stop(start_bronze(lake))
    drain_and_stop(start_bronze(lake))
    rows_per_file = bag(lake.table(BRONZE).read(), "source_file")
    assert rows_per_file == {("a.csv",): 2, ("b.csv",): 2, ("c.csv",): 2, ("d.csv",): 1}


def test_stream_ingests_month_old_file_once_after_restart(lake):
    write_landing_csv(lake.landing_folder, "new.csv", [tx()])
    drain_and_stop(start_bronze(lake))
    write_landing_csv(lake.landing_folder, "old.csv", [tx()])
    old_mtime = (datetime.now(UTC) - timedelta(days=30)).timestamp()
    os.utime(f"{lake.landing_folder}/old.csv", (old_mtime, old_mtime))
    for _ in range(2):
        drain_and_stop(start_bronze(lake))
    assert bag(lake.table(BRONZE).read(), "source_file") == {
        ("new.csv",): 1,
        ("old.csv",): 1,
    }


def test_line_with_million_fields_is_loaded_and_quarantined(spark, tmp_path):
    # Synthetic, deliberately malformed lines.
    lines = [csv_line(tx()) + extra * 1_000_000 for extra in (",x", ',"x"')]
    data_dir = write_tables(
        tmp_path, landing_lines=make_landing_lines("a.csv", at(minutes=20), lines)
    )
    loaded_rows = ingestion.bronze_batch_load(spark, data_dir).collect()
    assert [row.asDict() for row in loaded_rows] == [tx()] * 2
    quarantined_df = ingestion.csv_corrupt_quarantine(spark, data_dir)
    assert bag(quarantined_df, "reason") == {("too_many_fields",): 2}


def test_batch_and_stream_cannot_write_to_same_table(spark, lake):
    stream_lake = Lake.fresh(spark, "test")
    for target_lake in (lake, stream_lake):
        write_landing_csv(target_lake.landing_folder, "a.csv", [tx()])
    load_landing(lake)
    with pytest.raises(ValueError, match="batch job"):
        start_bronze(lake)
    drain_and_stop(start_bronze(stream_lake))
    with pytest.raises(ValueError, match="written by a stream"):
        load_landing(stream_lake)
    assert stream_lake.table(BRONZE).read().count() == 1


def test_replay_preserves_file_arrival_order(spark, awkward_dir, tmp_path):
    lines_df = read_input(spark, awkward_dir, "landing_lines")
    assert list(replay_file_arrivals(lines_df, str(tmp_path))) == [5, 5]
    files_by_mtime = sorted(tmp_path.rglob("part-*"), key=os.path.getmtime)
    timestamps = [int(path.parent.parent.name.split("~")[1]) for path in files_by_mtime]
    assert len(timestamps) == 10 and timestamps == sorted(timestamps)


def test_ingest_deliveries_skips_already_loaded_deliveries(spark, lake):
    first_df = bronze(spark, [tx()] * 2)
    second_df = bronze(spark, [tx()])
    assert ingest_deliveries(lake, {"first": first_df}) == 2
    assert ingest_deliveries(lake, {"first": first_df, "second": second_df}) == 1
    assert lake.table(BRONZE).read().count() == 3


def test_schema_evolution_keeps_existing_files_and_rejects_type_changes(spark, lake):
    table = lake.table(BRONZE)
    df = bronze(spark, [tx()])
    table.overwrite(df)
    existing_files = set(table.read().inputFiles())
    append_with_schema_evolution(lake, df.select(lit("app").alias("channel"), "amount"))
    assert existing_files < set(table.read().inputFiles())
    assert bag(table.read(), "step", "channel") == {(1, None): 1, (None, "app"): 1}
    with pytest.raises(TypeError, match="amount"):
        append_with_schema_evolution(lake, df.selectExpr("string(amount) AS amount"))


def test_every_data_line_is_either_loaded_or_quarantined(spark, lake, awkward_dir):
    valid_count, corrupt_count = validate_and_load_lines(
        lake, read_input(spark, awkward_dir, "landing_lines")
    )
    _, all_rows = sql(awkward_dir, ingestion_sql.LOADED_BRONZE)
    assert valid_count + corrupt_count == len(all_rows)
    assert set(bag(lake.table(BRONZE).read())) <= set(all_rows)


def test_single_incompatible_value_widens_inferred_type(spark, tmp_path):
    (tmp_path / "b.csv").write_text("other,names\n-7,2147483648,1e3,x,\n")
    (tmp_path / "a.csv").write_text(
        'small,"big, really",real,text,never\n+1,1,1,1,\n2\n'
    )
    inferred_df = infer_types(*read_untyped(spark, str(tmp_path)))
    assert sorted(bag(inferred_df)) == [
        (1, "small", "int", 3, 3),
        (2, "big, really", "bigint", 3, 2),
        (3, "real", "double", 3, 2),
        (4, "text", "string", 3, 2),
        (5, "never", "string", 3, 0),
    ]


def test_read_landing_accepts_inferred_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("hour,,note\n1,2.5,x\n2,3,\n")
    schema = infer_schema(spark, str(tmp_path))
    assert schema.simpleString() == "struct<hour:int,field_2:double,note:string>"
    df = read_landing(spark, str(tmp_path), schema)
    assert bag(df, *schema.names) == {(1, 2.5, "x"): 1, (2, 3.0, None): 1}


def test_export_round_trip_preserves_rows(spark, awkward_dir, tmp_path):
    df = read_bronze(spark, awkward_dir)
    export_by_day(df, str(tmp_path), rows_per_file=50)
    reloaded_df = read_landing(spark, str(tmp_path), multi_line=True)
    assert bag(reloaded_df, *SOURCE_FIELDS) == bag(df.replace("", None), *SOURCE_FIELDS)


def test_stream_ingests_export_with_multiline_fields(spark):
    lake = Lake.fresh(spark, "test", Settings(multi_line=True))
    df = bronze(spark, [tx(nameOrig='C1\n"2"'), tx(step=30)])
    export_by_day(df, lake.landing_folder)
    drain_and_stop(start_bronze(lake))
    assert bag(lake.table(BRONZE).read(), *SOURCE_FIELDS) == bag(df, *SOURCE_FIELDS)


def test_export_writes_days_in_order_up_to_max_files(spark, tmp_path):
    df = bronze(spark, [tx(step=step) for step in (700, 240, 30, 30, 30, None, 2)])
    assert export_by_day(df, str(tmp_path), rows_per_file=2, max_files=5) == 5
    files_by_mtime = sorted(tmp_path.glob("day-*/part-*"), key=os.path.getmtime)
    first_steps = [
        path.read_text().split("\n")[1].split(",")[0].strip('"')
        for path in files_by_mtime
    ]
    assert first_steps == ["", "2", "30", "30", "240"]


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_export_report_reconciles_with_source_table(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    report = ingestion.landing_batch_export(spark, data_dir, rows_per_file=100)
    assert_matches_sql(
        report.select("day_no", "row_count", "total_amount"),
        data_dir,
        ingestion_sql.EXPORTED_DAYS,
    )
    for day in report.collect():
        assert day.largest_file_rows <= 100
        assert day.file_count * day.largest_file_rows >= day.row_count
