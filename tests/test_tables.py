import os
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tallyguard.settings import Settings
from tallyguard.sources.inputs import (
    MAX_CONFIGURATION_ROWS,
    collect_config_rows,
    read_bronze,
    register_bronze,
)
from tallyguard.sources.lake import Lake
from tallyguard.sources.rewrites import PartitionRewrites
from tallyguard.sources.scratch import Scratch, get_shared_folder, generate_unique_name
from tallyguard.sources.tables import LOAD_ID, Table, TableSpec
from tests.support import bag

DAY_PARTITIONED_SPEC = TableSpec("numbers", "gold", "It's a {test}", ("day",))
LOAD_PARTITIONED_SPEC = replace(DAY_PARTITIONED_SPEC, partition_by=(LOAD_ID,))


def numbers(spark, row_count):
    return spark.range(row_count).selectExpr("id", "int(id % 3) AS day")


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_overwrite_replace_partitions_and_append(spark, table_format):
    table = Lake.fresh(spark, "test", Settings(table_format=table_format)).table(
        DAY_PARTITIONED_SPEC
    )
    assert table.overwrite(numbers(spark, 9)) == 9
    assert table.replace_partitions(numbers(spark, 1)) == 1
    assert table.append(numbers(spark, 2)) == 2
    assert bag(table.read(), "day") == {(0,): 2, (1,): 4, (2,): 3}
    assert table.overwrite(numbers(spark, 1)) == 1
    assert table.partitions() == [{"day": "0"}]


@pytest.mark.parametrize("layout", [(), ("day",)])
def test_failed_overwrite_preserves_existing_rows(spark, lake, layout):
    table = lake.table(replace(DAY_PARTITIONED_SPEC, partition_by=layout))
    table.overwrite(numbers(spark, 10))
    with pytest.raises(PySparkException, match="made up"):
        table.overwrite(
            numbers(spark, 5).filter("id < 4 OR boolean(raise_error('made up'))")
        )
    assert table.read().count() == 10
    assert table.overwrite(table.read().filter("id < 2")) == table.read().count() == 2


def test_overwrite_recovers_from_interrupted_directory_swap(spark, lake, monkeypatch):
    table = lake.table(DAY_PARTITIONED_SPEC)
    table.overwrite(numbers(spark, 1))
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_move_next_in", lambda _: None)
        table.overwrite(numbers(spark, 5))
    assert table.read().count() == 5


def test_table_metadata_includes_comment_and_tier(spark, lake):
    table = lake.table(DAY_PARTITIONED_SPEC)
    table.overwrite(numbers(spark, 1))
    assert (
        spark.catalog.getTable(table.name).description == DAY_PARTITIONED_SPEC.comment
    )
    assert (
        spark.sql(f"SHOW TBLPROPERTIES {table.name} ('quality')").first().value
        == "gold"
    )


def test_partitioning_and_clustering_are_mutually_exclusive():
    with pytest.raises(ValueError, match="not both"):
        replace(DAY_PARTITIONED_SPEC, cluster_by=("id",))


def test_replace_partitions_requires_matching_partition_layout(spark, lake):
    lake.table(replace(DAY_PARTITIONED_SPEC, partition_by=())).overwrite(
        numbers(spark, 9)
    )
    partitioned_table = lake.table(DAY_PARTITIONED_SPEC)
    with pytest.raises(ValueError, match="another layout"):
        partitioned_table.replace_partitions(numbers(spark, 1))
    assert partitioned_table.read().count() == 9
    partitioned_table.overwrite(numbers(spark, 9))
    partitioned_table.replace_partitions(numbers(spark, 1))
    assert bag(partitioned_table.read(), "day") == {(0,): 1, (1,): 3, (2,): 3}


def test_put_load_is_idempotent(spark, lake):
    table = lake.table(LOAD_PARTITIONED_SPEC)
    for load_id in ("a/b=c 1%", "a/b=c 1%", "other"):
        table.put_load(numbers(spark, 4), load_id)
    assert bag(table.read(), LOAD_ID) == {("a/b=c 1%",): 4, ("other",): 4}
    assert {partition[LOAD_ID] for partition in table.partitions()} == {
        "a/b=c 1%",
        "other",
    }


def test_data_files_are_recovered_after_catalog_entry_is_dropped(spark, lake):
    table = lake.table(LOAD_PARTITIONED_SPEC)
    table.put_load(numbers(spark, 4), "007")
    spark.sql(f"DROP TABLE {table.name}")
    table.put_load(numbers(spark, 1), "next")
    assert bag(table.read(), LOAD_ID) == {("007",): 4, ("next",): 1}


def test_rewrite_can_read_from_target_and_empty_a_partition(spark, lake):
    table = lake.table(DAY_PARTITIONED_SPEC)
    partition_filter = {"day": [0, 1]}
    table.overwrite(numbers(spark, 9))
    PartitionRewrites(table).apply(
        "fix", partition_filter, table.read(partition_filter).filter("id = 3")
    )
    assert PartitionRewrites(table).is_applied("fix")
    spark.sql(f"DROP TABLE {table.name}")
    assert sorted(bag(table.read(), "id")) == [(2,), (3,), (5,), (8,)]
    table.overwrite(numbers(spark, 9))
    assert not PartitionRewrites(table).is_applied("fix")


def test_partition_discovery_skips_emptied_partition(spark, lake):
    table = lake.table(replace(DAY_PARTITIONED_SPEC, partition_by=("day", LOAD_ID)))
    table.put_load(numbers(spark, 2), "first")
    PartitionRewrites(table).apply("fix", {"day": [0]}, table.read().filter("false"))
    spark.sql(f"DROP TABLE {table.name}")
    assert table.partitions() == [{"day": "1", LOAD_ID: "first"}]


def test_relative_paths_resolve_against_working_directory(spark, sample_dir, tmp_path):
    settings = Settings(
        generate_unique_name("relative"), root=os.path.relpath(tmp_path / "lake")
    )
    lake = Lake.open(spark, settings)
    table_name = lake.qualified("history", "bronze")
    register_bronze(spark, os.path.relpath(sample_dir), table_name)
    assert spark.table(table_name).count() == read_bronze(spark, sample_dir).count()
    lake.table(DAY_PARTITIONED_SPEC).overwrite(numbers(spark, 1))
    assert (tmp_path / "lake" / "tables" / DAY_PARTITIONED_SPEC.name / "day=0").is_dir()


def test_scratch_cleanup_removes_only_its_own_directory(spark, tmp_path):
    (tmp_path / "mine.txt").write_text("keep")
    with Scratch(spark, "work", parent=str(tmp_path)) as scratch:
        assert scratch.save(numbers(spark, 5)).row_count == 5
        assert Path(scratch.path).is_dir()
    assert [entry.name for entry in tmp_path.iterdir()] == ["mine.txt"]


def test_scratch_parent_defaults_to_session_checkpoint_dir(spark):
    assert Scratch(spark, "work").path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_config_rows_rejects_oversized_table(spark):
    with pytest.raises(ValueError, match="at most"):
        collect_config_rows(spark.range(MAX_CONFIGURATION_ROWS + 1))
