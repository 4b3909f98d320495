import re
from collections import Counter

import pytest

from tallyguard.operators.masking import (
    create_role_views,
    read_policies,
    count_visible_values,
)
from tallyguard.plans import changes, layers
from tallyguard.plans.masking import mask_token_map
from tallyguard.sources.catalog import BRONZE
from tallyguard.sources.inputs import read_bronze, read_input
from tallyguard.sources.schema import ACCOUNT_COLUMNS
from tests.support import bag

# Dummy secret for testing only.
SECRET = "not-a-real-secret"


def test_role_views_match_visible_value_counts_and_preserve_other_columns(
    spark, awkward_dir
):
    bronze_df = read_bronze(spark, awkward_dir)
    policies = read_policies(read_input(spark, awkward_dir, "mask_policies"))
    visible = Counter()
    for role, view_name in create_role_views(bronze_df, policies, SECRET).items():
        view_df = spark.table(view_name)
        assert bag(view_df.drop(*ACCOUNT_COLUMNS)) == bag(
            bronze_df.drop(*ACCOUNT_COLUMNS)
        )
        for column in ACCOUNT_COLUMNS:
            visible.update(
                (role, column, value, n) for (value,), n in bag(view_df, column).items()
            )
    assert visible == bag(count_visible_values(bronze_df, policies, SECRET))


def test_keyed_tokens_are_unique_and_secret_is_not_stored(spark, awkward_dir):
    tokens = mask_token_map(spark, awkward_dir, SECRET).collect()
    assert len({row.keyed_id for row in tokens}) == len(tokens)
    assert SECRET not in str(tokens)


@pytest.mark.parametrize(
    "query",
    [
        layers.gold_clustered_slice,
        layers.layer_reconciliation,
        changes.gold_velocity_late_repair,
    ],
)
def test_silver_and_gold_tables_store_only_masked_ids(spark, sample_dir, query):
    existing_databases = set(spark.catalog.listDatabases())
    query(spark, sample_dir)
    (database,) = set(spark.catalog.listDatabases()) - existing_databases
    stored_ids = set()
    for table in spark.catalog.listTables(database.name):
        if table.tableType == "EXTERNAL" and table.name != BRONZE.name:
            df = spark.table(f"{database.name}.{table.name}")
            for column in set(ACCOUNT_COLUMNS) & set(df.columns):
                stored_ids |= {value for (value,) in bag(df, column)}
    assert stored_ids
    assert all(re.fullmatch("[0-9a-f]{64}", value) for value in stored_ids)
