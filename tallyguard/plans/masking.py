"""Mask account IDs for data sharing and look up accounts in masked data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyguard.jobs.publishing import build_token_map, export_masked
from tallyguard.operators import masking
from tallyguard.operators.cleaning import to_silver, to_unmasked_silver
from tallyguard.operators.investigation import lookup_account_activity
from tallyguard.sources.catalog import TOKEN_MAP
from tallyguard.sources.inputs import read_bronze, read_input
from tallyguard.sources.lake import Lake
from tallyguard.sources.scratch import Scratch

# Insecure placeholder for demos. Pass your own secret for real account data.
DEMO_SECRET = "demo-secret"


def masked_bronze_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export all bronze rows, including invalid ones, to a new folder with both account IDs masked.

    Intended for users who need the raw data but are not authorised to see account IDs. ``folder``
    defaults to a path under the shared scratch directory. Returns the exported rows.
    """
    folder = folder or f"{Scratch(spark, 'masked_export').path}/rows"
    return export_masked(read_bronze(spark, data_dir), folder)


def mask_token_map(
    spark: SparkSession, data_dir: str, secret: str = DEMO_SECRET
) -> DataFrame:
    """Build the restricted table that maps each unmasked ID to its tokens.

    It lets authorised staff re-identify an account or migrate stored data from unkeyed to keyed
    tokens. The secret itself is not stored.
    """
    lake = Lake.fresh(spark, "token_map")
    build_token_map(lake, read_bronze(spark, data_dir), secret)
    return lake.table(TOKEN_MAP).read()


def masked_views_by_role(
    spark: SparkSession, data_dir: str, secret: str = DEMO_SECRET
) -> DataFrame:
    """Create a transaction view for each reader role according to the masking policy table.

    IDs are unmasked, hashed, hashed with a key or redacted. Returns row counts per role, column and
    visible value so the policy owner can verify the policies.
    """
    bronze_df = read_bronze(spark, data_dir)
    policies = masking.read_policies(read_input(spark, data_dir, "mask_policies"))
    masking.create_role_views(bronze_df, policies, secret)
    return masking.count_visible_values(bronze_df, policies, secret)


def mask_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find masked IDs that map to more than one unmasked ID.

    Masking strips the letters C and M, so a customer and a merchant with the same digits collide.
    Returns one row per colliding token, with its occurrence count.
    """
    return masking.find_mask_collisions(read_bronze(spark, data_dir))


def mask_linkage_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a known transaction reveals its sender's token, under any masking method.

    Anyone with a receipt can look up the transaction and track that token across the table. Returns
    one row per set of quasi-identifiers, to help decide which fields to generalise before sharing.
    """
    return masking.linkage_risk(to_unmasked_silver(read_bronze(spark, data_dir)))


def masked_account_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query masked silver for the unmasked account IDs and date ranges requested by investigators.

    The requested IDs are masked so the data never needs unmasking. Returns one row per request,
    with the account's sent and received totals for the range, or zeros if there was no activity.
    """
    lookups_df = read_input(spark, data_dir, "account_lookups")
    return lookup_account_activity(to_silver(read_bronze(spark, data_dir)), lookups_df)
