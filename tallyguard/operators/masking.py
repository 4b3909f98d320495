"""Account ID masking, role-based masking policies and masking audits."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tallyguard.functions.accounts import (
    CUSTOMER,
    MERCHANT,
    account_key,
    keyed_id,
    masked_id,
    pack_id,
    prefix_masked_id,
    redact_id,
    unpack_id,
)
from tallyguard.functions.columns import quoted, sum_if
from tallyguard.sources.inputs import collect_config_rows
from tallyguard.sources.schema import ACCOUNT_COLUMNS

# What an attacker may know about a transaction besides its type, as SQL for time and amount.
QUASI_IDENTIFIERS = {
    "hour and exact amount": "step, amount",
    "exact amount": "0, amount",
    "hour and amount in hundreds": "step, rint(amount / 100)",
}


def mask_accounts(
    rows: DataFrame, columns: Sequence[str] = ACCOUNT_COLUMNS
) -> DataFrame:
    """Replace account IDs with masked IDs, keeping the column names."""
    return rows.withColumns({column: masked_id(column) for column in columns})


def with_account_keys(rows: DataFrame) -> DataFrame:
    """Replace both IDs with their account keys, which group exactly as masked IDs do.

    Keys are short and need no hashing, but they expose the IDs. Use them for grouping within a
    query: masking them at the end gives the same tokens as masking at the start.
    """
    return rows.withColumns({column: account_key(column) for column in ACCOUNT_COLUMNS})


def pack_accounts(
    rows: DataFrame, columns: Sequence[str] = ACCOUNT_COLUMNS
) -> DataFrame:
    """Pack already masked IDs to reduce shuffle size. Grouping is unaffected."""
    return rows.withColumns({column: pack_id(column) for column in columns})


def unpack_accounts(
    rows: DataFrame, columns: Sequence[str] = ACCOUNT_COLUMNS
) -> DataFrame:
    """Restore masked IDs packed by :func:`pack_accounts`."""
    return rows.withColumns({column: unpack_id(column) for column in columns})


def count_id_occurrences(rows: DataFrame) -> DataFrame:
    """Count how often each raw, non-null ID occurs as sender or recipient."""
    return (
        rows.select(explode(array(*ACCOUNT_COLUMNS)).alias("account_id"))
        .filter(col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(count("*").alias("mentions"))
    )


def token_map(rows: DataFrame, secret: str) -> DataFrame:
    """Map each cleartext ID to its three tokens. Anyone with this map can reverse the masking."""
    return count_id_occurrences(rows).select(
        "account_id",
        masked_id("account_id").alias("masked_id"),
        prefix_masked_id("account_id").alias("prefix_masked_id"),
        keyed_id("account_id", secret).alias("keyed_id"),
        "mentions",
    )


def find_mask_collisions(rows: DataFrame) -> DataFrame:
    """Return masked IDs shared by multiple cleartext IDs, with their total occurrence counts."""
    account_id = col("account_id")
    has_both_types = bool_or(account_id.startswith(CUSTOMER)) & bool_or(
        account_id.startswith(MERCHANT)
    )
    return (
        count_id_occurrences(rows)
        .groupBy(account_key(account_id).alias("masked_id"))
        .agg(
            count("*").alias("id_count"),
            F.min(account_id).alias("first_id"),
            F.max(account_id).alias("last_id"),
            F.sum("mentions").alias("mentions"),
            has_both_types.alias("customer_and_merchant"),
        )
        .filter(col("id_count") > 1)
        .transform(mask_accounts, ["masked_id"])
    )


def linkage_risk(silver: DataFrame) -> DataFrame:
    """Compute the share of rows that each set of quasi-identifiers links to a single sender."""
    group_cols = ["knowledge", "time", "type", "sum"]
    stack_args = ", ".join(
        f"'{name}', {exprs}" for name, exprs in QUASI_IDENTIFIERS.items()
    )
    return (
        silver.selectExpr(
            "nameOrig",
            "type",
            f"stack({len(QUASI_IDENTIFIERS)}, {stack_args}) AS (knowledge, time, sum)",
        )
        .groupBy(group_cols)
        .agg(
            count("*").alias("rows"), (count_distinct("nameOrig") == 1).alias("telling")
        )
        .groupBy("knowledge")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_if("telling", "rows").alias("exposed_rows"),
        )
        .withColumn("exposed_share", col("exposed_rows") / col("row_count"))
    )


@dataclass(frozen=True)
class MaskingPolicy:
    """A role's masking treatment for each account column: ``clear``, ``hash`` or ``keyed``.

    Any other value falls back to redaction, so a typo never exposes an ID.
    """

    role: str
    treatments: Mapping[str, str | None]

    def shown(self, column: str, account_id: Column, secret: str) -> Column:
        match self.treatments.get(column):
            case "clear":
                return account_id
            case "hash":
                return masked_id(account_id)
            case "keyed":
                return keyed_id(account_id, secret)
            case _:
                return redact_id(account_id)


def read_policies(table: DataFrame) -> list[MaskingPolicy]:
    """Load policies from rows of ``reader_role``, ``orig_treatment`` and ``dest_treatment``."""
    return [
        MaskingPolicy(
            row.reader_role,
            {"nameOrig": row.orig_treatment, "nameDest": row.dest_treatment},
        )
        for row in collect_config_rows(table)
    ]


def apply_policy(rows: DataFrame, policy: MaskingPolicy, secret: str) -> DataFrame:
    """Apply a masking policy to the account columns. Other columns are unchanged."""
    return rows.withColumns(
        {
            column: policy.shown(column, col(column), secret)
            for column in ACCOUNT_COLUMNS
        }
    )


def create_role_views(
    rows: DataFrame,
    policies: Sequence[MaskingPolicy],
    secret: str,
    prefix: str = "transactions_for",
) -> dict[str, str]:
    """Create one temporary view per role and return the view names keyed by role.

    The views are session-scoped because a persistent view would store the secret in the catalog.
    View names are case-insensitive, so role characters outside ``[a-z0-9_]`` are hex-escaped.
    """
    views = {}
    for policy in policies:
        escaped_role = re.sub(
            "[^a-z0-9_]", lambda match: f"%{ord(match[0]):x};", policy.role
        )
        views[policy.role] = quoted(f"{prefix}_{escaped_role}")
        apply_policy(rows, policy, secret).createOrReplaceTempView(views[policy.role])
    return views


def count_visible_values(
    rows: DataFrame, policies: Sequence[MaskingPolicy], secret: str
) -> DataFrame:
    """Count rows by role, account column and the value visible to that role.

    The table is scanned once for all roles, and each policy is applied once per distinct ID.
    """
    id_counts = (
        rows.unpivot([], list(ACCOUNT_COLUMNS), "column_name", "account_id")
        .groupBy("column_name", "account_id")
        .count()
    )
    sender_col, recipient_col = ACCOUNT_COLUMNS
    account_id = col("account_id")
    is_sender = col("column_name") == sender_col
    role_structs = [
        struct(
            lit(policy.role),
            when(is_sender, policy.shown(sender_col, account_id, secret)).otherwise(
                policy.shown(recipient_col, account_id, secret)
            ),
        )
        for policy in policies
    ]
    visible_values = array(*role_structs).cast(
        "array<struct<reader_role: string, shown_value: string>>"
    )
    return (
        id_counts.select("column_name", "count", inline(visible_values))
        .groupBy("reader_role", "column_name", "shown_value")
        .agg(F.sum("count").alias("row_count"))
    )
