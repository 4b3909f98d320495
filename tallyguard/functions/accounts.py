"""Account id masking and tokenization. A null id produces a null token."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    substr,
    unhex,
    when,
)

from tallyguard.functions.columns import ColumnOrName, as_column

# Prefixes of customer and merchant ids.
CUSTOMER, MERCHANT = "C", "M"
REDACTED = "REDACTED"
TOKEN_PATTERN = r"\A[0-9a-f]{64}\z"
_TOKEN_BYTES = 32


def account_key(account_id: ColumnOrName) -> Column:
    """Remove every uppercase C and M from the id. Ids with the same key mask to the same token."""
    return replace(replace(account_id, lit(CUSTOMER)), lit(MERCHANT))


def masked_id(account_id: ColumnOrName) -> Column:
    """Return the SHA-256 hash of the account key, which is the token stored in silver and gold.

    Customer C123 and merchant M123 share a token, and short ids can be recovered by brute force.
    Use :func:`keyed_id` for data that leaves the organisation.
    """
    return sha2(account_key(account_id), 256)


def pack_id(account_id: ColumnOrName) -> Column:
    """Encode a hex token as 32 bytes to halve its shuffle size.

    Other strings are preserved, and padded beyond 32 bytes to distinguish them from tokens.
    """
    text = as_column(account_id)
    padded = concat(lit(bytes(_TOKEN_BYTES + 1)), text.cast("binary"))
    return when(text.rlike(TOKEN_PATTERN), unhex(text)).otherwise(padded)


def unpack_id(packed: ColumnOrName) -> Column:
    """Decode the output of :func:`pack_id` back to the original id."""
    text = substr(packed, lit(_TOKEN_BYTES + 2)).cast("string")
    return when(length(packed) == _TOKEN_BYTES, lower(F.hex(packed))).otherwise(text)


def prefix_masked_id(account_id: ColumnOrName) -> Column:
    """Return the SHA-256 hash of the id after stripping only a leading C or M."""
    return sha2(regexp_replace(account_id, f"^[{CUSTOMER}{MERCHANT}]", ""), 256)


def keyed_id(account_id: ColumnOrName, secret: str) -> Column:
    """Hash the secret followed by the full id with SHA-256, so distinct ids get distinct tokens."""
    if not secret:
        raise ValueError("keyed masking needs a secret")
    return sha2(concat(lit(secret), account_id), 256)


def redact_id(account_id: ColumnOrName) -> Column:
    """Replace every non-null id with a constant placeholder."""
    return when(as_column(account_id).isNotNull(), REDACTED)
