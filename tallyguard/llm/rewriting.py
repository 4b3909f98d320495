"""Apply the edits from a corpus-wide comparison to each document."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from tallyguard.llm.expressions import document_key
from tallyguard.operators.joins import join_summary


def original_text() -> Column:
    """Return the unedited text column, for use in the ``columns`` passed to ``apply_edits``."""
    return col("row.text")


def apply_edits(
    docs: DataFrame, edits: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Set ``columns`` from ``edits``, which must have at most one row per ``id`` and ``version``.

    The columns of ``edits`` are null for unmatched documents. Document columns are packed into a
    struct during the join to avoid name collisions with the edit columns.
    """
    packed = docs.select(*document_key(), struct("*").alias("row"))
    edited = col("row")
    for name, value in columns.items():
        edited = edited.withField(name, value)
    joined = join_summary(packed, edits, ["id", "version"], "left")
    return joined.select(edited.alias("row")).select("row.*")
