"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    from_json,
    get,
    length,
    lit,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def document_key() -> list[Column]:
    """Return ``id`` and ``version``, which identify a document even with duplicate or null ids.

    Rows with the same id and text count as one document. Null ids sort last.
    """
    return [
        coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)).alias("id"),
        xxhash64("text").alias("version"),
    ]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once per row.

    The optimizer may inline a named column into the lambda of a higher-order function, where it
    would be recomputed for every element. It never inlines the argument of such a function.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def array_literal(value: Any, data_type: str) -> Column:
    """Build a large array literal from one JSON string instead of passing each element to Spark."""
    return from_json(lit(json.dumps(value)), data_type)


def index_range(count: Column) -> Column:
    """Return the indices from 0 to ``count - 1``, or an empty array if count is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def total(numbers: Column) -> Column:
    """Return the sum of an integer array."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Return inclusive prefix sums using a Hillis-Steele scan; appending would be quadratic."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(sums, lambda x, i: coalesce(x + get(sums, i - stride), x))

    def scan(values: Column) -> Column:
        num_levels = length(F.bin(size(values)))
        return aggregate(index_range(num_levels), values, scan_step)

    return let(numbers, scan)
