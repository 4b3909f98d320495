"""Validation of archived CSV lines against the source schema."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct, when
from pyspark.sql.types import StructType

from tallyguard.functions.csv_fields import (
    field_at,
    field_count,
    matches_schema_fast,
    split_leading_fields,
    parse_field,
)
from tallyguard.sources.schema import SOURCE_SCHEMA


def parse_valid_records(
    lines: DataFrame, schema: StructType = SOURCE_SCHEMA
) -> DataFrame:
    """Parse the lines that match the schema into bronze rows."""
    return (
        _parse_and_validate(lines, schema)
        .filter("reason IS NULL")
        .selectExpr(
            "record.*", "landed_at AS ingestion_timestamp", "file_name AS source_file"
        )
    )


def corrupt_lines(lines: DataFrame, schema: StructType = SOURCE_SCHEMA) -> DataFrame:
    """Return malformed lines with their file name, line number and first failure reason.

    A regex fast path accepts nearly all lines, so only the remainder need to be parsed.
    """
    return (
        _parse_and_validate(
            lines.filter(~matches_schema_fast("line_text", schema)), schema
        )
        .filter("reason IS NOT NULL")
        .select("file_name", "line_no", "line_text", "reason")
    )


def _parse_and_validate(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add each line's typed ``record`` and failure ``reason``, which is null for valid lines."""
    parsed = split_leading_fields("line_text", len(schema))
    # Wrapping the result in a generator stops Spark from re-parsing the line for every field.
    split_lines = lines.select("*", inline(array(struct(parsed.alias("text")))))
    raw_fields = [field_at("text", position) for position in range(len(schema))]
    values = [
        parse_field(raw, field.dataType) for raw, field in zip(raw_fields, schema)
    ]
    parse_failures = [
        raw.isNotNull() & value.isNull() for raw, value in zip(raw_fields, values)
    ]
    reason = (
        when(matches_schema_fast("line_text", schema), None)
        .when(field_count("line_text") < len(schema), "too_few_fields")
        .when(field_count("line_text") > len(schema), "too_many_fields")
        .when(reduce(or_, parse_failures), "bad_value")
    )
    record = struct(*[value.alias(name) for value, name in zip(values, schema.names)])
    return split_lines.select(
        *lines.columns, record.alias("record"), reason.alias("reason")
    )
