"""Batch and streaming readers for CSV landing folders."""

from __future__ import annotations

import csv
import re

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, min_by
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallyguard.functions.columns import quoted
from tallyguard.functions.csv_fields import (
    CSV_DIALECT,
    to_string_schema,
    field_at,
    split_leading_fields,
    parse_field,
)
from tallyguard.settings import Pace
from tallyguard.sources.arrivals import with_ingestion_metadata
from tallyguard.sources.schema import SOURCE_SCHEMA
from tallyguard.sources.tables import UNLIMITED_FILE_AGE

_READ_OPTIONS = {**CSV_DIALECT, "header": "true", "recursiveFileLookup": "true"}
# U+FFFF and U+FFFE are Unicode noncharacters. With them as separator and quote, the CSV reader
# only skips headers and blank lines, and returns all remaining lines unsplit.
_WHOLE_LINE_READ_OPTIONS = {
    **_READ_OPTIONS,
    "sep": "\uffff",
    "quote": "\ufffe",
    "escape": "\ufffe",
}


def read_landing(
    spark: SparkSession,
    path: str,
    schema: StructType = SOURCE_SCHEMA,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header as bronze rows: the schema's fields plus ingestion metadata.

    Fields are matched by position. Empty, missing and unparsable fields become null, and any
    number of extra fields is ignored. ``multi_line`` allows line breaks in quoted fields. Each
    file is then read in one task by Spark's CSV parser, which is limited to 20,480 fields per row.
    """
    return _load_as_bronze(spark.read, path, schema, multi_line)


def stream_landing(
    spark: SparkSession,
    path: str,
    schema: StructType = SOURCE_SCHEMA,
    config: Pace = Pace(),
    multi_line: bool = False,
) -> DataFrame:
    """Stream files as they arrive, oldest first, parsing them as :func:`read_landing` does."""
    max_age = (
        f"{config.max_file_age_days}d"
        if config.max_file_age_days
        else UNLIMITED_FILE_AGE
    )
    reader = spark.readStream.option("maxFileAge", max_age)
    if config.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", config.max_files_per_trigger)
    return _load_as_bronze(reader, path, schema, multi_line)


def read_untyped(
    spark: SparkSession, path: str, width: int | None = None
) -> tuple[DataFrame, list[str | None]]:
    """Read CSV files of unknown schema and return positional string columns and header names.

    The header comes from the first file by name and sets the column count unless ``width`` is set.
    """
    files_df = spark.read.option("recursiveFileLookup", True).load(path, "binaryFile")
    first_path = (
        with_ingestion_metadata(files_df).agg(min_by("path", "source_file")).first()[0]
    )
    header = _read_header(spark, first_path) if first_path else []
    width = width or len(header)
    lines_df = _split_lines(spark.read, path, width)
    df = lines_df.select(
        *(field_at("fields", i).alias(f"field_{i + 1}") for i in range(width))
    )
    return df, (header + [None] * width)[:width]


def _read_header(spark: SparkSession, path: str) -> list[str | None]:
    escaped_path = re.sub(r"([*?\[\]{}\\])", r"\\\1", path)
    line = spark.read.text(escaped_path).first().value
    return [name or None for name in next(csv.reader([line]))]


def _split_lines(
    reader: DataFrameReader | DataStreamReader, path: str, width: int
) -> DataFrame:
    lines_df = with_ingestion_metadata(
        reader.options(**_WHOLE_LINE_READ_OPTIONS).schema("line string").csv(path)
    )
    return lines_df.withColumn("fields", split_leading_fields("line", width))


def _load_as_bronze(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: StructType,
    multi_line: bool,
) -> DataFrame:
    if multi_line:
        reader = reader.options(**_READ_OPTIONS, multiLine=True).schema(
            to_string_schema(schema)
        )
        df = with_ingestion_metadata(reader.csv(path))
        raw_columns = [col(quoted(name)) for name in schema.names]
    else:
        df = _split_lines(reader, path, len(schema))
        raw_columns = [field_at("fields", position) for position in range(len(schema))]
    typed_columns = [
        parse_field(column, field.dataType).alias(field.name, metadata=field.metadata)
        for column, field in zip(raw_columns, schema)
    ]
    return df.select(*typed_columns, "ingestion_timestamp", "source_file")
