"""Helpers for landing files archived as a table with one row per line.

The archive's columns are ``file_name``, ``line_no`` (1 is the header), ``landed_at`` and
``line_text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, col, regexp_replace

from tallyguard.functions.columns import integer_divide
from tallyguard.functions.csv_fields import is_blank
from tallyguard.sources.arrivals import arrival_partition_columns
from tallyguard.sources.schema import SOURCE_FIELDS

HEADER_LINE = 1
LINES_PER_PART = 200_000


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Filter out header and blank lines."""
    return lines_df.filter((col("line_no") != HEADER_LINE) & ~is_blank("line_text"))


def restore_files(
    lines_df: DataFrame, output_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Restore archived lines as CSV files in a new landing folder.

    Large files are split into parts, each with the file's header, so they can be written in
    parallel. Rows read back from the folder retain their original file name and arrival time.
    """
    part_keys = ["file_name", "landed_at", "part"]
    parts_df = lines_df.withColumn(
        "part", integer_divide(col("line_no"), lines_per_part)
    )
    source_headers_df = lines_df.filter(
        (col("line_no") == HEADER_LINE) & ~is_blank("line_text")
    )
    headers_df = (
        parts_df.select(part_keys)
        .distinct()
        .join(source_headers_df.select("file_name", "line_text"), "file_name", "left")
        .fillna({"line_text": ",".join(SOURCE_FIELDS)})
    )
    # Quote lines containing only tabs or control characters, or the CSV reader would skip them.
    data_lines_df = filter_data_lines(parts_df).withColumn(
        "line_text", regexp_replace("line_text", r"\A[\x00-\x20]++\z", '"$0"')
    )
    partition_cols = arrival_partition_columns("landed_at", "part", "file_name")
    (
        headers_df.unionByName(data_lines_df, allowMissingColumns=True)
        .withColumns(partition_cols)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, asc_nulls_first("line_no"))
        .select(*partition_cols, "line_text")
        .write.partitionBy(*partition_cols)
        .text(output_dir)
    )
