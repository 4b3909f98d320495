"""Derive the ingestion timestamp and source file name of a CSV file from its path.

A regular file uses the read time and its own name. A file restored from an archive has a
Spark-generated name, so its two partition directories encode the original metadata:

    landed=~<microseconds>~<part>~<name prefix>~/name=~<name suffix>~/part-00000.txt

The name is Base64-encoded and split across both directories, so any file name is valid on any
storage. Values are tilde-delimited, so a single split of the path extracts them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    base64,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    try_element_at,
    unbase64,
    url_decode,
    when,
)

from tallyguard.functions.clock import from_micros, to_micros, utc_now
from tallyguard.functions.columns import ColumnOrName

_FILE_NAME_PREFIX_LENGTH = 160


def arrival_partition_columns(
    landed_at: str, part: str, file_name: str
) -> dict[str, Column]:
    """Build the two partition columns for lines restored from an archive."""
    unpadded = regexp_replace(base64(file_name), r"[=\r\n]", "")
    encoded = replace(unpadded, lit("/"), lit("_"))
    name_prefix = substring(encoded, 1, _FILE_NAME_PREFIX_LENGTH)
    name_suffix = substr(encoded, lit(_FILE_NAME_PREFIX_LENGTH + 1))
    return {
        "landed": _concat_with_tildes(to_micros(landed_at), part, name_prefix),
        "name": _concat_with_tildes(name_suffix),
    }


def arrival_order(folder_name: str) -> tuple[int, str, int]:
    """Return a sort key that orders ``landed=`` directories by file arrival time."""
    _, micros, part, name_prefix, _ = folder_name.split("~")
    return int(micros), name_prefix, int(part)


def with_ingestion_metadata(df: DataFrame) -> DataFrame:
    """Add ``ingestion_timestamp`` and ``source_file`` to a DataFrame read directly from files."""
    micros, _, name_prefix, separator, name_suffix, _ = (
        try_element_at("_path_pieces", lit(index)) for index in range(-6, 0)
    )
    is_restored = separator == "/name="
    landed_at = from_micros(micros.cast("long"))
    encoded = replace(concat(name_prefix, name_suffix), lit("_"), lit("/"))
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    metadata_columns = {
        "ingestion_timestamp": when(is_restored, landed_at).otherwise(utc_now()),
        "source_file": when(is_restored, unbase64(encoded).cast("string")).otherwise(
            file_name
        ),
    }
    split_df = df.withColumn("_path_pieces", split("_metadata.file_path", "~"))
    return split_df.withColumns(metadata_columns).drop("_path_pieces")


def _concat_with_tildes(*columns: ColumnOrName) -> Column:
    return concat_ws("~", lit(""), *columns, lit(""))
