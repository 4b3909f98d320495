"""Export a transaction table to a landing folder for a file stream to consume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lpad

from tallyguard.functions.clock import event_day
from tallyguard.functions.csv_fields import CSV_DIALECT
from tallyguard.sources.schema import SOURCE_FIELDS
from tallyguard.sources.scratch import Scratch, generate_unique_name

ROWS_PER_FILE = 5000


def export_by_day(
    transactions: DataFrame,
    output_dir: str,
    rows_per_file: int = ROWS_PER_FILE,
    max_files: int | None = None,
) -> int:
    """Write the source fields as CSV files of one event day each and return the file count.

    The table is read once and partitioned by day. Days are then written sequentially, because a
    file stream processes files in modification time order, and each day is published to
    ``output_dir`` with a single rename. Rows without an event time come first, as day 0.
    ``max_files`` limits the number of files exported.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be positive")
    df = transactions.select(*SOURCE_FIELDS, lpad(event_day(), 5, "0").alias("day"))
    # Each task writes one undersized file per day. Only a file limit makes that worth a shuffle.
    if max_files is not None:
        df = df.hint("rebalance", "day")
    spark = transactions.sparkSession
    export_id = generate_unique_name("export")
    exported_count = 0
    with Scratch(spark, "_export", parent=output_dir) as staging:
        fs = staging.files
        days_dir = f"{staging.path}/days"
        df.write.partitionBy("day").parquet(days_dir)
        for partition in fs.names_in(days_dir):
            if exported_count == max_files:
                break
            name = f"{partition.replace('=', '-')}-{export_id}"
            csv_dir = f"{staging.path}/{name}"
            day_df = spark.read.schema(df.drop("day").schema).parquet(
                f"{days_dir}/{partition}"
            )
            day_df.write.options(**CSV_DIALECT, maxRecordsPerFile=rows_per_file).csv(
                csv_dir, header=True
            )
            file_count = fs.count_matching(f"{csv_dir}/part-*")
            if max_files is not None and exported_count + file_count > max_files:
                file_count = max_files - exported_count
                for file_name in fs.names_in(csv_dir)[:file_count]:
                    fs.move(f"{csv_dir}/{file_name}", f"{csv_dir}-allowed/{file_name}")
                csv_dir = f"{csv_dir}-allowed"
            fs.move(csv_dir, f"{output_dir}/{name}")
            exported_count += file_count
    return exported_count
