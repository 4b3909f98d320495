"""File-backed catalog tables and their write operations.

Replacement data is staged next to the table and moved into place once it is complete. The replaced
directories are archived under ``_replaced`` next to the table.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from tallyguard.functions.columns import quoted
from tallyguard.sources.files import FileSystemClient
from tallyguard.sources.scratch import Scratch, generate_unique_name

log = logging.getLogger(__name__)

# Identifies the delivery or micro-batch that wrote a row. Partitioning by it makes loads
# idempotent: rerunning one creates no duplicates.
LOAD_ID = "load_id"

# Overrides maxFileAge: by default, a file stream ignores files over a week older than its newest.
UNLIMITED_FILE_AGE = "1000000d"

# Silver and gold are mostly tokens, which zstd halves and Spark's default codec does not compress.
COMPRESSION = "zstd"

# Maps partition columns to the values to select.
PartitionFilter = Mapping[str, Collection[object]]


@dataclass(frozen=True)
class TableSpec:
    """A table's name, description and storage layout.

    ``partition_by`` partitions the table into directories. ``cluster_by`` instead gives each file
    a narrow range of those columns, enabling data skipping on file statistics. ``few_rows`` means
    partitions stay small regardless of transaction volume. ``sort_by`` sorts rows within each
    file, so repeated long values are adjacent and compress well.
    """

    name: str
    tier: str
    comment: str
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    few_rows: bool = False
    sort_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.partition_by and self.cluster_by:
            raise ValueError(f"{self.name} can be partitioned or clustered, not both")


def to_sql_literal(value: str) -> str:
    """Quote and escape ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Table:
    """A file-backed table, created on first write. Every write returns its row count."""

    spark: SparkSession
    name: str
    location: str
    spec: TableSpec
    file_format: str = "parquet"

    @cached_property
    def _files(self) -> FileSystemClient:
        return FileSystemClient(self.spark, self.location)

    @property
    def _options(self) -> dict[str, str]:
        return (
            {"compression": COMPRESSION}
            if self.file_format in ("parquet", "orc")
            else {}
        )

    def exists(self) -> bool:
        """Return whether the table exists, re-registering it if only its files remain."""
        if self._files.exists(self._beside("_next")) and not self._files.exists(
            self.location
        ):
            self._move_next_in()
        if self.spark.catalog.tableExists(self.name):
            return True
        partition_by = _detect_partition_columns(self._files, self.location)
        if partition_by is None:
            return False
        df = self.spark.read.option("mergeSchema", True).load(
            self.location, self.file_format
        )
        if LOAD_ID in df.columns:
            df = df.withColumn(LOAD_ID, col(LOAD_ID).cast("string"))
        self._declare(df.schema, partition_by)
        if partition_by:
            self.spark.catalog.recoverPartitions(self.name)
        return True

    def is_stream_sink(self) -> bool:
        """Return whether this is a streaming sink, where readers see only the stream's files."""
        return self._files.exists(f"{self.location}/_spark_metadata")

    def create(self, schema: StructType) -> None:
        """Create the table if it is missing. Raise if it exists with different partitioning."""
        if not self.exists():
            self._declare(schema, self.spec.partition_by)
        elif not self.has_layout():
            raise ValueError(
                f"{self.name} is stored in another layout and has to be rebuilt"
            )

    def refresh(self) -> None:
        """Refresh cached metadata so writes from streams or other sessions become visible."""
        if not self.exists():
            raise LookupError(f"table {self.name} has not been built yet")
        self.spark.catalog.refreshTable(self.name)

    def read(self, filters: PartitionFilter | None = None) -> DataFrame:
        """Read the current data, optionally limited to the partitions matching ``filters``."""
        self.refresh()
        df = self.spark.table(self.name)
        for column, values in (filters or {}).items():
            df = df.filter(col(column).isin(list(values)))
        return df

    def read_stream(self) -> DataFrame:
        """Read the table as a stream of appended rows."""
        self.refresh()
        return self.spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE).table(
            self.name
        )

    def partitions(
        self, filters: PartitionFilter | None = None
    ) -> list[dict[str, str]]:
        """List existing partitions as mappings of column name to string value."""
        return [
            _parse_partition_values(path) for path in self.partition_folders(filters)
        ]

    def loads(self) -> set[str]:
        """Return the load ids in a table partitioned by load id."""
        return {partition[LOAD_ID] for partition in self.partitions()}

    def overwrite(self, df: DataFrame, arranged: bool = False) -> int:
        """Overwrite the whole table, replacing its schema and layout if they differ.

        A failed write leaves the table unchanged. Set ``arranged`` to skip repartitioning when
        ``df`` is already distributed as the layout requires.
        """
        df = df if arranged else self.arrange(df)
        if not self._files.names_in(self.location):
            self._declare_like(df)
            return self._insert(df, self._overwriting("static"))
        with Scratch(
            self.spark, "overwrite", parent=self._beside("_staged")
        ) as staging:
            row_count = self.stage(df, f"{staging.path}/rows")
            self._set_aside([self._beside("_next")])
            self._files.move(f"{staging.path}/rows", self._beside("_next"))
        self._set_aside([self.location])
        self._declare_like(df)
        self._move_next_in()
        return row_count

    def stage(self, df: DataFrame, staging_dir: str) -> int:
        """Write ``df`` to a new directory in the table's format and layout, without publishing."""
        observed_df, observation = self._counted(df)
        writer = observed_df.write.options(**self._options)
        writer.save(
            staging_dir, self.file_format, partitionBy=list(self.spec.partition_by)
        )
        return self._report(observation)

    def staged_partitions(self, root: str) -> list[str]:
        """List the relative partition paths under ``root``, which has the table's layout."""
        paths = [""]
        for _ in self.spec.partition_by:
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in self._files.names_in(root + path)
            ]
        return [path.lstrip("/") for path in paths]

    def exchange_partitions(self, staging_dir: str, to_drop: Sequence[str]) -> None:
        """Swap in the partitions from ``staging_dir`` and drop those in ``to_drop``.

        Safe to retry: calling it again after an interruption completes the remaining work.
        """
        staged = self.staged_partitions(staging_dir)
        # If the table is not in the catalog, its partitions are recovered on next use.
        is_registered = self.spark.catalog.tableExists(self.name)
        if is_registered and staged:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {_format_partition_specs(staged, ' ')}"
            )
        self._set_aside(
            [f"{self.location}/{partition}" for partition in (*staged, *to_drop)]
        )
        for partition in staged:
            self._files.move(
                f"{staging_dir}/{partition}", f"{self.location}/{partition}"
            )
        if is_registered and to_drop:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {_format_partition_specs(to_drop, ', ')}"
            )
        if is_registered:
            self.spark.catalog.refreshTable(self.name)

    def partition_folders(self, filters: PartitionFilter | None = None) -> list[str]:
        """List the partition paths matching ``filters``, relative to the table location."""
        if not self.exists():
            return []
        allowed = {
            column: set(map(str, values)) for column, values in (filters or {}).items()
        }
        # Push single-value filters down to the catalog to avoid fetching every batch's partition.
        pushdown = {
            column: min(values)
            for column, values in allowed.items()
            if len(values) == 1
        }
        query = f"SHOW PARTITIONS {self.name} {_format_partition_clause(pushdown) if pushdown else ''}"
        return [
            path
            for (path,) in self.spark.sql(query).collect()
            if all(
                _parse_partition_values(path)[name] in allowed[name] for name in allowed
            )
        ]

    def require_within_load(self, df: DataFrame, load_id: str) -> int:
        """Raise unless ``df`` contains every row stored for ``load_id``; return the stored count.

        This allows retries, even of a partial load, but stops a different load from replacing it.
        """
        if not self.partition_folders({LOAD_ID: [load_id]}):
            return 0
        existing_df = self.read({LOAD_ID: [load_id]}).select(df.columns)
        if not existing_df.exceptAll(df).isEmpty():
            raise ValueError(
                f"{self.name} already holds other rows as load {load_id!r}"
            )
        return existing_df.count()

    def append(self, df: DataFrame) -> int:
        self.create(df.schema)
        return self._insert(self.arrange(df), f"INTO {self.name}")

    def replace_partitions(self, df: DataFrame, arranged: bool = False) -> int:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self.create(df.schema)
        return self._insert(
            df if arranged else self.arrange(df), self._overwriting("dynamic")
        )

    def put_load(self, df: DataFrame, load_id: str, arranged: bool = False) -> int:
        """Write ``df`` as one load. Retries overwrite its partitions, so they are idempotent."""
        if LOAD_ID not in self.spec.partition_by:
            raise ValueError(f"{self.name} is not divided by {LOAD_ID}")
        return self.replace_partitions(df.withColumn(LOAD_ID, lit(load_id)), arranged)

    def widen(self, schema: StructType) -> list[str]:
        """Add any new columns from ``schema`` to the table; they are null for existing rows."""
        column_types = {
            field.name.lower(): field.dataType for field in self.read().schema
        }
        for field in schema:
            if column_types.get(field.name.lower(), field.dataType) != field.dataType:
                raise TypeError(
                    f"column {field.name} of {self.name} would change its type"
                )
        added = StructType(
            [field for field in schema if field.name.lower() not in column_types]
        )
        if added.names:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({added.toNullable().toDDL()})"
            )
        return added.names

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to produce a small number of well-sized files.

        The rebalance hint lets Spark split large partitions and coalesce small ones.
        """
        if self.spec.cluster_by:
            return df.repartitionByRange(*self.spec.cluster_by)
        shuffle_keys = [
            column for column in self.spec.partition_by if column != LOAD_ID
        ]
        if shuffle_keys and self.spec.few_rows:
            # Opening files dominates the write time, and one coalesced task would do it serially.
            return df.repartition(
                self.spark.sparkContext.defaultParallelism, *shuffle_keys
            )
        return df.hint("rebalance", *shuffle_keys) if shuffle_keys else df

    def has_layout(self) -> bool:
        """Return whether the partition columns in the catalog match the spec."""
        return self._catalog_layout() == self.spec.partition_by

    def _catalog_layout(self) -> tuple[str, ...]:
        (description,) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name} AS JSON"
        ).collect()
        return tuple(json.loads(description[0]).get("partition_columns", []))

    def _beside(self, sibling_dir: str) -> str:
        parent, _, table_dir = self.location.rpartition("/")
        return f"{parent}/{sibling_dir}/{table_dir}"

    def _set_aside(self, paths: Sequence[str]) -> None:
        """Move any existing ``paths`` to a new archive directory under ``_replaced``."""
        archive_dir = f"{self._beside('_replaced')}/{generate_unique_name(time.strftime('%Y%m%d', time.gmtime()))}"
        parent = self.location.rpartition("/")[0]
        for path in filter(self._files.exists, paths):
            self._files.move(path, archive_dir + path.removeprefix(parent))

    def _move_next_in(self) -> None:
        """Commit a staged overwrite. If the writer fails first, the next reader commits it."""
        self._files.move(self._beside("_next"), self.location)
        if self.spark.catalog.tableExists(self.name):
            if self._catalog_layout():
                self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")
            self.spark.catalog.refreshTable(self.name)

    def _declare_like(self, df: DataFrame) -> None:
        if self.spark.catalog.tableExists(self.name):
            schema_matches = dict(self.spark.table(self.name).dtypes) == dict(df.dtypes)
            if not (schema_matches and self.has_layout()):
                self.spark.sql(f"DROP TABLE {self.name}")
        self._declare(df.schema, self.spec.partition_by)

    def _declare(self, schema: StructType, partition_by: Sequence[str]) -> None:
        partition_columns = ", ".join(map(quoted, partition_by))
        options = ", ".join(
            f"{name} {to_sql_literal(value)}" for name, value in self._options.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toNullable().toDDL()}) "
            f"USING {self.file_format} {f'OPTIONS ({options})' if options else ''} "
            f"{f'PARTITIONED BY ({partition_columns})' if partition_columns else ''} "
            f"LOCATION {to_sql_literal(self.location)} COMMENT {to_sql_literal(self.spec.comment)} "
            f"TBLPROPERTIES ('quality' = {to_sql_literal(self.spec.tier)})"
        )

    def _overwriting(self, mode: str) -> str:
        return f"OVERWRITE {self.name} WITH ('partitionOverwriteMode' = '{mode}')"

    def _insert(self, df: DataFrame, target_clause: str) -> int:
        observed_df, observation = self._counted(df)
        target_clause = target_clause.replace("{", "{{").replace("}", "}}")
        self.spark.sql(
            f"INSERT {target_clause} BY NAME SELECT * FROM {{rows}}", rows=observed_df
        )
        return self._report(observation)

    def _counted(self, df: DataFrame) -> tuple[DataFrame, Observation]:
        """Prepare ``df`` for writing and return it with an observation of its row count."""
        if self.is_stream_sink():
            raise ValueError(
                f"{self.name} is written by a stream and takes no batch writes"
            )
        observation = Observation()
        df = df.observe(observation, count("*").alias("rows"))
        if sort_columns := self.spec.cluster_by + self.spec.sort_by:
            df = df.sortWithinPartitions(*self.spec.partition_by, *sort_columns)
        return df, observation

    def _report(self, observation: Observation) -> int:
        row_count = observation.get["rows"]
        log.info("wrote %d rows to %s", row_count, self.name)
        return row_count


def _parse_partition_values(path: str) -> dict[str, str]:
    return dict(map(unquote, segment.split("=", 1)) for segment in path.split("/"))


def _format_partition_clause(values: Mapping[str, str]) -> str:
    predicates = (
        f"{quoted(name)} = {to_sql_literal(value)}" for name, value in values.items()
    )
    return f"PARTITION ({', '.join(predicates)})"


def _format_partition_specs(paths: Sequence[str], separator: str) -> str:
    """Format partition paths as ``ALTER TABLE`` partition specs."""
    return separator.join(
        _format_partition_clause(_parse_partition_values(path)) for path in paths
    )


def _detect_partition_columns(fs: FileSystemClient, path: str) -> list[str] | None:
    """Infer partition columns from the first data file's path; return None if there is no file."""
    for name in fs.names_in(path):
        column, is_partition, _ = name.partition("=")
        if not is_partition:
            return []
        if (
            nested_columns := _detect_partition_columns(fs, f"{path}/{name}")
        ) is not None:
            return [column, *nested_columns]
    return None
