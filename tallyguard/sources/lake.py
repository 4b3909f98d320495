"""Tables and storage locations for one environment."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from tallyguard.settings import LAYER_BY_TIER, Settings
from tallyguard.sources.files import FileSystemClient
from tallyguard.sources.scratch import get_shared_folder, generate_unique_name
from tallyguard.sources.tables import Table, TableSpec, to_sql_literal


@dataclass(frozen=True)
class Lake:
    """Resolves table specs and job names to catalog names and paths based on the settings."""

    spark: SparkSession
    settings: Settings
    root: str

    @classmethod
    def open(cls, spark: SparkSession, settings: Settings) -> Lake:
        """Open an environment's lake, creating any missing databases."""
        root = settings.root or f"{get_shared_folder(spark)}/{settings.database}"
        root = FileSystemClient(spark, root).absolute(root).rstrip("/")
        paths = {
            name: f"{root}/{layer}" for layer, name in settings.layer_databases.items()
        }
        for database, path in (paths | {settings.database: root}).items():
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {to_sql_literal(path)}"
            )
        return cls(spark, settings, root)

    @classmethod
    def fresh(
        cls, spark: SparkSession, prefix: str, settings: Settings = Settings()
    ) -> Lake:
        """Create an empty lake in the shared folder, isolated from other runs."""
        path_overrides = {
            "root": None,
            "landing_folder": None,
            "checkpoint_folder": None,
        }
        name = generate_unique_name(prefix)
        databases = {layer: f"{name}_{layer}" for layer in settings.layer_databases}
        run_settings = replace(
            settings, database=name, layer_databases=databases, **path_overrides
        )
        return cls.open(spark, run_settings)

    @property
    def landing_folder(self) -> str:
        return self.settings.landing_folder or f"{self.root}/landing"

    @property
    def checkpoint_folder(self) -> str:
        return self.settings.checkpoint_folder or f"{self.root}/checkpoints"

    def checkpoint(self, job_name: str) -> str:
        return f"{self.checkpoint_folder}/{job_name}"

    def stream_name(self, job_name: str) -> str:
        return f"{self.settings.database}.{job_name}"

    def model(self, name: str) -> str:
        return f"{self.root}/models/{name}.json"

    def database(self, tier: str) -> str:
        """Return the database name for a tier."""
        return self.settings.layer_databases.get(
            LAYER_BY_TIER[tier], self.settings.database
        )

    def qualified(self, default_name: str, tier: str) -> str:
        """Return the qualified name of a table or view in this environment."""
        return f"{self.database(tier)}.{self.settings.table_names.get(default_name, default_name)}"

    def table(self, spec: TableSpec) -> Table:
        name = self.qualified(spec.name, spec.tier)
        layer = LAYER_BY_TIER[spec.tier]
        subdir = layer if layer in self.settings.layer_databases else "tables"
        location = f"{self.root}/{subdir}/{name.rpartition('.')[2]}"
        return Table(self.spark, name, location, spec, self.settings.table_format)
