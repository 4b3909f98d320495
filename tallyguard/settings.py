"""Job settings and per-environment configuration loading."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from importlib import resources
from pathlib import Path
from typing import Any

import yaml

HIGH_VALUE_THRESHOLD = 10000.0
MAX_WINDOW_HOURS = 24
ALLOWED_LATENESS_HOURS = 2
GOLD_LAYOUTS = ("partitioned", "clustered")
# Storage layer for each table tier. Bronze and restricted contain unmasked account IDs.
LAYER_BY_TIER = {
    "bronze": "bronze",
    "quarantine": "bronze",
    "silver": "silver",
    "audit": "silver",
    "gold": "gold",
    "state": "gold",
    "restricted": "restricted",
}
GOLD_TABLES = ("velocity", "report", "summary")


@dataclass(frozen=True)
class Scoring:
    """Velocity window and scoring parameters. Disable ``use_labels`` for unlabelled data."""

    high_value_threshold: float = HIGH_VALUE_THRESHOLD
    velocity_window_hours: int = 1
    fraud_score_threshold: float = 0.7
    use_labels: bool = True

    def __post_init__(self) -> None:
        if not 1 <= self.velocity_window_hours <= MAX_WINDOW_HOURS:
            raise ValueError(f"velocity_window_hours must lie in 1..{MAX_WINDOW_HOURS}")

    @classmethod
    def or_defaults(cls, **values: Any) -> Scoring:
        """Build a config from user input, using defaults for nulls or an out-of-range window."""
        overrides = {name: value for name, value in values.items() if value is not None}
        if not 1 <= overrides.get("velocity_window_hours", 1) <= MAX_WINDOW_HOURS:
            del overrides["velocity_window_hours"]
        return cls(**overrides)


@dataclass(frozen=True)
class Pace:
    """Trigger and file source options. A ``once`` trigger processes all available data, then stops.

    A stream tracks every file it has processed. ``max_file_age_days`` expires entries older than
    that, relative to the newest file, but newly arrived files of that age are then skipped too.
    """

    trigger_interval: str = "once"
    max_files_per_trigger: int | None = None
    max_file_age_days: int | None = None

    @property
    def once(self) -> bool:
        return self.trigger_interval == "once"


@dataclass(frozen=True)
class Settings:
    """Environment-specific settings.

    ``root`` is the base path for tables and defaults to a folder named after the database under
    ``spark.checkpoint.dir``. The landing and checkpoint folders default to paths under ``root``.
    ``table_names`` maps default table names to environment-specific overrides.
    ``layer_databases`` assigns a separate database and folder to bronze, silver, gold or restricted.
    ``multi_line`` allows line breaks within the quoted fields of landing files.

    ``validate_silver`` applies all rules on every write path into silver. ``merge_silver`` makes
    the continuous job merge by business key instead of appending, and ``quarantine_failures``
    quarantines rows that would fail that merge. ``raise_alerts`` enables the alerts table.
    """

    database: str = "tallyguard"
    layer_databases: Mapping[str, str] = field(default_factory=dict)
    root: str | None = None
    landing_folder: str | None = None
    checkpoint_folder: str | None = None
    schema_file: str | None = None
    multi_line: bool = False
    rules_file: str | None = None
    table_format: str = "parquet"
    table_names: Mapping[str, str] = field(default_factory=dict)
    gold_tables: tuple[str, ...] = GOLD_TABLES
    gold_layout: str = "partitioned"
    validate_silver: bool = False
    merge_silver: bool = False
    quarantine_failures: bool = False
    raise_alerts: bool = False
    scoring: Scoring = Scoring()
    pace: Pace = Pace()
    log_level: str = "INFO"

    def __post_init__(self) -> None:
        if self.gold_layout not in GOLD_LAYOUTS:
            raise ValueError(f"gold_layout must be one of {GOLD_LAYOUTS}")
        if unknown_layers := set(self.layer_databases) - set(LAYER_BY_TIER.values()):
            raise ValueError(
                f"layer_databases names unknown layers: {sorted(unknown_layers)}"
            )
        if not set(self.gold_tables) <= set(GOLD_TABLES):
            raise ValueError(f"gold_tables must be among {GOLD_TABLES}")

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> Settings:
        parsed_fields = {
            "gold_tables": tuple(values.get("gold_tables", GOLD_TABLES)),
            "scoring": Scoring(**values.get("scoring", {})),
            "pace": Pace(**values.get("pace", {})),
        }
        return cls(**{**values, **parsed_fields})


def read_config_text(path: str | None, resource_name: str) -> str:
    """Read the config file at ``path``, or the bundled resource if no path is given."""
    source = (
        Path(path)
        if path
        else resources.files(__package__) / "resources" / resource_name
    )
    return source.read_text(encoding="utf-8")


def load_settings(environment: str, path: str | None = None) -> Settings:
    """Load an environment's settings from a YAML file with one section per environment."""
    environments = yaml.safe_load(read_config_text(path, "environments.yaml"))
    if environment not in environments:
        raise ValueError(
            f"unknown environment {environment!r}; known: {sorted(environments)}"
        )
    return Settings.from_dict(environments[environment])
