"""Run pipeline jobs for an environment, or a built-in query over a directory of tables."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path
from typing import Any

import yaml
from pyspark.sql import DataFrame

from tallyguard import plans
from tallyguard.jobs.deliveries import MERGE_MODES, merge_delivery
from tallyguard.jobs.medallion import LAYERS, refresh_layers
from tallyguard.jobs.publishing import publish_layers
from tallyguard.session import build_session
from tallyguard.settings import load_settings
from tallyguard.sources.catalog import MERGED_SILVER
from tallyguard.sources.export import ROWS_PER_FILE, export_by_day
from tallyguard.sources.lake import Lake
from tallyguard.streaming.compaction import compact_streams
from tallyguard.streaming.medallion import stream_layers


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions in the :mod:`tallyguard.plans` modules, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if (
                is_public_definition
                and "data_dir" in inspect.signature(function).parameters
            ):
                queries[name] = function
    return queries


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyguard", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_job(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "environment", help="a section of the settings file, such as prod"
        )
        subparser.add_argument(
            "--settings", help="a settings file instead of the bundled one"
        )
        subparser.add_argument("--root", help="where the tables are kept")
        subparser.add_argument("--landing-folder", help="where the CSV files land")
        return subparser

    for name, handler in (("batch", _run_batch), ("stream", _run_stream)):
        add_job(name, handler).add_argument(
            "--layers", nargs="+", choices=LAYERS, default=LAYERS
        )
    add_job("compact", _run_compaction)

    merge = add_job("merge", _run_merge)
    merge.add_argument("delivery", help="Parquet files in the bronze layout")
    merge.add_argument(
        "--load-id", required=True, help="names this load; a rerun must repeat it"
    )
    merge.add_argument("--mode", choices=MERGE_MODES, default="insert")

    export = add_job("export", _run_export)
    export.add_argument("transactions", help="Parquet files with the source fields")
    export.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)
    export.add_argument("--max-files", type=int)

    publish = add_job("publish", _run_publish)
    publish.add_argument(
        "export_folder", help="a new folder for all of bronze with masked ids"
    )
    publish.add_argument(
        "--secret-file", type=Path, required=True, help="keys the token map"
    )

    query = add_command("query", _run_query)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("data_dir", help="the folder that holds the input tables")
    query.add_argument("--set", nargs="+", default=[], metavar="PARAMETER=VALUE")
    query.add_argument(
        "--output", help="write the result to this new folder as Parquet"
    )

    add_command("list", _list_queries)
    describe = add_command("describe", _describe_query)
    describe.add_argument("name", choices=discover_queries(), metavar="name")
    return parser


def _open_lake(options: argparse.Namespace) -> Lake:
    settings = load_settings(options.environment, options.settings)
    settings = replace(
        settings,
        root=options.root or settings.root,
        landing_folder=options.landing_folder or settings.landing_folder,
    )
    logging.getLogger(__package__).setLevel(settings.log_level)
    return Lake.open(build_session(), settings)


def _run_batch(options: argparse.Namespace) -> None:
    """Rebuild the selected layers."""
    for table, row_count in refresh_layers(_open_lake(options), options.layers).items():
        print(f"{table}: {row_count} rows")


def _run_stream(options: argparse.Namespace) -> None:
    """Stream incoming files into the selected layers."""
    lake = _open_lake(options)
    stream_layers(lake, options.layers)
    if not lake.settings.pace.once:
        lake.spark.streams.awaitAnyTermination()


def _run_compaction(options: argparse.Namespace) -> None:
    """Compact the small files written by the streams, which must be stopped."""
    compact_streams(_open_lake(options))


def _run_merge(options: argparse.Namespace) -> None:
    """Merge a delivery into silver by business key, and refresh gold for its event dates."""
    lake = _open_lake(options)
    delivery = lake.spark.read.parquet(options.delivery)
    result = merge_delivery(lake, delivery, options.load_id, options.mode)
    for rule in (
        result.rule_outcomes.filter("rows_violating > 0").orderBy("rule_no").collect()
    ):
        print(f"{rule.rule_name} ({rule.action}): {rule.rows_violating} violations")
    print(f"refused: {result.refused_files.count()} files")
    silver = lake.table(MERGED_SILVER)
    print(f"{silver.name}: {silver.read().count()} rows")


def _run_publish(options: argparse.Namespace) -> None:
    """Build silver, gold, the token map and a masked export from bronze, and audit them."""
    secret = options.secret_file.read_text(encoding="utf-8").strip()
    publish_layers(_open_lake(options), options.export_folder, secret).show(
        truncate=False
    )


def _run_export(options: argparse.Namespace) -> None:
    """Export a table to the landing folder as CSV files, in event-time order."""
    lake = _open_lake(options)
    df = lake.spark.read.parquet(options.transactions)
    file_count = export_by_day(
        df, lake.landing_folder, options.rows_per_file, options.max_files
    )
    print(f"{lake.landing_folder}: {file_count} new files")


def _run_query(options: argparse.Namespace) -> None:
    """Run a built-in query."""
    query = discover_queries()[options.name]
    parameters = _parse_query_params(query, options.set)
    result = query(build_session(), options.data_dir, **parameters)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.printSchema()
        result.show(truncate=False)


def _list_queries(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _describe_query(options: argparse.Namespace) -> None:
    """Show the description and parameters of a built-in query."""
    query = discover_queries()[options.name]
    print(inspect.getdoc(query))
    for name, default in _get_default_params(query).items():
        print(f"  {name}={default}")


def _get_default_params(query: Callable[..., DataFrame]) -> dict[str, Any]:
    parameters = inspect.signature(query).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _parse_query_params(
    query: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, Any]:
    """Parse ``name=value`` pairs, keeping string parameters verbatim and reading others as YAML."""
    defaults = _get_default_params(query)
    values = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in defaults:
            raise SystemExit(
                f"{query.__name__} has no parameter {name}; it has {list(defaults)}"
            )
        values[name] = text if isinstance(defaults[name], str) else yaml.safe_load(text)
    return values
