"""Streaming medallion pipeline from the landing folder to gold, with one query per table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql.streaming import StreamingQuery

from tallyguard.jobs.medallion import LAYERS, sort_layers_by_dependency
from tallyguard.sources.catalog import BRONZE, SILVER
from tallyguard.sources.lake import Lake
from tallyguard.streaming.alerts import start_alerts
from tallyguard.streaming.layers import start_bronze, start_silver
from tallyguard.streaming.merging import start_merge_to_gold
from tallyguard.streaming.report import start_report
from tallyguard.streaming.velocity import start_live_velocity


def stream_layers(lake: Lake, layers: Collection[str] = LAYERS) -> list[StreamingQuery]:
    """Start the streaming queries for the selected layers, each reading from its upstream layer.

    With the ``once`` trigger, layers run sequentially and all queries have terminated on return.
    With an interval trigger, they run concurrently until the caller stops them. With
    ``merge_silver``, one query writes both silver and gold, and selecting either layer starts it.
    """
    settings, layers = lake.settings, sort_layers_by_dependency(layers)
    if settings.merge_silver:
        layers = sort_layers_by_dependency(
            {"gold" if layer == "silver" else layer for layer in layers}
        )
    queries: list[StreamingQuery] = []
    try:
        for layer in layers:
            read_bronze = lake.table(BRONZE).read_stream
            if layer == "bronze":
                queries.append(start_bronze(lake))
            elif layer == "silver":
                queries.append(start_silver(lake, read_bronze()))
            elif settings.merge_silver:
                queries.append(start_merge_to_gold(lake, read_bronze()))
            else:
                silver = lake.table(SILVER).read_stream()
                queries.append(start_report(lake, silver))
                queries.append(start_live_velocity(lake, silver))
            if layer == "gold" and settings.raise_alerts:
                queries.append(start_alerts(lake, read_bronze()))
            if settings.pace.once:
                for query in queries:
                    query.awaitTermination()
    except BaseException:
        for query in queries:
            query.stop()
        raise
    return queries
