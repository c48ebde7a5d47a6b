"""Batch jobs for the live serving tables: retention, compaction, history, backfill and score blending."""

import logging
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct

from ridegauge.functions.clock import SECONDS_PER_HOUR
from ridegauge.operators import drift, route_scores, stored_windows
from ridegauge.operators.predictions import flatten
from ridegauge.session import run_concurrently
from ridegauge.sources.payloads import decode_payloads, get_undecodable_payloads
from ridegauge.storage.scratch import materialize, materialized
from ridegauge.storage.time_partitions import WindowTable, hour_of
from ridegauge.storage.warehouse import (
    HOURLY_DRIFT,
    ROUTE_SCORES,
    ROUTE_WINDOWS,
    STOP_WINDOWS,
    UNDECODABLE_PAYLOADS,
    Warehouse,
)

logger = logging.getLogger(__name__)

# Tables subject to retention, keyed by their label in the cleanup report.
RETAINED_TABLES = {
    "stored_stop_windows": STOP_WINDOWS,
    "stored_route_windows": ROUTE_WINDOWS,
}


def expire_windows(table: WindowTable, cutoff: datetime) -> int:
    """Delete rows whose window ended before ``cutoff`` and return the number deleted.

    Partitions after the cutoff hour are untouched. Of the rest, only the cutoff hour has rows left to rewrite.
    """
    cutoff_hour = int(cutoff.timestamp() // SECONDS_PER_HOUR)
    partitions = {
        partition
        for partition in table.partitions()
        if partition is not None and hour_of(partition) <= cutoff_hour
    }
    is_expired = col("window_end") < cutoff
    deleted_count = table.read(partitions).filter(is_expired).count()
    if deleted_count:
        table.rewrite(lambda existing: existing.filter(~is_expired), partitions)
    logger.info("deleted %d rows from %s", deleted_count, table.path)
    return deleted_count


def apply_retention(
    warehouse: Warehouse,
    now: datetime,
    retention_hours: float = stored_windows.RETENTION_HOURS,
) -> DataFrame:
    """Apply retention to both serving tables and report deleted and retained row counts. A naive ``now`` is UTC."""
    cutoff = now.replace(tzinfo=now.tzinfo or UTC).astimezone(UTC) - timedelta(
        hours=retention_hours
    )

    def expire_and_report(label: str, table_name: str) -> DataFrame:
        deleted_count = expire_windows(warehouse.table(table_name), cutoff)
        return warehouse.read(table_name).agg(
            lit(label).alias("table_name"),
            lit(deleted_count).cast("long").alias("deleted_rows"),
            count("*").alias("kept_rows"),
            F.min("window_end").alias("oldest_window_end"),
        )

    stop_report, route_report = run_concurrently(
        warehouse.spark,
        *(partial(expire_and_report, *entry) for entry in RETAINED_TABLES.items()),
    )
    return stop_report.unionByName(route_report)


def compact_stop_windows(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the stop table to one row per window and return those rows with their ``copies`` count."""
    compacted = None

    def compact(existing: DataFrame) -> DataFrame:
        nonlocal compacted
        compacted = materialize(
            stored_windows.deduplicate_stop_windows(existing), "compacted"
        )
        return compacted.drop("copies")

    warehouse.table(STOP_WINDOWS).rewrite(compact)
    return compacted


def roll_up_hourly_drift(warehouse: Warehouse, route_windows: DataFrame) -> DataFrame:
    """Overwrite the hourly history partitions that ``route_windows`` covers, leaving the others unchanged."""
    history = warehouse.table(HOURLY_DRIFT)
    history.replace_partitions(stored_windows.aggregate_hourly_drift(route_windows))
    return history.read()


def update_hourly_history(warehouse: Warehouse) -> None:
    """Roll up the served windows before they expire. A partially expired hour keeps its more complete aggregate."""
    with materialized(
        stored_windows.aggregate_hourly_drift(warehouse.read(ROUTE_WINDOWS)), "hours"
    ) as hourly_drift:
        history = warehouse.table(HOURLY_DRIFT).create_if_absent(hourly_drift.schema)
        most_complete_row = max_by(struct(*hourly_drift.columns), "update_count").alias(
            "row"
        )
        history.rewrite(
            lambda existing: existing.union(hourly_drift)
            .groupBy("route_id", "hour_start")
            .agg(most_complete_row)
            .select("row.*"),
            history.partitions_of(hourly_drift),
        )


def backfill_route_windows(
    warehouse: Warehouse, messages: DataFrame, minutes: int
) -> DataFrame:
    """Recompute route windows of any size from recorded messages; a rerun upserts them by key."""
    table = warehouse.table(f"backfill/route_windows_{minutes}min")
    windows = drift.aggregate_route_windows(
        drift.window_sums(drift.extract_drift_signals(messages), minutes)
    )
    table.upsert(
        materialize(windows, "windows") if table.exists() else windows,
        drift.ROUTE_WINDOW_KEY,
    )
    return table.read()


def decode_predictions(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Decode recorded payloads into predictions, upserting failures into a dead-letter table by message id."""
    decoded = materialize(decode_payloads(payloads, arrivals_only=True), "decoded")
    warehouse.table(UNDECODABLE_PAYLOADS).upsert(
        get_undecodable_payloads(decoded), ["message_id"]
    )
    return flatten(decoded)


def publish_live_scores(
    warehouse: Warehouse, reliability: DataFrame, route_windows: DataFrame
) -> DataFrame:
    """Overwrite the serving table that blends each route's static score with its latest live risk."""
    scores = route_scores.live_route_scores(
        reliability, stored_windows.get_latest_risk(route_windows)
    )
    return warehouse.table(ROUTE_SCORES).replace(scores)
