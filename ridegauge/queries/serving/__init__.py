"""Queries on the stored drift windows that the live job serves."""

from contextlib import nullcontext
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridegauge.operators import stored_windows
from ridegauge.plans import live_tables
from ridegauge.session import run_concurrently
from ridegauge.sources.tables import read_table, read_timetable
from ridegauge.storage import warehouse as tables
from ridegauge.storage.scratch import materialize
from ridegauge.storage.warehouse import Warehouse

# Session config key for the JDBC URL of the serving database.
DATABASE_URL_KEY = "spark.ridegauge.database.url"


def latest_route_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's live risk score (0 to 1) and warning, based on its latest window.

    The score weights the mean and standard deviation of drift equally, each capped at five minutes. Riders are
    warned above 0.5. The latest window is used regardless of its age.
    """
    return stored_windows.get_latest_risk(_read_route_windows(spark, data_dir))


def instability_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contiguous periods in which a route's predictions were unstable.

    Adjacent or overlapping windows above the warning threshold are merged. Returns one row per episode, with its
    window count and peak risk, for comparison with incident reports.
    """
    return stored_windows.find_instability_episodes(
        _read_route_windows(spark, data_dir)
    )


def hourly_drift_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up drift by hour, per route and network-wide, to keep history beyond the retention period.

    Windows are weighted by signal count, so the mean and standard deviation match those of the underlying signals.
    Network-wide rows have a null route id. A rerun overwrites the hours that it covers.
    """
    return live_tables.roll_up_hourly_drift(
        Warehouse.scratch(spark), _read_route_windows(spark, data_dir)
    )


def reconcile_stored_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the stop window table and the route window table.

    Both derive from the same signals, so a mismatch indicates a lost or duplicate write. After deduplicating
    replayed stop rows, returns one row per route and window that is missing from one table or whose counts differ.
    """
    return stored_windows.find_window_mismatches(
        _read_stop_windows(spark, data_dir), _read_route_windows(spark, data_dir)
    )


def dashboard_drift_over_time(
    spark: SparkSession, data_dir: str, points: int = 200
) -> DataFrame:
    """Return network-wide drift at each of the first ``points`` stored window end times, for a dashboard tile.

    Uses the unweighted average of the stop rows' mean drift, so a quiet stop counts as much as a busy one.
    """
    return stored_windows.compute_drift_time_series(
        _read_stop_windows(spark, data_dir), points
    )


def cleanup_live_windows(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2026, 5, 12, 8, tzinfo=UTC),
    retention_hours: float = stored_windows.RETENTION_HOURS,
) -> DataFrame:
    """Apply the retention policy to copies of both serving tables, and count the deleted and retained rows.

    A row is deleted if its window ended more than ``retention_hours`` before ``now``; rows with a null window end
    are retained. Returns one row per table.
    """
    return live_tables.apply_retention(
        _copy_to_scratch_warehouse(spark, data_dir, *live_tables.RETAINED_TABLES),
        now,
        retention_hours,
    )


def compact_stop_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate replayed rows in a copy of the stop window table and return the result.

    The most recently written row for each route, stop and window is kept unchanged. ``copies`` is the row count
    for that key before deduplication.
    """
    return live_tables.compact_stop_windows(
        _copy_to_scratch_warehouse(spark, data_dir, "stored_stop_windows")
    )


def _read_stop_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_stop_windows")


def _read_route_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_route_windows")


def _copy_to_scratch_warehouse(
    spark: SparkSession, data_dir: str, *names: str
) -> Warehouse:
    """Copy the named serving tables into a scratch warehouse, so that the inputs are never modified."""
    warehouse = Warehouse.scratch(spark)

    def copy_table(name: str) -> None:
        warehouse.table(live_tables.RETAINED_TABLES[name]).append(
            read_table(spark, data_dir, name)
        )

    run_concurrently(spark, *(partial(copy_table, name) for name in names))
    return warehouse
