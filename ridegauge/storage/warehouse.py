"""Names and storage layouts of the tables that the jobs publish under one root directory."""

from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from ridegauge.storage.folder import Folder
from ridegauge.storage.scratch import new_scratch_path
from ridegauge.storage.table import Layout, Table
from ridegauge.storage.time_partitions import WindowTable, hourly_bucketed_layout

ROUTE_RELIABILITY = "marts/route_reliability"
ROUTE_EXPLANATIONS = "marts/route_explanations"
STOP_WINDOWS = "serving/stop_windows"
ROUTE_WINDOWS = "serving/route_windows"
FINAL_ROUTE_WINDOWS = "serving/final_route_windows"
DELAY_WINDOWS = "serving/delay_windows"
ROUTE_RISK = "serving/route_risk"
ROUTE_SCORES = "serving/route_scores"
HOURLY_DRIFT = "history/hourly_drift"
SNAPSHOTS = "live/snapshots"
DRIFT_SIGNALS = "live/drift_signals"
FEED_ACTIVITY = "live/feed_activity"
TRIP_SESSIONS = "live/trip_sessions"
RANKED_JOURNEYS = "journeys/ranked"
PLANNED_JOURNEYS = "journeys/planned"
JOURNEY_OUTCOMES = "journeys/outcomes"
ARRIVAL_MODEL = "models/arrival_correction"
TRANSFER_MODEL = "models/transfer_misses"
DRIFT_MODEL = "models/drift_forecast"
DROPPED_SIGNALS = "rejects/late_signals"
FAILED_REQUESTS = "rejects/requests"
UNDECODABLE_PAYLOADS = "rejects/payloads"
UNREADABLE_ARCHIVES = "rejects/archives"


def hourly_layout(epoch_seconds_expr: str, log: bool = False) -> Layout:
    """Return a layout partitioned by the epoch hour of the given SQL expression."""
    return Layout("epoch_hour", f"floor({epoch_seconds_expr} / 3600)", log=log)


WINDOW_END_LAYOUT = hourly_layout("unix_seconds(window_end)")

# Keyed by table name, or by zone to cover all of its tables. Other tables are neither partitioned nor clustered.
LAYOUTS = {
    "staged/stop_times": Layout("arrival_hour", cluster_by=("trip_id", "stop_id")),
    "features/transfer_events": Layout(
        "arrival_hour",
        "floor(arrival_seconds / 3600)",
        ("station_id", "route_id", "departure_seconds"),
    ),
    "features/transfer_risk": Layout(
        cluster_by=("route_id", "station_id", "to_route_id")
    ),
    ROUTE_RELIABILITY: Layout(cluster_by=("route_id",)),
    FINAL_ROUTE_WINDOWS: WINDOW_END_LAYOUT,
    "backfill": WINDOW_END_LAYOUT,
    HOURLY_DRIFT: hourly_layout("unix_seconds(hour_start)"),
    SNAPSHOTS: hourly_layout("feed_timestamp", log=True),
    DRIFT_SIGNALS: hourly_layout("feed_timestamp", log=True),
    TRIP_SESSIONS: hourly_bucketed_layout("unix_seconds(last_seen)", "trip_id"),
}
# Window tables that streams upsert into, mapped to the column each is bucketed by.
WINDOW_TABLE_BUCKET_COLUMNS = dict.fromkeys(
    (STOP_WINDOWS, ROUTE_WINDOWS, DELAY_WINDOWS), "route_id"
) | {FEED_ACTIVITY: "feed"}


class Warehouse:
    """A collection of tables named ``<zone>/<table>`` under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory, for runs whose output is temporary."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, name: str) -> Table:
        zone, _, table_name = name.partition("/")
        path = f"{self.root}/{zone}/{encode_path_name(table_name)}"
        if name in WINDOW_TABLE_BUCKET_COLUMNS:
            return WindowTable(self.spark, path, WINDOW_TABLE_BUCKET_COLUMNS[name])
        return Table(
            self.spark, path, LAYOUTS.get(name) or LAYOUTS.get(zone) or Layout()
        )

    def landed(self) -> str:
        """Return the landing directory, where streams write input tables as plain Parquet."""
        return f"{self.root}/landed"

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def all_tables(self) -> list[str]:
        """List the qualified names of the currently published tables in all zones."""
        return [
            f"{zone}/{name}"
            for zone in Folder(self.spark, self.root).subfolders()
            for name in self.tables(zone)
        ]

    def tables(self, zone: str) -> list[str]:
        """List the unqualified names of the currently published tables in ``zone``."""
        names = map(unquote, Folder(self.spark, f"{self.root}/{zone}").subfolders())
        return [name for name in names if self.table(f"{zone}/{name}").exists()]


def encode_path_name(name: str) -> str:
    """Percent-encode an untrusted name as a single path component that is not treated as hidden."""
    encoded = quote(name, safe="")
    return (
        f"%{ord(encoded[0]):02X}{encoded[1:]}"
        if encoded.startswith((".", "_"))
        else encoded
    )
