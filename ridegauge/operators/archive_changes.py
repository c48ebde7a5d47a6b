"""Change detection between consecutive downloads of a feed."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import array, col, expr, lag, lead, lit, when

from ridegauge.operators.joins import lookup_join
from ridegauge.sources import archives

# Columns compared to detect trip changes, by table.
TRIP_COMPARISON_COLUMNS = {
    "trips": ("route_id", "service_id"),
    "stop_times": ("stop_sequence", "stop_id", "arrival_time", "departure_time"),
}
COMPARISON_KEY = ("file_name", "run_id", "previous_run_id")


def with_changed_flag(manifest: DataFrame) -> DataFrame:
    """Add a ``changed`` column that is false when ``sha256`` matches the feed's previous archive."""
    return manifest.withColumn(
        "changed", ~lag("sha256").over(_feed_history_window()).eqNullSafe(col("sha256"))
    )


def detect_schema_changes(blocks: DataFrame) -> DataFrame:
    """Return columns added or removed since the feed's previous readable archive."""
    header_columns = archives.extract_header_columns(blocks).select(
        "file_name", "run_id", "table_name", "column_name"
    )
    return (
        _compare_successive_archives(header_columns, blocks)
        .filter("in_newer != in_older")
        .selectExpr(
            *header_columns.columns, "if(in_newer, 'added', 'removed') AS change"
        )
    )


def detect_trip_changes(blocks: DataFrame) -> DataFrame:
    """Return trips added, removed, rescheduled or reassigned since the previous readable archive.

    Each trip's row sets are diffed row by row, so a whole trip never has to be collected in one place.
    """
    trips, stop_times = (
        archives.extract_table_rows(
            blocks, table, ["trip_id", *columns], keep=["file_name", "run_id"]
        ).select(
            "file_name",
            "run_id",
            "trip_id",
            lit(table == "trips").alias("assigns"),
            array(*columns).alias("fact"),
        )
        for table, columns in TRIP_COMPARISON_COLUMNS.items()
    )
    was_listed = expr("bool_or(assigns AND in_older)")
    is_listed = expr("bool_or(assigns AND in_newer)")
    change_type = (
        when(~was_listed, when(is_listed, "added"))
        .when(~is_listed, "removed")
        .when(expr("bool_or(NOT assigns AND in_older != in_newer)"), "rescheduled")
        .when(expr("bool_or(in_older != in_newer)"), "reassigned")
    )
    return (
        _compare_successive_archives(trips.union(stop_times), blocks)
        .groupBy("file_name", "run_id", "trip_id", "previous_run_id")
        .agg(change_type.alias("change"))
        .filter("trip_id IS NOT NULL AND change IS NOT NULL")
    )


def _feed_history_window() -> WindowSpec:
    """Return a per-feed window ordered by run. A feed has at most one archive per run."""
    return Window.partitionBy("file_name").orderBy("run_id")


def _compare_successive_archives(records: DataFrame, blocks: DataFrame) -> DataFrame:
    """Flag each record as ``in_newer`` and/or ``in_older`` for every pair of a feed's consecutive readable archives."""
    archive_pairs = (
        archives.get_readable_archives(blocks)
        .withColumn("run_before", lag("run_id").over(_feed_history_window()))
        .withColumn("run_after", lead("run_id").over(_feed_history_window()))
        .withColumnRenamed("run_id", "own_run")
        .selectExpr(
            "file_name",
            "own_run",
            "stack(2, true, own_run, run_before, false, run_after, own_run) AS (is_newer, run_id, previous_run_id)",
        )
        .dropna()
    )
    value_cols = [name for name in records.columns if name not in COMPARISON_KEY]
    return (
        lookup_join(
            records.withColumnRenamed("run_id", "own_run"),
            archive_pairs,
            ["file_name", "own_run"],
            value_cols,
        )
        .groupBy(*COMPARISON_KEY, *value_cols)
        .agg(
            expr("bool_or(is_newer) AS in_newer"),
            expr("bool_or(NOT is_newer) AS in_older"),
        )
    )
