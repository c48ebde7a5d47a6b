"""Queries that load, snapshot and compare downloaded timetable archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegauge.operators import archive_changes
from ridegauge.plans import raw_tables
from ridegauge.plans.incremental import IncrementalTable
from ridegauge.plans.schedule_refresh import refresh_schedule
from ridegauge.sources import archives
from ridegauge.sources.tables import read_table
from ridegauge.storage.archive_store import store_archives
from ridegauge.storage.scratch import materialize, new_scratch_path
from ridegauge.storage.warehouse import Warehouse

MATCH_ALL_GLOB = "*"


def schedule_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly job on each feed's latest archive and return the route scores with explanations.

    The archives are loaded through the raw, staged and feature tables into the two marts. Returns one row per
    route; an id shared by two feeds counts as one route. An interrupted run can safely be rerun.
    """
    folder = new_scratch_path(spark, "downloads")
    (latest_run_id,) = (
        _export_latest_archives(spark, data_dir, folder).agg(F.max("run_id")).first()
    )
    return refresh_schedule(
        spark,
        folder,
        new_scratch_path(spark, "warehouse"),
        latest_run_id,
        MATCH_ALL_GLOB,
    )


def load_schedule_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each feed's latest archive into raw tables and profile every column.

    Members with the same name form one string-typed table with the union of all feeds' columns. Returns one row
    per table and column with its row, non-null and distinct counts, as a quick completeness check. A feed whose
    latest archive is unreadable is reported and skipped.
    """
    folder = new_scratch_path(spark, "downloads")
    warehouse = Warehouse.scratch(spark)
    _export_latest_archives(spark, data_dir, folder)
    return raw_tables.profile_columns(
        warehouse, raw_tables.load_archive_folder(warehouse, folder, MATCH_ALL_GLOB)
    )


def snapshot_schedule_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every archive under its run id and list each with its size, hash and whether it changed.

    Transit operators overwrite their downloads, so snapshots are the only way to rebuild an earlier week. Returns
    one row per run and file, computed from the stored copy. Corrupt zip files are stored too.
    """
    return raw_tables.snapshot_archives(
        Warehouse.scratch(spark), _read_archives(spark, data_dir)
    )


def read_archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every CSV record of every readable archive as strings, along with its member's header.

    Useful for exploring feeds before selecting tables or applying a schema. Returns one row per archive, member
    and record. Empty cells and null markers such as ``NA`` become null. An archive with any corruption yields no
    rows and is reported.
    """
    blocks = materialize(
        archives.read_blocks(_read_archives(spark, data_dir)), "archive-blocks"
    )
    raw_tables.report_unreadable(Warehouse.scratch(spark), blocks)
    records = archives.records(blocks)
    return records.select(
        "archive_id", "member_name", "record_no", "table_name", "column_names", "cells"
    )


def archive_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns added to or removed from a feed between two downloads.

    Detects schema drift before a model loses an input. Each readable archive is compared with the feed's
    previous readable archive, ignoring header order and case.
    """
    headers = archives.read_blocks(_read_archives(spark, data_dir), tables=())
    return archive_changes.detect_schema_changes(
        materialize(headers, "archive-headers")
    )


def trip_changes_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that were added, removed, rescheduled or reassigned between two downloads of a feed.

    Explains week-over-week changes in a route's score. A trip is rescheduled if its stop times differ, and
    otherwise reassigned if its route or service differs. Returns one row per feed, newer run and changed trip.
    """
    blocks = archives.read_blocks(
        _read_archives(spark, data_dir), list(archive_changes.TRIP_COMPARISON_COLUMNS)
    )
    return archive_changes.detect_trip_changes(materialize(blocks, "archive-blocks"))


def merge_changed_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge all runs in order and return the raw trips, with the run that last replaced each feed.

    Most feeds stay the same from week to week, so only those whose checksum changed are extracted and replaced. A
    feed that is missing or unreadable in a run keeps its existing rows.
    """
    trips = IncrementalTable(Warehouse.scratch(spark), "trips")
    trips.merge_runs(_read_archives(spark, data_dir))
    return trips.read().select(
        "file_name", "loaded_run_id", "trip_id", "route_id", "service_id"
    )


def _read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "schedule_archives")


def _export_latest_archives(
    spark: SparkSession, data_dir: str, folder: str
) -> DataFrame:
    """Write each feed's latest archive, unchanged, to the input folder of a load."""
    return store_archives(
        archives.get_latest_archives(_read_archives(spark, data_dir)), folder
    )
