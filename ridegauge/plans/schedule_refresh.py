"""The weekly job that loads a folder of downloaded archives and publishes route scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ridegauge.plans.marts import build_marts
from ridegauge.plans.raw_tables import (
    load_raw_tables,
    load_raw_timetable,
    snapshot_archives,
)
from ridegauge.session import run_concurrently
from ridegauge.sources.archives import get_latest_archives, read_archive_folder
from ridegauge.storage.warehouse import ROUTE_EXPLANATIONS, Warehouse


def refresh_schedule(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run_id: str,
    pattern: str = "*.zip",
) -> DataFrame:
    """Snapshot each feed's latest archive under ``run_id``, rebuild all tables, and return scores with explanations.

    Every step fully overwrites its tables, so the job is idempotent and can be rerun after a failure at any point.
    Nothing is written if the input folder is missing or contains no archives.
    """
    downloads = get_latest_archives(
        read_archive_folder(spark, input_folder, pattern)
    ).withColumn("run_id", lit(run_id))
    warehouse = Warehouse(spark, output_folder)
    run_concurrently(
        spark,
        lambda: snapshot_archives(warehouse, downloads),
        lambda: load_raw_tables(warehouse, downloads),
    )
    build_marts(warehouse, load_raw_timetable(warehouse))
    return warehouse.read(ROUTE_EXPLANATIONS)
