"""Read input tables stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from ridegauge import schemas
from ridegauge.operators.service_days import Services
from ridegauge.operators.staging import RAW_COLUMNS, Timetable, stage, stage_timetable
from ridegauge.session import create_literal_df
from ridegauge.storage.folder import Folder

INPUT_SCHEMAS = {
    **{
        name: schemas.build_string_schema(*columns, "feed_id")
        for name, columns in RAW_COLUMNS.items()
    },
    "calendars": schemas.CALENDAR_SCHEMA,
    "calendar_dates": schemas.CALENDAR_DATE_SCHEMA,
    "routes": schemas.ROUTE_SCHEMA,
    "schedule_archives": schemas.SCHEDULE_ARCHIVE_SCHEMA,
    "feed_messages": schemas.FEED_MESSAGE_SCHEMA,
    "feed_payloads": schemas.FEED_PAYLOAD_SCHEMA,
    "stored_stop_windows": schemas.STOP_WINDOW_SCHEMA,
    "stored_route_windows": schemas.ROUTE_WINDOW_SCHEMA,
    "journey_requests": schemas.JOURNEY_REQUEST_SCHEMA,
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    return spark.read.schema(schema or INPUT_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_messages(
    spark: SparkSession, data_dir: str, schema: str = schemas.ARRIVAL_MESSAGE_SCHEMA
) -> DataFrame:
    """Read decoded feed snapshots. ``schema`` selects the nested fields, which Spark cannot prune on its own."""
    return read_table(spark, data_dir, "feed_messages", schema)


def read_staged(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one timetable table with typed columns and ``feed_id``."""
    return stage(read_table(spark, data_dir, name), name, keep=("feed_id",))


def read_raw_timetable(spark: SparkSession, data_dir: str) -> Timetable:
    return Timetable(*(read_table(spark, data_dir, name) for name in Timetable._fields))


def read_timetable(spark: SparkSession, data_dir: str) -> Timetable:
    """Read all four timetable tables with typed columns and ``feed_id``."""
    return stage_timetable(read_raw_timetable(spark, data_dir), keep=("feed_id",))


def read_services(spark: SparkSession, data_dir: str) -> Services:
    """Read the calendar and route tables. Not every feed has them, so a missing table is read as empty."""

    def read_or_empty(name: str) -> DataFrame:
        if Folder(spark, data_dir).has(f"{name}.parquet"):
            return read_table(spark, data_dir, name)
        return create_literal_df(spark, [], INPUT_SCHEMAS[name])

    return Services(*map(read_or_empty, Services._fields))
