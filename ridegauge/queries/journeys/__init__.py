"""Queries that parse, score and rank the router's responses to journey requests."""

from pyspark.sql import DataFrame, SparkSession
from ridegauge.operators import sketches, stored_windows
from ridegauge.session import (
    SHUFFLE_CLEANUP_KEY,
    run_concurrently,
    overridden,
    small_tasks,
    estimate_partition_count,
)
from ridegauge.sources.tables import read_services, read_table, read_timetable
from ridegauge.storage.scratch import materialize
from ridegauge.storage.warehouse import Warehouse
