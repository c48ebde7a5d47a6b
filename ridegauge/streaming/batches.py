"""Shared streaming helpers: exactly-once micro-batch processing and partial window aggregates across batches."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from ridegauge.functions.clock import SECONDS_PER_HOUR
from ridegauge.session import ADAPTIVE_EXECUTION_KEY, overridden
from ridegauge.storage.scratch import materialized
from ridegauge.storage.table import Layout, Marks, Partition, Table

SLOT_SECONDS = 120


def for_each_batch(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, Marks], None],
) -> DataStreamWriter:
    """Call ``process_batch`` with each micro-batch, materialized for repeated reads, and its commit marks.

    The last micro-batch is replayed after a restart. Tables that have already committed its marks skip it.
    """
    # Spark disables adaptive execution in stateful queries, but ``process_batch`` runs batch plans that rely on it.
    aqe_setting = stream_df.sparkSession.conf.get(ADAPTIVE_EXECUTION_KEY)

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with overridden(
            batch_df.sparkSession, ADAPTIVE_EXECUTION_KEY, aqe_setting
        ), materialized(batch_df, "batch") as df:
            process_batch(df, {query_id: batch_id})

    return stream_df.writeStream.option(
        "checkpointLocation", f"{checkpoint}/progress"
    ).foreachBatch(run_batch)


class WindowSums:
    """Partial sums per window, stored with a job's checkpoint and partitioned by window end into two-minute slots.

    A streaming aggregation would need either a watermark, which drops late signals, or unbounded state
    holding every window's sets of trips and stops. Stored sums cost nothing until a late signal updates
    them. If ``memory_hours`` is set, windows older than that retention period are no longer updated.
    """

    def __init__(
        self, spark: SparkSession, checkpoint: str, memory_hours: float | None = None
    ):
        layout = Layout(
            "slot", f"floor(unix_seconds(window_end) / {SLOT_SECONDS}) * {SLOT_SECONDS}"
        )
        self.table = Table(spark, f"{checkpoint}/window_sums", layout)
        self.memory_hours = memory_hours

    def add(
        self, sums_df: DataFrame, marks: Marks, key_column: str = "route_id"
    ) -> DataFrame | None:
        """Append a micro-batch's sums and return all stored sums for the affected keys and windows, or None if none."""
        if self.memory_hours is not None:
            retention_cutoff = time.time() - self.memory_hours * SECONDS_PER_HOUR
            self.table.drop_partitions(
                self._slots(until=retention_cutoff - SLOT_SECONDS)
            )
            sums_df = sums_df.filter(unix_seconds("window_end") >= retention_cutoff)
        (batch_id,) = marks.values()
        slots = self.table.append(
            sums_df.withColumn("batch_id", lit(batch_id).cast("long")), marks
        )
        if not slots:
            return None
        # Use a struct as the join key for null-safe matching: structs compare equal even when a field is null.
        stored_df = self.table.read(slots).withColumn(
            "window", struct(key_column, "window_end")
        )
        affected_keys_df = (
            stored_df.filter(col("batch_id") == batch_id).select("window").distinct()
        )
        return stored_df.join(affected_keys_df, "window", "left_semi").select(
            sums_df.columns
        )

    def ending(self, after: int | None, until: int) -> DataFrame:
        """Return the sums of the windows that end in ``(after, until]``, in epoch seconds."""
        slots = self._slots(until)
        window_end = unix_seconds("window_end")
        if after is None:
            return self.table.read(slots).filter(window_end <= until)
        return self.table.read(slots - self._slots(after - SLOT_SECONDS)).filter(
            window_end.between(after + 1, until)
        )

    def _slots(self, until: float) -> set[Partition]:
        return {
            slot
            for slot in self.table.partitions()
            if slot is not None and slot <= until
        }
