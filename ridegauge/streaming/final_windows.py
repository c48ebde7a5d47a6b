"""Append-only route drift windows, written once when they close and never updated.

The stream's event time is the maximum feed timestamp of any signal so far. It advances with every message, whereas a
Spark watermark advances between micro-batches, so which signals are late does not depend on batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ridegauge.operators import drift
from ridegauge.operators.ordering import with_order_blocks
from ridegauge.operators.predictions import flatten
from ridegauge.schemas import ROUTE_WINDOW_SCHEMA
from ridegauge.session import run_concurrently
from ridegauge.storage.scratch import materialized
from ridegauge.storage.table import Marks, Table
from ridegauge.storage.warehouse import DROPPED_SIGNALS, FINAL_ROUTE_WINDOWS, Warehouse
from ridegauge.streaming.batches import WindowSums, for_each_batch
from ridegauge.streaming.memory import with_prediction_state
from ridegauge.streaming.reliability import with_ingestion_time

# Key of the commit mark that holds the watermark: the epoch second up to which windows have been written.
CLOSED_THROUGH_KEY = "closed_through"
LATE_SIGNAL_REPORT_SCHEMA = "message_id bigint, feed string, feed_timestamp bigint, lateness_seconds bigint, signal_count bigint"


def final_route_windows(
    warehouse: Warehouse,
    messages: DataFrame,
    checkpoint: str,
    lateness_seconds: int = 0,
    minutes: int = drift.WINDOW_MINUTES,
    memory_hours: float | None = None,
) -> DataStreamWriter:
    """Write each window once event time is ``lateness_seconds`` past its end.

    Signals that arrive later are dropped and counted per message in the late signals table.
    """
    final_table = warehouse.table(FINAL_ROUTE_WINDOWS).create_if_absent(
        ROUTE_WINDOW_SCHEMA
    )
    dropped_table = warehouse.table(DROPPED_SIGNALS).create_if_absent(
        LATE_SIGNAL_REPORT_SCHEMA
    )
    window_sums = WindowSums(warehouse.spark, checkpoint, memory_hours)

    def process_batch(batch_df: DataFrame, marks: Marks) -> None:
        watermark = final_table.marks().get(CLOSED_THROUGH_KEY)
        blocks_df = with_order_blocks(batch_df, "message_id")
        with materialized(
            drift.count_signals_per_message(blocks_df), "messages"
        ) as counts_df:
            max_event_time = None if watermark is None else watermark + lateness_seconds
            lateness_df = drift.with_lateness(counts_df, minutes, max_event_time)
            too_late_df = lateness_df.filter(
                col("lateness_seconds") >= lateness_seconds
            ).to(StructType.fromDDL(LATE_SIGNAL_REPORT_SCHEMA))
            with materialized(too_late_df, "late-messages") as late_df:
                on_time_df = drift.drift_signals(blocks_df).join(
                    late_df, "message_id", "left_anti"
                )
                *_, (max_event_time,) = run_concurrently(
                    warehouse.spark,
                    lambda: window_sums.add(
                        drift.window_sums(on_time_df, minutes), marks
                    ),
                    lambda: dropped_table.append(late_df, marks),
                    counts_df.agg(F.max("feed_timestamp")).first,
                )
        # Finalize last, so a micro-batch retried before that commit sees the same watermark.
        if max_event_time is not None:
            _finalize_windows(
                final_table, window_sums, max_event_time - lateness_seconds
            )

    predictions_df = with_prediction_state(
        flatten(messages, ["feed"]).drop("start_date"), memory_hours
    )
    return for_each_batch(predictions_df, checkpoint, process_batch)


def close_open_windows(warehouse: Warehouse, checkpoint: str) -> None:
    """Finalize the windows left open by a stopped stream. If it resumes, signals for those windows count as late."""
    window_sums = WindowSums(warehouse.spark, checkpoint)
    if window_sums.table.partitions() - {None}:
        (max_window_end,) = (
            window_sums.table.read().agg(F.max(unix_seconds("window_end"))).first()
        )
        _finalize_windows(
            warehouse.table(FINAL_ROUTE_WINDOWS), window_sums, max_window_end
        )


def _finalize_windows(
    final_table: Table, window_sums: WindowSums, new_watermark: int
) -> None:
    watermark = final_table.marks().get(CLOSED_THROUGH_KEY)
    if watermark is None or new_watermark > watermark:
        final_table.append(
            with_ingestion_time(
                drift.aggregate_route_windows(
                    window_sums.ending(watermark, new_watermark)
                )
            ),
            {CLOSED_THROUGH_KEY: new_watermark},
        )
