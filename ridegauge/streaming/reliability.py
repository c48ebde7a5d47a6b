"""The live job that computes prediction drift from a stream of feed snapshots and updates the serving tables.

Signals are counted however late they arrive. A window is served from its first signal onward and updated as
more arrive. For immutable windows, see :mod:`ridegauge.streaming.final_windows`.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, struct
from pyspark.sql.streaming import DataStreamWriter

from ridegauge.operators import drift
from ridegauge.operators.predictions import flatten
from ridegauge.operators.stored_windows import risk_and_warning_columns
from ridegauge.schemas import (
    DRIFT_SIGNAL_SCHEMA,
    ROUTE_RISK_SCHEMA,
    ROUTE_WINDOW_SCHEMA,
    STOP_WINDOW_SCHEMA,
)
from ridegauge.session import run_concurrently
from ridegauge.sources.payloads import decode_payloads, get_undecodable_payloads
from ridegauge.storage.table import Marks, Table
from ridegauge.storage.time_partitions import WindowTable
from ridegauge.storage.warehouse import (
    DRIFT_SIGNALS,
    ROUTE_RISK,
    ROUTE_WINDOWS,
    STOP_WINDOWS,
    UNDECODABLE_PAYLOADS,
    Warehouse,
)
from ridegauge.streaming.batches import WindowSums, for_each_batch
from ridegauge.streaming.memory import extract_drift_signals, with_prediction_state

# Long enough to cover any trip, but short enough to expire before the same trip runs the next day.
EXPIRY_SECONDS = 21_600


def live_reliability(
    warehouse: Warehouse,
    payloads: DataFrame,
    checkpoint: str,
    minutes: int = drift.WINDOW_MINUTES,
    memory_hours: float | None = None,
) -> DataStreamWriter:
    """Maintain the stop and route window tables from protobuf payloads, quarantining undecodable ones.

    ``memory_hours`` limits state retention for a long-running job; by default, state never expires.
    """
    decoded_df = decode_payloads(payloads, arrivals_only=True)
    rejects_table = warehouse.table(UNDECODABLE_PAYLOADS).create_if_absent(
        get_undecodable_payloads(decoded_df).schema
    )
    serving_writer = _ServingTableWriter(
        warehouse, (STOP_WINDOWS, ROUTE_WINDOWS), checkpoint, minutes, memory_hours
    )

    def process_batch(batch_df: DataFrame, marks: Marks) -> None:
        signals_df = extract_drift_signals(
            batch_df.filter("decode_error IS NULL").drop(
                "feed", "decode_error", "payload"
            )
        )
        write_rejects = partial(
            rejects_table.append,
            get_undecodable_payloads(batch_df).hint("rebalance"),
            marks,
        )
        run_concurrently(
            warehouse.spark,
            partial(serving_writer.update, signals_df, marks),
            write_rejects,
        )

    flattened_df = flatten(
        decoded_df,
        ["feed", "decode_error", "payload"],
        blank_row_if="decode_error IS NOT NULL",
    )
    # The micro-batch and the stateful step reuse this shuffle, so payloads are fetched and decoded only once.
    shuffled_df = flattened_df.drop("start_date").repartition("message_id")
    return for_each_batch(
        with_prediction_state(shuffled_df, memory_hours), checkpoint, process_batch
    )


def serve_drift(
    warehouse: Warehouse,
    messages: DataFrame,
    checkpoint: str,
    tables: Collection[str] = (STOP_WINDOWS, ROUTE_WINDOWS, ROUTE_RISK),
    minutes: int = drift.WINDOW_MINUTES,
    memory_hours: float | None = None,
) -> DataStreamWriter:
    """Maintain any of the stop window, route window and current route risk tables from decoded messages."""
    serving_writer = _ServingTableWriter(
        warehouse, tables, checkpoint, minutes, memory_hours
    )
    predictions_df = with_prediction_state(
        flatten(messages).drop("start_date"), memory_hours
    )
    return for_each_batch(
        predictions_df,
        checkpoint,
        lambda batch_df, marks: serving_writer.update(
            extract_drift_signals(batch_df), marks
        ),
    )


def log_signals(
    warehouse: Warehouse,
    messages: DataFrame,
    checkpoint: str,
    expiry_seconds: int | None = EXPIRY_SECONDS,
    memory_hours: float | None = None,
) -> DataStreamWriter:
    """Append every drift signal whose previous prediction has not expired, measured by feed timestamp."""
    signals_table = warehouse.table(DRIFT_SIGNALS).create_if_absent(DRIFT_SIGNAL_SCHEMA)

    def process_batch(batch_df: DataFrame, marks: Marks) -> None:
        signals_table.append(
            extract_drift_signals(batch_df, expiry_seconds).select(
                *drift.SIGNAL_COLUMNS
            ),
            marks,
        )

    predictions_df = with_prediction_state(
        flatten(messages).drop("start_date"), memory_hours
    )
    return for_each_batch(predictions_df, checkpoint, process_batch)


def with_ingestion_time(windows_df: DataFrame) -> DataFrame:
    return windows_df.withColumn("ingestion_time", current_timestamp())


def _upsert_stop_windows(table: WindowTable, sums: DataFrame) -> None:
    table.upsert(
        with_ingestion_time(drift.aggregate_stop_windows(sums)),
        drift.STOP_WINDOW_KEY,
        table.partitions_of(sums),
    )


def _upsert_route_windows(table: WindowTable, sums: DataFrame) -> None:
    table.upsert(
        with_ingestion_time(drift.aggregate_route_windows(sums)),
        drift.ROUTE_WINDOW_KEY,
        table.partitions_of(sums),
    )


def _upsert_route_risk(table: Table, sums: DataFrame) -> None:
    """Upsert each route's risk, keeping the row with the latest window and, on a tie, the most signals."""
    risk_df = drift.aggregate_route_windows(sums).select(
        "route_id", "window_end", "update_count", *risk_and_warning_columns()
    )
    latest = F.max(struct(*risk_df.columns[1:])).alias("newest")
    table.rewrite(
        lambda existing_df: existing_df.union(risk_df)
        .groupBy("route_id")
        .agg(latest)
        .select("route_id", "newest.*")
    )


class _ServingTableWriter:
    """Writes the serving tables idempotently by recomputing each row from all partial sums of its window."""

    UPKEEP = {
        STOP_WINDOWS: (STOP_WINDOW_SCHEMA, _upsert_stop_windows),
        ROUTE_WINDOWS: (ROUTE_WINDOW_SCHEMA, _upsert_route_windows),
        ROUTE_RISK: (ROUTE_RISK_SCHEMA, _upsert_route_risk),
    }

    def __init__(
        self,
        warehouse: Warehouse,
        table_names: Collection[str],
        checkpoint: str,
        minutes: int,
        memory_hours: float | None,
    ):
        self.spark = warehouse.spark
        self.minutes = minutes
        self.sums = WindowSums(self.spark, checkpoint, memory_hours)
        self.writers = []
        for name in table_names:
            schema, upsert = self.UPKEEP[name]
            self.writers.append(
                partial(upsert, warehouse.table(name).create_if_absent(schema))
            )

    def update(self, signals_df: DataFrame, marks: Marks) -> None:
        affected_df = self.sums.add(drift.window_sums(signals_df, self.minutes), marks)
        if affected_df is not None:
            run_concurrently(
                self.spark, *(partial(write, affected_df) for write in self.writers)
            )
