"""Keyed state that holds the latest prediction for each trip and stop in Spark's state store.

The stateful step is only a *lookup*: for each trip and stop in a micro-batch it emits the last prediction from
before the batch, and no other key is read or written. Pairing consecutive predictions is left to the batch
operator, which spreads a skewed key over many tasks; a stateful function would have to sort all of that key's
rows in a single task.
"""

from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit
from pyspark.sql.streaming.stateful_processor import (
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

from ridegauge.functions.clock import SECONDS_PER_HOUR
from ridegauge.operators.drift import drift_signals
from ridegauge.operators.ordering import with_order_blocks
from ridegauge.operators.predictions import ARRIVAL_ORDER
from ridegauge.session import KEYED_STATE_SETTINGS

STATE_KEY = ["trip_id", "stop_id"]
STATE_COLUMNS = [*STATE_KEY, "arrival_time", "feed_timestamp"]
MIN_MESSAGE_ID = -(2**63)

# Maximum number of predictions that a task buffers for map-side deduplication before the shuffle.
COMBINED_ROWS = 1 << 16


def with_prediction_state(
    predictions: DataFrame, memory_hours: float | None = None
) -> DataFrame:
    """Add to each micro-batch the previous prediction for every trip and stop that appears in it.

    State expires only when its feed timestamp is more than ``memory_hours`` old. As a side effect, this applies
    ``KEYED_STATE_SETTINGS`` to the session, since the stream cannot run without them.
    """
    for name, value in KEYED_STATE_SETTINGS.items():
        predictions.sparkSession.conf.set(name, value)
    schema = predictions.select(*STATE_COLUMNS, *ARRIVAL_ORDER).schema.toNullable()
    time_mode = "None" if memory_hours is None else "ProcessingTime"
    state_df = (
        predictions.select(schema.names)
        .mapInArrow(_prededuplicate_predictions, schema)
        .groupBy(*STATE_KEY)
        .transformWithState(
            _LastPredictionProcessor(memory_hours),
            schema[: len(STATE_COLUMNS)],
            "Append",
            time_mode,
        )
    )
    previous_df = state_df.withColumn("message_id", lit(MIN_MESSAGE_ID))
    return predictions.unionByName(previous_df, allowMissingColumns=True)


def extract_drift_signals(
    batch_df: DataFrame, expiry_seconds: int | None = None
) -> DataFrame:
    """Return the drift signals in one micro-batch from :func:`with_prediction_state`."""
    return drift_signals(with_order_blocks(batch_df, "message_id"), expiry_seconds)


class _LastPredictionProcessor(StatefulProcessor):
    def __init__(self, memory_hours: float | None):
        self.memory_ms = (
            None
            if memory_hours is None
            else max(1, round(memory_hours * SECONDS_PER_HOUR * 1000))
        )

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState(
            "last", "arrival_time bigint, feed_timestamp bigint", self.memory_ms
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        previous = self.last.get()
        latest = max(rows, key=itemgetter(*ARRIVAL_ORDER))
        self.last.update((latest.arrival_time, latest.feed_timestamp))
        if previous is None:
            return
        if (
            self.memory_ms is None
            or previous[1] * 1000
            >= timerValues.getCurrentProcessingTimeInMs() - self.memory_ms
        ):
            yield Row(**dict(zip(STATE_COLUMNS, (*key, *previous))))


def _prededuplicate_predictions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the latest prediction per key in a bounded buffer. Flush if it is over half full after deduplication."""
    buffer = []
    for batch in batches:
        remaining = batch.drop_null()
        while len(remaining) >= (
            free_capacity := COMBINED_ROWS - sum(map(len, buffer))
        ):
            latest = _newest(
                pa.Table.from_batches([*buffer, remaining.slice(0, free_capacity)])
            )
            buffer = latest.to_batches()
            remaining = remaining.slice(free_capacity)
            if 2 * len(latest) > COMBINED_ROWS:
                yield from buffer
                buffer = []
        buffer += [remaining] if len(remaining) else []
    if buffer:
        yield from _newest(pa.Table.from_batches(buffer)).to_batches()
    # Release memory, since this Python worker now idles alongside the workers of the stateful step.
    pa.default_memory_pool().release_unused()


def _newest(predictions: pa.Table) -> pa.Table:
    sorted_predictions = predictions.sort_by(
        [(name, "ascending") for name in ARRIVAL_ORDER]
    )
    aggregations = [
        (name, "last") for name in predictions.column_names[len(STATE_KEY) :]
    ]
    latest = (
        sorted_predictions.group_by(STATE_KEY, use_threads=False)
        .aggregate(aggregations)
        .rename_columns(predictions.column_names)
    )
    # Aggregated columns are always nullable, but all batches that a task emits must have the same schema.
    return latest.cast(predictions.schema)
