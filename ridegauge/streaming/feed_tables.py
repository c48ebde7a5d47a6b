"""Streaming jobs for the other live feed tables: messages, snapshots, feed activity, trip sessions and predicted delay."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from ridegauge.operators import feed_checks, observed, sessions
from ridegauge.operators.drift import ROUTE_WINDOW_KEY, WINDOW_MINUTES
from ridegauge.operators.joins import lookup_join
from ridegauge.operators.predictions import ARRIVAL_ORDER, feed_timestamp, flatten
from ridegauge.schemas import DELAY_WINDOW_SCHEMA, TRIP_SESSION_SCHEMA
from ridegauge.sources.payloads import decode_payloads
from ridegauge.storage.scratch import materialized
from ridegauge.storage.table import Layout, Marks, Partition, Table
from ridegauge.storage.time_partitions import (
    get_partition_bucket,
    hourly_bucketed_layout,
)
from ridegauge.storage.warehouse import (
    DELAY_WINDOWS,
    FEED_ACTIVITY,
    SNAPSHOTS,
    TRIP_SESSIONS,
    Warehouse,
)
from ridegauge.streaming.batches import WindowSums, for_each_batch


def land_messages(
    warehouse: Warehouse, payloads: DataFrame, checkpoint: str
) -> DataStreamWriter:
    """Fully decode every payload into the ``feed_messages`` landing table, for downstream streams and queries.

    An undecodable payload is written with its raw bytes and a ``decode_error``, but no header or entities.
    """
    writer = decode_payloads(payloads).writeStream.option(
        "checkpointLocation", f"{checkpoint}/progress"
    )
    return writer.format("parquet").option(
        "path", f"{warehouse.landed()}/feed_messages.parquet"
    )


def land_new_snapshots(
    warehouse: Warehouse, messages: DataFrame, checkpoint: str
) -> DataStreamWriter:
    """Append full messages, deduplicated to the first per feed and feed timestamp. All without a timestamp are kept.

    The target table doubles as the deduplication state. It is partitioned by the hour of the feed timestamp,
    so a duplicate is detected however old the original is, by reading two columns of the relevant partitions.
    """
    timestamped_df = messages.withColumn("feed_timestamp", feed_timestamp())
    snapshots_table = warehouse.table(SNAPSHOTS).create_if_absent(timestamped_df.schema)
    dedup_key = ["feed", "feed_timestamp"]

    def process_batch(batch_df: DataFrame, marks: Marks) -> None:
        id_if_no_timestamp = when(col("feed_timestamp") == 0, col("message_id"))
        first_ids_df = batch_df.groupBy(*dedup_key, id_if_no_timestamp).agg(
            F.min("message_id").alias("message_id")
        )
        existing_df = snapshots_table.read(
            snapshots_table.partitions_of(batch_df)
        ).filter("feed_timestamp != 0")
        snapshots_table.append(
            batch_df.join(
                first_ids_df.join(existing_df, dedup_key, "left_anti"),
                "message_id",
                "left_semi",
            ),
            marks,
        )

    return for_each_batch(timestamped_df, checkpoint, process_batch)


def monitor_feeds(
    warehouse: Warehouse,
    messages: DataFrame,
    checkpoint: str,
    minutes: int = WINDOW_MINUTES,
    memory_hours: float | None = None,
) -> DataStreamWriter:
    """Upsert activity per feed and window, so that an outage or a stalled feed timestamp is visible while ongoing.

    Windows are based on poll time. Every message is counted, however far the poller's clock jumps either way.
    """
    polls_df = feed_checks.poll_activity(messages, minutes)
    table = warehouse.table(FEED_ACTIVITY).create_if_absent(polls_df.schema)
    window_sums = WindowSums(warehouse.spark, checkpoint, memory_hours)

    def process_batch(batch_df: DataFrame, marks: Marks) -> None:
        if (
            affected_df := window_sums.add(
                feed_checks.feed_activity(batch_df), marks, "feed"
            )
        ) is not None:
            table.upsert(
                feed_checks.feed_activity(affected_df),
                ["feed", "window_end"],
                table.partitions_of(affected_df),
            )

    return for_each_batch(polls_df, checkpoint, process_batch)


def track_trip_sessions(
    warehouse: Warehouse,
    messages: DataFrame,
    checkpoint: str,
    gap_seconds: int = sessions.SESSION_GAP_SECONDS,
) -> DataStreamWriter:
    """Maintain one row per session in which a trip appears in the feed, including open sessions.

    Spark's session windows emit a session only after the watermark closes it. Instead, each micro-batch recomputes
    the sessions that each trip's new predictions can affect, and rewrites only their partitions.
    """
    sessions_table = warehouse.table(TRIP_SESSIONS).create_if_absent(
        TRIP_SESSION_SCHEMA
    )
    state_table = Table(
        warehouse.spark,
        f"{checkpoint}/sightings",
        hourly_bucketed_layout("span_end", "trip_id"),
    )
    state_table.create_if_absent(sessions.SESSION_SLOT_SCHEMA)

    def process_batch(batch_df: DataFrame, marks: Marks) -> None:
        with materialized(
            sessions.compute_affected_ranges(batch_df, gap_seconds), "reach"
        ) as ranges_df:
            candidates_df = state_table.read(
                _get_affected_partitions(
                    state_table, ranges_df.withColumnRenamed("reach_start", "span_end")
                )
            )
            affected_df = sessions.filter_by_affected_ranges(candidates_df, ranges_df)
            merged_df = sessions.sessionize(
                affected_df.unionByName(
                    sessions.aggregate_session_slots(batch_df, gap_seconds)
                ),
                gap_seconds,
            )
            with materialized(merged_df, "sightings") as merged_df:
                parts = state_table.partitions_of(affected_df.unionByName(merged_df))
                updated_df = sessions.filter_by_affected_ranges(
                    state_table.read(parts), ranges_df, inside=False
                ).unionByName(merged_df)
                # Write the state table last, so a micro-batch retried before that commit starts from the same state.
                sessions_table.rewrite(
                    lambda _: sessions.aggregate_trip_sessions(updated_df), parts, marks
                )
                state_table.rewrite(lambda _: updated_df, parts, marks)

    predictions_df = flatten(messages).select(
        "trip_id", "stop_id", "route_id", "feed_timestamp"
    )
    return for_each_batch(predictions_df, checkpoint, process_batch)


def _get_affected_partitions(
    table: Table, range_starts_df: DataFrame
) -> set[Partition]:
    """Return each affected bucket's partitions from its earliest range start onward, plus the null partition."""
    start_parts = table.partitions_of(range_starts_df)
    stored_parts = table.partitions()
    if None in start_parts:
        return stored_parts
    start_by_bucket = {
        get_partition_bucket(start): start
        for start in sorted(start_parts, reverse=True)
    }
    return {
        part
        for part in stored_parts
        if part is None
        or part >= start_by_bucket.get(get_partition_bucket(part), part + 1)
    }


def serve_schedule_delay(
    warehouse: Warehouse,
    messages: DataFrame,
    checkpoint: str,
    stop_times: DataFrame | None = None,
    minutes: int = WINDOW_MINUTES,
    memory_hours: float | None = None,
) -> DataStreamWriter:
    """Upsert the predicted delay against the timetable per route and window.

    If ``stop_times`` is omitted, each micro-batch reads the current version of the warehouse's staged table.
    """
    delay_table = warehouse.table(DELAY_WINDOWS).create_if_absent(DELAY_WINDOW_SCHEMA)
    window_sums = WindowSums(warehouse.spark, checkpoint, memory_hours)

    def process_batch(batch_df: DataFrame, marks: Marks) -> None:
        timelines_df = _get_or_build_timelines(
            warehouse.read("staged/stop_times") if stop_times is None else stop_times,
            checkpoint,
        )
        # Materialize the live trips and their timelines for accurate size estimates, which are far below the batch's.
        with materialized(
            batch_df.select("trip_id").distinct(), "live-trips"
        ) as trips_df:
            min_trip_id, max_trip_id = trips_df.agg(
                F.min("trip_id"), F.max("trip_id")
            ).first()
            in_range_df = timelines_df.filter(
                col("trip_id").between(min_trip_id, max_trip_id)
            )
            with materialized(
                lookup_join(
                    in_range_df, trips_df, ["trip_id"], ["stop_id"], "left_semi"
                ),
                "due",
            ) as scheduled_df:
                affected_df = window_sums.add(
                    observed.aggregate_delay_sums(batch_df, scheduled_df, minutes),
                    marks,
                )
        if affected_df is not None:
            delay_table.upsert(
                observed.aggregate_delay_windows(affected_df),
                ROUTE_WINDOW_KEY,
                delay_table.partitions_of(affected_df),
            )

    return for_each_batch(
        flatten(messages).drop(*ARRIVAL_ORDER), checkpoint, process_batch
    )


def _get_or_build_timelines(stop_times: DataFrame, checkpoint: str) -> DataFrame:
    """Return the scheduled arrivals, clustered by trip. They are computed once per timetable version and cached."""
    version = hashlib.sha256(
        repr(sorted(stop_times.inputFiles()) or stop_times.semanticHash()).encode()
    ).hexdigest()
    table = Table(
        stop_times.sparkSession,
        f"{checkpoint}/timelines/{version}",
        Layout(cluster_by=("trip_id",)),
    )
    return (
        table.read()
        if table.exists()
        else table.replace(observed.arrival_timelines(stop_times))
    )
