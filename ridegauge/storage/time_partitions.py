"""Sub-hourly partitioning, so that the data a micro-batch rewrites scales with the batch and not the table.

A partition ID is the epoch hour, followed by two digits for the minute and two for a hash bucket of the route,
trip or feed. The sentinel 99 means all minutes or all buckets.
"""

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from ridegauge.functions.clock import (
    SECONDS_PER_HOUR,
    MAX_EPOCH_SECONDS,
    SECONDS_PER_MINUTE,
)
from ridegauge.storage.table import Layout, Partition, Table

NUM_BUCKETS = 4
ALL_SENTINEL = 99
WINDOW_END_EXPR = "unix_seconds(window_end)"


def hour_of(partition: int) -> int:
    return partition // 10_000


def get_partition_bucket(partition: int) -> int:
    return partition % 100


def hourly_bucketed_layout(epoch_seconds_expr: str, bucket_column: str) -> Layout:
    return _build_layout(epoch_seconds_expr, bucket=_bucket_expr(bucket_column))


class WindowTable(Table):
    """A table of windows updated by a stream. Upserts partition by window and bucket, all other writes by hour.

    The first upsert into an hourly partition splits it, and :meth:`merge_files` compacts it back into one.
    """

    def __init__(self, spark: SparkSession, path: str, bucket_column: str):
        super().__init__(spark, path, _build_layout(WINDOW_END_EXPR))
        minute_expr = (
            f"pmod({WINDOW_END_EXPR}, {SECONDS_PER_HOUR}) div {SECONDS_PER_MINUTE}"
        )
        self._split = Table(
            spark,
            path,
            _build_layout(WINDOW_END_EXPR, minute_expr, _bucket_expr(bucket_column)),
        )

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return all partitions that may hold a row with the same bucket key and window as a row of ``df``."""
        parts = self._split.partitions_of(df)
        return parts | {
            hour_of(part) * 10_000 + ALL_SENTINEL * 100 + ALL_SENTINEL
            for part in parts
            if part is not None
        }

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        partitions: Collection[Partition] | None = None,
    ) -> None:
        self._split.upsert(
            df, key, self.partitions_of(df) if partitions is None else partitions
        )

    def merge_files(self) -> None:
        parts = self.partitions() - {None}
        parts_per_hour = Counter(map(hour_of, parts))
        if fragmented_parts := {
            part for part in parts if parts_per_hour[hour_of(part)] > 1
        }:
            self.rewrite(lambda existing_df: existing_df, fragmented_parts)
        super().merge_files()


def _bucket_expr(bucket_column: str) -> str:
    return f"pmod(hash({bucket_column}), {NUM_BUCKETS})"


def _build_layout(
    epoch_seconds_expr: str,
    minute: str | int = ALL_SENTINEL,
    bucket: str | int = ALL_SENTINEL,
) -> Layout:
    """Build the partition layout. Times outside the valid timestamp range go to the null partition."""
    partition_expr = f"floor({epoch_seconds_expr} / {SECONDS_PER_HOUR}) * 10000 + ({minute}) * 100 + {bucket}"
    return Layout(
        "hour_part",
        f"if({epoch_seconds_expr} BETWEEN -{MAX_EPOCH_SECONDS} AND {MAX_EPOCH_SECONDS}, {partition_expr}, NULL)",
    )
