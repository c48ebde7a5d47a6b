"""Spark session configuration and tuning helpers."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# These settings affect performance and skew handling, but not results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and iterative jobs rerun the same plans; these settings let them reuse the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
}

KEYED_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # State expiration would otherwise trigger empty micro-batches indefinitely.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

ADAPTIVE_EXECUTION_KEY = "spark.sql.adaptive.enabled"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_ACTIONS = 8

# Compressed tables expand to about 20 times their stored size during a sort.
STORED_BYTES_PER_TASK = 4 << 20
# Per-task limits for sorting scratch tables and shuffle data in memory. Both are less compressed than stored tables.
SCRATCH_BYTES_PER_TASK = 8 << 20
SHUFFLED_BYTES_PER_TASK = 16 << 20
# Spark's default size estimate for a source without statistics.
UNKNOWN_BYTES = 2**63 - 1


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("ridegauge").config(
        map=RECOMMENDED_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of the ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def small_tasks(spark: SparkSession, parts: int = 1) -> Iterator[None]:
    """Cap file split and coalesced shuffle partition sizes inside the ``with`` block, so that sorts do not spill.

    AQE does not split uniformly oversized partitions, so shuffles start with at least ``parts`` partitions.
    Joins split a skewed partition, such as a hub station's, as soon as it exceeds the cap.
    """
    session_conf = spark._jsparkSession.sessionState().conf()
    conf_entries = spark._jvm.org.apache.spark.sql.internal.SQLConf
    advisory_bytes = session_conf.getConf(
        conf_entries.ADVISORY_PARTITION_SIZE_IN_BYTES()
    )
    skew_threshold_bytes = session_conf.getConf(
        conf_entries.SKEW_JOIN_SKEWED_PARTITION_THRESHOLD()
    )
    with ExitStack() as overrides:
        for name, current_bytes, max_bytes in (
            (
                "spark.sql.files.maxPartitionBytes",
                session_conf.filesMaxPartitionBytes(),
                SCRATCH_BYTES_PER_TASK,
            ),
            (
                "spark.sql.adaptive.advisoryPartitionSizeInBytes",
                advisory_bytes,
                SHUFFLED_BYTES_PER_TASK,
            ),
            (
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
                skew_threshold_bytes,
                SHUFFLED_BYTES_PER_TASK,
            ),
        ):
            if current_bytes > max_bytes:
                overrides.enter_context(overridden(spark, name, str(max_bytes)))
        if parts > session_conf.numShufflePartitions():
            overrides.enter_context(
                overridden(spark, INITIAL_PARTITIONS_KEY, str(parts))
            )
        yield


def parallelism(spark: SparkSession) -> int:
    """Return the number of partitions needed to spread a hot key holding a third of all rows without task skew."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) or 0) // 3,
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``: file size for a stored table, an overestimate after a join."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_source_bytes(rows: DataFrame) -> int:
    """Return the total size of the source tables of ``rows``, ignoring column pruning."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def estimate_partition_count(rows: DataFrame) -> int:
    """Return a shuffle partition count for ``rows`` that keeps data per task bounded as the source tables grow."""
    source_bytes = estimate_source_bytes(rows)
    return max(
        parallelism(rows.sparkSession),
        source_bytes // STORED_BYTES_PER_TASK if source_bytes < UNKNOWN_BYTES else 0,
    )


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that none waits on another's straggler tasks."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small or empty DataFrame as a local relation, which is optimizer-visible and needs no Python worker."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, to_arrow_type(schema))), schema
    )
