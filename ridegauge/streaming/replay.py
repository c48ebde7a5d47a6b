"""Replay recorded data through a streaming job, to catch up after an outage or to try other settings."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ridegauge.operators.ordering import ORDER_BLOCK_COLUMN, with_order_blocks
from ridegauge.session import SHUFFLE_PARTITIONS_KEY, estimate_size_bytes, overridden
from ridegauge.sources.streams import read_folder_stream
from ridegauge.storage.scratch import temporary_folder

# Target micro-batch size, in stored bytes per core.
BATCH_BYTES_PER_CORE = 16 << 20


def replay(
    recorded_df: DataFrame,
    order_column: str,
    job: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 2,
) -> None:
    """Stream ``recorded_df``, unchanged, through ``job`` in ascending ranges of ``order_column``.

    The input is split into ``num_batches`` ranges, or more if it is large. Each range is moved into the source
    directory while the job is stopped, so that its files form one micro-batch, and the job then resumes.
    """
    spark = recorded_df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_batches = max(
        num_batches,
        math.ceil(estimate_size_bytes(recorded_df) / BATCH_BYTES_PER_CORE / num_cores),
    )
    # Recorded data is stored in order, so without this cap a range would span too few files to keep all cores busy.
    rows_per_file = math.ceil(recorded_df.count() / num_batches / num_cores)
    with temporary_folder(spark, "replay") as folder:
        blocks_df = with_order_blocks(recorded_df, order_column, num_batches)
        blocks_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            folder.path, partitionBy=ORDER_BLOCK_COLUMN
        )
        pending_dirs = {
            int(float(name.partition("=")[2])): name
            for name in folder.subfolders()
            if name.startswith(ORDER_BLOCK_COLUMN)
        }
        writer = job(
            read_folder_stream(spark, f"{folder.path}/landed-*", recorded_df.schema)
        ).trigger(availableNow=True)
        for block_id in sorted(pending_dirs):
            folder.rename(pending_dirs[block_id], f"landed-{block_id}")
            _start(spark, writer).awaitTermination()


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query, defaulting to one shuffle partition per core because state partitions are never coalesced."""
    num_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) or str(
        spark.sparkContext.defaultParallelism
    )
    with overridden(spark, SHUFFLE_PARTITIONS_KEY, num_partitions):
        return writer.start()
