"""Streaming sources. The stateful jobs expect ``message_id`` to increase monotonically across micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get
from pyspark.sql.types import StructType

MAX_TOPIC_PARTITIONS = 1 << 16


def read_folder_stream(
    spark: SparkSession, folder: str, schema: str | StructType, **options: str
) -> DataFrame:
    """Stream Parquet files as they land in a folder, oldest file first."""
    return spark.readStream.schema(schema).options(**options).parquet(str(folder))


def read_kafka_payloads(
    spark: SparkSession, servers: str, topic: str, group_id: str | None = None
) -> DataFrame:
    """Stream feed payloads from a topic, starting at the earliest offset. Requires Spark's Kafka connector.

    Kafka guarantees ordering only within a partition, so producers should key their records by feed.
    """
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }
    if group_id:
        options["kafka.group.id"] = group_id
    return kafka_records_to_payloads(
        spark.readStream.format("kafka").options(**options).load()
    )


def kafka_records_to_payloads(records: DataFrame) -> DataFrame:
    """Convert Kafka records to feed payloads. The feed name is the ``feed`` header, else the key, else the topic."""
    feed_header = get(F.filter("headers", lambda header: header["key"] == "feed"), 0)[
        "value"
    ]
    return records.select(
        (col("offset") * MAX_TOPIC_PARTITIONS + col("partition")).alias("message_id"),
        coalesce(feed_header.cast("string"), col("key").cast("string"), "topic").alias(
            "feed"
        ),
        col("timestamp").alias("received_at"),
        col("value").alias("payload"),
    )
