"""Tests that scoring bounds partition sizes for sorts and restores the session config afterwards."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id
from ridegauge.operators.joins import lookup_join
from ridegauge.session import small_tasks
from tests.compare import collect_sorted_rows
from tests.samples import trip

PARTITION_SIZE_CONFIG_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def test_small_tasks_preserves_smaller_configured_partition_sizes(spark, setting):
    for config_key in PARTITION_SIZE_CONFIG_KEYS:
        setting(config_key, "1m")
    with small_tasks(spark):
        assert list(map(spark.conf.get, PARTITION_SIZE_CONFIG_KEYS)) == ["1m", "1m"]


@pytest.mark.usefixtures("no_broadcasts")
def test_skewed_join_key_is_split_when_it_exceeds_partition_size(spark, monkeypatch):
    monkeypatch.setattr("ridegauge.session.SHUFFLED_BYTES_PER_TASK", 20_000)
    facts_df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, id % 1000, 0) AS key"
    )
    with small_tasks(spark):
        joined_df = lookup_join(
            facts_df, spark.range(1000).selectExpr("id AS key"), ["key"], ["id"]
        )
        rows_per_partition = Counter(
            partition_id
            for _, partition_id in collect_sorted_rows(
                joined_df.select("id", spark_partition_id())
            )
        ).values()
    assert sum(rows_per_partition) == 40_000 and max(rows_per_partition) < 10_000
