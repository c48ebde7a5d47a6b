"""Grouping of time intervals into contiguous runs (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def with_run_start(
    spans: DataFrame, keys: Sequence[str], max_gap: int = 0
) -> DataFrame:
    """Add ``run_start``, the start of the contiguous run containing each ``span_start`` to ``span_end`` interval.

    Spans at most ``max_gap`` apart belong to the same run, transitively. Each group is sorted in a single
    task, so callers should pre-aggregate it until its row count is bounded by the time range.
    """
    window = Window.partitionBy(*keys).orderBy("span_start", "span_end")
    previous_max_end = F.max("span_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_run_start = when(
        previous_max_end.isNull() | (col("span_start") - max_gap > previous_max_end),
        col("span_start"),
    )
    return spans.withColumn("run_start", new_run_start).withColumn(
        "run_start", F.max("run_start").over(window)
    )
