"""Timelines: one sorted array of distinct scheduled times, in seconds, per key.

A stop's timeline contains each second of the service day at most once, regardless of its number of trips,
and is partially aggregated before the shuffle. Finding the next or nearest time then takes an equi-join
on the key and a binary search, whereas a range join would compare every row with every scheduled time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

MAX_ARRAY_LENGTH = 2**31 - 1


def collect_timeline(seconds_col: str) -> Column:
    """Aggregate the distinct non-null values of ``seconds_col`` into a sorted array."""
    return expr(f"sort_array(collect_set({seconds_col}))")


def with_next_time_index(
    df: DataFrame, timeline_col: str, time_col: str, max_length: int = MAX_ARRAY_LENGTH
) -> DataFrame:
    """Add ``passed``: the index of the first entry after ``time_col`` in the sorted array ``timeline_col``.

    This equals the number of entries at or before ``time_col``. The binary search is unrolled because Spark
    has no codegen for higher-order functions and would otherwise copy the array into every joined row. Drop
    ``timeline_col`` before the next shuffle. If the maximum timeline length is known, pass it as
    ``max_length`` to reduce the number of search steps.
    """
    num_steps = max_length.bit_length()
    length_error = f"raise_error('a timeline has more than {max_length} entries')"
    search_exprs = [
        f"if(size({timeline_col}) > {max_length}, {length_error}, 0) AS _passed_{num_steps}"
    ]
    for step in reversed(range(num_steps)):
        lower_bound = f"_passed_{step + 1}"
        stride = 2**step
        probe_value = f"get({timeline_col}, {lower_bound} | {stride - 1})"
        search_exprs.append(
            f"{lower_bound} | if({probe_value} <= {time_col}, {stride}, 0) AS _passed_{step}"
        )
    # The explode blocks predicate pushdown, which would inline the search steps and blow up the expression size.
    return df.selectExpr("*", *search_exprs).select(
        *df.columns, expr("explode(array(_passed_0)) AS passed")
    )
