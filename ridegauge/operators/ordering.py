"""Window operations that scale to groups of any size.

A plain window sorts each group in a single task. These operators split the sort order into consecutive
blocks, apply the window within each block, and carry one row per group and block across block boundaries.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lag, last, lit, row_number, shiftright

from ridegauge.session import parallelism

ORDER_BLOCK_COLUMN = "order_block"


def with_order_blocks(
    df: DataFrame, column: str, num_blocks: int | None = None
) -> DataFrame:
    """Add ``order_block`` by bucketing a numeric column into ranges with roughly equal row counts.

    By default there are enough blocks to spread even a single group over all cores. The boundaries
    affect only load balance, never results.
    """
    num_blocks = max(2, num_blocks or parallelism(df.sparkSession))
    boundaries = df.approxQuantile(
        column, [i / num_blocks for i in range(1, num_blocks)], 0.25 / num_blocks
    )
    splits = [-math.inf, *sorted(set(boundaries or [0.0])), math.inf]
    return Bucketizer(
        splits=splits,
        inputCol=column,
        outputCol=ORDER_BLOCK_COLUMN,
        handleInvalid="keep",
    ).transform(df)


def integer_order_block(column: str) -> Column:
    """Derive ``order_block`` from a 32-bit integer column without scanning the data.

    A group with no duplicate values has at most 65,536 blocks of at most 65,536 rows each.
    """
    return shiftright(column, 16).alias(ORDER_BLOCK_COLUMN)


def with_lag_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lag_columns: Mapping[str, str],
) -> DataFrame:
    """Add values from the previous row in each group; ``lag_columns`` is ``{new column: source column}``.

    ``df`` must have an ``order_block`` column that is non-decreasing when sorted by ``order_by``.
    """
    block_window = Window.partitionBy(*keys, ORDER_BLOCK_COLUMN).orderBy(*order_by)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cross_block_window = Window.partitionBy(*keys).orderBy(ORDER_BLOCK_COLUMN)
    lagged = df.withColumns(
        {"_opens_block": row_number().over(block_window) == 1}
        | {name: lag(source).over(block_window) for name, source in lag_columns.items()}
        | {
            f"_last_{name}": last(source).over(full_block_window)
            for name, source in lag_columns.items()
        }
    )
    block_first_rows = lagged.filter("_opens_block").withColumns(
        {name: lag(f"_last_{name}").over(cross_block_window) for name in lag_columns}
    )
    return (
        lagged.filter("NOT _opens_block")
        .unionByName(block_first_rows)
        .select(*df.columns, *lag_columns)
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    agg_func: Callable[[str], Column],
    input_col: str,
) -> DataFrame:
    """Add ``output_col``: ``agg_func`` (``max``, ``min`` or ``sum``) of ``input_col`` over the group's preceding rows.

    ``df`` is read twice and must have an ``order_block`` column that is non-decreasing when sorted by ``order_by``.
    """

    def with_preceding_frame(window: Window) -> Window:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    prefix_aggregates = (
        df.groupBy(*keys, ORDER_BLOCK_COLUMN)
        .agg(agg_func(input_col).alias(input_col))
        .withColumn(
            input_col,
            agg_func(input_col).over(
                with_preceding_frame(
                    Window.partitionBy(*keys).orderBy(ORDER_BLOCK_COLUMN)
                )
            ),
        )
        .withColumn("_own_row", lit(False))
    )
    block_window = Window.partitionBy(*keys, ORDER_BLOCK_COLUMN).orderBy(
        "_own_row", *order_by
    )
    return (
        df.withColumn("_own_row", lit(True))
        .unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumn(
            output_col, agg_func(input_col).over(with_preceding_frame(block_window))
        )
        .filter("_own_row")
        .drop("_own_row")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``: the 1-based row number within each group, sorted by ``order_block`` and then ``order_by``."""
    counted = with_running_aggregate(
        df.withColumn("_one", lit(1)), keys, order_by, output_col, F.sum, "_one"
    )
    return counted.withColumn(output_col, coalesce(output_col, lit(0)) + 1).drop("_one")
