"""Variance and standard deviation of integers, computed from their count, sum and sum of squares.

The sums can be merged in any order, across tasks and micro-batches. They are stored as exact decimals
because floating point suffers catastrophic cancellation when large values have a small variance.
"""

from pyspark.sql import Column
from pyspark.sql.functions import sqrt, try_multiply, try_subtract, when


def to_exact_decimal(value: Column) -> Column:
    return value.cast("decimal(38,0)")


def square(value: Column) -> Column:
    return try_multiply(to_exact_decimal(value), to_exact_decimal(value))


def scaled_variance(count: Column, total: Column, sum_squares: Column) -> Column:
    """Return the population variance multiplied by the squared count."""
    return try_subtract(
        try_multiply(to_exact_decimal(count), to_exact_decimal(sum_squares)),
        square(total),
    ).cast("double")


def population_stddev(count: Column, total: Column, sum_squares: Column) -> Column:
    return sqrt(scaled_variance(count, total, sum_squares)) / count


def sample_stddev(count: Column, total: Column, sum_squares: Column) -> Column:
    """Return the sample standard deviation, or null for fewer than two values."""
    return when(
        count > 1,
        sqrt(scaled_variance(count, total, sum_squares) / count / (count - 1)),
    )
