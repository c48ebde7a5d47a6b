"""Fingerprints for detecting groups with identical rows without collecting each group into a single task."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def fingerprint(*columns: str) -> Column:
    """Return an order-independent aggregate hash that is equal for groups with the same non-null values.

    It combines four sums of independent 32-bit hashes, so collisions are negligible in practice.
    """
    hash_sums = (
        f"try_sum(shiftright(xxhash64({seed}, {', '.join(columns)}), 32))"
        for seed in range(4)
    )
    return expr(f"unhex(md5(concat_ws(',', {', '.join(hash_sums)})))")
