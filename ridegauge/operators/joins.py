"""Skew-resistant joins for tables with hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr

from ridegauge.session import (
    ADAPTIVE_EXECUTION_KEY,
    estimate_size_bytes,
    parallelism,
    estimate_source_bytes,
)
from ridegauge.storage.scratch import materialize

SKEW_JOIN_CONF = "spark.sql.adaptive.skewJoin.enabled"

# Salt counts for a lookup far smaller than its fact table, and for one that is not (e.g. trips vs. stop times).
DEFAULT_SALTS = 8
LOW_SKEW_SALTS = 2

PAIRS_PER_BLOCK = 1 << 18

# Assumed row size when checking a row count against the broadcast threshold. The default threshold allows about 1M rows.
STORED_ROW_BYTES = 10
# Minimum size of a row with a long string key in the hash table built on the driver.
HASHED_ROW_BYTES = 100


def fits_broadcast(df: DataFrame, row_bytes: int = STORED_ROW_BYTES) -> bool:
    """Whether ``rows``, at ``row_bytes`` each, are within ``spark.sql.autoBroadcastJoinThreshold``.

    The optimizer gives every column an equal share of a table's files, which is far too little for its ids. So
    rows that look small only because they are a few columns of a larger table are counted.
    """
    max_rows = _get_broadcast_threshold(df) / row_bytes
    return _is_estimated_broadcastable(df) and (
        estimate_source_bytes(df) / STORED_ROW_BYTES <= max_rows
        or df.count() <= max_rows
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    salts: int = DEFAULT_SALTS,
    row_bytes: int = STORED_ROW_BYTES,
    hashed: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that spreads hot keys in ``facts`` across multiple tasks.

    A small enough lookup is broadcast. Otherwise, adaptive query execution (AQE) splits the skewed
    shuffle partitions, so lookup rows are re-read only for hot keys. AQE can do this only when both
    sides are plain shuffles, which an extra join column ensures.

    If AQE skew handling is disabled, that column is a salt: the lookup is replicated ``salts`` times, and each
    fact row is assigned a replica by hashing its ``salt_cols``, which is deterministic across task retries.

    With ``hashed``, a shuffle hash join is used, so the facts are not sorted and never spill, regardless of skew. Each
    task then holds its lookup partition in memory, so the join should run under :func:`ridegauge.session.small_tasks`.
    """
    if fits_broadcast(lookup, row_bytes):
        return facts.join(broadcast(lookup), list(on), how)
    if all(
        facts.sparkSession.conf.get(conf_key).lower() == "true"
        for conf_key in (ADAPTIVE_EXECUTION_KEY, SKEW_JOIN_CONF)
    ):
        # Always zero, but not a constant that the optimizer could fold out of the join condition.
        fact_salt = lookup_salt = f"hash({on[0]}) & 0"
    else:
        fact_salt = f"int(pmod(xxhash64({', '.join(salt_cols)}), {salts}))"
        lookup_salt = f"explode(sequence(0, {salts - 1}))"
    salted_facts = facts.selectExpr("*", f"{fact_salt} AS _salt")
    salted_lookup = lookup.selectExpr("*", f"{lookup_salt} AS _salt")
    if hashed:
        salted_lookup = salted_lookup.hint("shuffle_hash")
    elif (
        _is_estimated_broadcastable(lookup.select(*on))
        or how == "inner"
        and _is_small_only_after_pruning(facts.select(*on))
    ):
        # Force a sort-merge join; otherwise Spark would still broadcast one side after column pruning.
        salted_lookup = salted_lookup.hint("merge")
    return salted_facts.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    pairs_per_block: int = PAIRS_PER_BLOCK,
) -> DataFrame:
    """Perform an inner join on keys that may have many rows on both sides, so the output can far exceed the input.

    AQE only detects skew in a join's input. This function counts each key's output pairs first, and splits any key
    with more than ``pairs_per_block`` into as many blocks as needed by hashing the left side's ``salt_cols``.
    """
    key_counts = [
        df.groupBy(*on).agg(count("*").alias(name))
        for df, name in ((left, "lefts"), (right, "rights"))
    ]
    num_blocks = expr(
        f"least(lefts, ceil(double(lefts) * rights / {pairs_per_block})) AS _blocks"
    )
    hot_keys = materialize(
        key_counts[0]
        .join(key_counts[1], list(on))
        .select(*on, num_blocks)
        .filter("_blocks > 1"),
        "hot-keys",
    )
    if hot_keys.isEmpty():
        return lookup_join(left, right, on, salt_cols)

    def repartition_by_block(df: DataFrame, block_expr: str) -> DataFrame:
        with_block_count = lookup_join(df, hot_keys, on, df.columns, "left").fillna(
            {"_blocks": 1}
        )
        with_block_id = with_block_count.selectExpr(
            "* EXCEPT (_blocks)", f"{block_expr} AS _block"
        )
        return with_block_id.repartition(parallelism(df.sparkSession), *on, "_block")

    left_block = f"pmod(xxhash64({', '.join(salt_cols)}), _blocks)"
    right_block = "explode(sequence(0L, _blocks - 1))"
    return (
        repartition_by_block(left, left_block)
        .join(repartition_by_block(right, right_block), [*on, "_block"])
        .drop("_block")
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _is_estimated_broadcastable(df: DataFrame) -> bool:
    threshold = _get_broadcast_threshold(df)
    return threshold >= 0 and estimate_size_bytes(df) <= threshold


def _is_small_only_after_pruning(df: DataFrame) -> bool:
    return _is_estimated_broadcastable(df) and estimate_source_bytes(
        df
    ) > _get_broadcast_threshold(df)
