"""Mix sources to target weights with exact word counts, using only DataFrame operations.

Each document gets a hash as its sampling key, which gives every source a deterministic pseudo-random order.
A source contributes as many full epochs as fit its word budget, then documents in key order until the budget
is exhausted. The cumulative sum that finds this cutoff avoids processing a whole source in one task: hashes
are uniform, so their leading bits split a source into balanced, ordered key ranges. A prefix sum of the range
totals gives each range an offset, which is added to the cumulative sum within that range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    format_string,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_substr,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from ridegauge.llm.corpus import (
    row_struct_with_text,
    materialize_and_release,
    row_struct,
)
from ridegauge.operators.ordering import ORDER_BLOCK_COLUMN, with_row_number
from ridegauge.session import parallelism

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
RANGES_PER_TASK = 8


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    sources = (
        docs.select("source", _source_key()).distinct().repartitionByRange("source_key")
    )
    partitioned_sources = materialize_and_release(
        sources.withColumn(ORDER_BLOCK_COLUMN, spark_partition_id()), "sources"
    )
    weight_index = ((col("place") - 1) % len(weight_cycle)).cast("int")
    weight = get(lit([float(value) for value in weight_cycle]), weight_index)
    return with_row_number(partitioned_sources, [], ["source_key"], "place").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document.

    Returns each row's ``doc_id``, ``source``, ``size``, ``source_size``, source ``target`` and words ``taken``.
    Sizes count words delimited by ASCII whitespace. The total budget is ``share`` of all words, split across
    sources by ``weights`` (``source``, ``weight``). Each target is capped at ``max_epochs`` times the source size,
    and the excess is redistributed by weight to the other sources, up to their own caps. A source contributes its
    target rounded to a whole word, so at most one of its documents is truncated.

    A null source is treated like any other. Sources without a positive weight contribute nothing, and multiple
    weights for one source are summed. Null and empty texts have size 0. Null ids, duplicate ids and duplicate rows
    are all counted.
    """
    # Counting words dominates the cost, and the counts are small enough to materialize for the second pass.
    keyed_docs = materialize_and_release(
        _with_sampling_keys(docs, ["doc_id", "source"], seed), "sizes"
    )
    plan = _with_allocations(keyed_docs, weights, share, max_epochs)
    return plan.select("doc_id", "source", "size", "source_size", "target", "taken")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by :func:`plan_mix`, with the same columns as ``docs``.

    A document appears once per epoch that samples it, so documents with no words are dropped. The copy that
    exhausts its source's budget is truncated after the last sampled word.
    """
    plan = _with_allocations(
        _with_sampling_keys(docs, [row_struct()], seed), weights, share, max_epochs
    ).filter("taken > 0")
    copies = plan.selectExpr(
        "row", "size", "explode(sequence(taken, 1L, -size)) AS words_left"
    )
    # Possessive quantifiers keep the regex engine's stack depth constant regardless of the word count.
    truncated_text = regexp_substr(
        "row.text", format_string(rf"^(?:\s*+{WORD_PATTERN}+){{%d}}+", "words_left")
    )
    row = when(col("words_left") >= col("size"), col("row")).otherwise(
        row_struct_with_text(docs, truncated_text)
    )
    return copies.select(row.alias("row")).select("row.*")


def _with_sampling_keys(
    docs: DataFrame, passthrough_columns: Sequence[Column | str], seed: int
) -> DataFrame:
    """Select ``passthrough_columns``, the word count ``size``, and ``source_key``, ``key_range`` and ``key``."""
    sampling_key = xxhash64(lit(seed), "doc_id", "text")
    range_bits = (RANGES_PER_TASK * parallelism(docs.sparkSession)).bit_length()
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    keyed_docs = docs.select(
        *passthrough_columns,
        _source_key(),
        sampling_key.alias("key"),
        word_count.alias("size"),
    )
    return keyed_docs.withColumn("key_range", shiftright("key", 64 - range_bits))


def _with_allocations(
    keyed_docs: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to :func:`_with_sampling_keys` output, which is scanned twice."""
    range_sizes = materialize_and_release(
        keyed_docs.groupBy("source_key", "key_range").agg(F.sum("size").alias("size")),
        "range-sizes",
    )

    weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = (
        range_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "source_key", "left")
    )
    targets = _with_targets(
        materialize_and_release(sources.fillna({"weight": 0.0}), "source-sizes"),
        share,
        max_epochs,
    )
    offsets = range_sizes.select(
        "source_key",
        "key_range",
        _preceding_size_sum(["source_key"], "key_range").alias("offset"),
    )

    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    preceding_words = col("offset") + _preceding_size_sum(
        ["source_key", "key_range"], "key"
    )
    partial_epoch_words = least(
        "size", greatest(budget % epoch_size - preceding_words, lit(0))
    )
    sampled_words = (
        call_function("div", budget, epoch_size) * col("size") + partial_epoch_words
    )
    return keyed_docs.join(
        offsets.join(targets, "source_key"), ["source_key", "key_range"]
    ).withColumn("taken", sampled_words)


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until no more sources reach their cap."""
    word_cap = (col("source_size") * max_epochs).cast("double")
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = word_cap <= col("weight") * words_per_weight
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, word_cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(word_cap, col("weight") * words_per_weight)
            )
        words_per_weight = max(
            words_per_weight, (share * total_words - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def _preceding_size_sum(partition_by: Sequence[str], order_by: str) -> Column:
    window_spec = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window_spec) - col("size")


def _source_key() -> Column:
    """Return a non-null string key that sorts like ``source``, with nulls last."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("-")).alias(
        "source_key"
    )
