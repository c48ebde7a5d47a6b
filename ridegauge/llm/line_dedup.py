"""Line-level deduplication: keep only the first occurrence of repeated blocks such as menus, footers and paragraphs.

Each sliding window of consecutive lines is hashed. An aggregation finds the first occurrence of each hash in
the corpus, and only those positions are joined back to the documents. With partial aggregation, a footer on a
third of all pages shuffles just one row per task. All other windows are duplicates, and their lines are removed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    array_size,
    arrays_zip,
    btrim,
    col,
    collect_list,
    flatten,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ridegauge.llm.corpus import (
    DOC_KEY,
    complement_spans,
    doc_key_columns,
    row_struct_with_text,
    span,
    materialize_and_release,
    row_struct,
)

TRIM_CHARS = " \t\r\v\f"


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove duplicate line windows and return ``doc_id``, ``n_lines``, ``n_removed`` and ``text`` for each row.

    Text is split on line feeds, and lines are trimmed for comparison. A window is ``window_lines`` non-blank
    lines; blank lines inside it are removed with it. A window is removed if an identical one starts earlier,
    either in a document with a lower id (nulls last) or in the same text. Ties between different texts with the
    same id are broken by text hash, and rows with the same id and text get the same result.
    Null and empty texts have zero lines and are left unchanged. Texts shorter than a window are also unchanged.
    """
    deduplicated = _deduplicate_lines(docs.select("doc_id", "text"), window_lines)
    return deduplicated.select(
        "row.doc_id", col("n_lines").cast("long"), col("n_removed").cast("long"), "text"
    )


def drop_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Apply :func:`remove_repeated_lines` to ``docs`` and drop documents that the removal leaves blank."""
    is_unchanged = col("n_removed") == 0
    row = when(is_unchanged, col("row").withField("text", col("text"))).otherwise(
        row_struct_with_text(docs, col("text"))
    )
    retained_docs = _deduplicate_lines(docs, window_lines).filter(
        is_unchanged | col("text").rlike(r"\S")
    )
    return retained_docs.select(row.alias("row")).select("row.*")


def _deduplicate_lines(docs: DataFrame, window: int) -> DataFrame:
    lines = split("text", "\n")
    non_blank_indices = array_compact(
        transform(lines, lambda line, index: when(_trim_line(line) != "", index))
    )
    split_docs = docs.select(
        *doc_key_columns(),
        row_struct().withField("text", lit("")).alias("row"),
        lines.alias("lines"),
        non_blank_indices.alias("filled"),
    )
    duplicate_spans = complement_spans(
        col("firsts"), lit(0), array_size("filled") - window + 1
    )
    duplicate_indices = flatten(
        transform(duplicate_spans, lambda run: sequence(run["start"], run["stop"] - 1))
    )
    removed_spans = transform(
        duplicate_indices,
        lambda index: span(get("filled", index), get("filled", index + window - 1) + 1),
    )
    retained_spans = complement_spans(removed_spans, lit(0), array_size("lines"))
    retained_lines = flatten(
        transform(
            retained_spans,
            lambda run: F.slice("lines", run["start"] + 1, run["stop"] - run["start"]),
        )
    )
    return (
        split_docs.join(
            materialize_and_release(
                _find_first_occurrences(docs, window), "first-windows"
            ),
            DOC_KEY,
            "left",
        )
        .withColumn("kept", when(col("lines").isNotNull(), retained_lines))
        .selectExpr(
            "row",
            "if(lines != array(''), array_size(lines), 0) AS n_lines",
            "coalesce(array_size(lines) - array_size(kept), 0) AS n_removed",
            "array_join(kept, chr(10)) AS text",
        )
    )


def _find_first_occurrences(docs: DataFrame, window: int) -> DataFrame:
    """Return the indices of each document's first-occurrence windows, as sorted spans in ``firsts``."""
    trimmed_lines = array_remove(transform(split("text", "\n"), _trim_line), "")
    num_windows = greatest(array_size("bare") - window + 1, lit(0))
    windows = arrays_zip(
        *(F.slice("bare", line + 1, num_windows) for line in range(window))
    )
    return (
        docs.select(*doc_key_columns(), trimmed_lines.alias("bare"))
        .select(*DOC_KEY, posexplode(windows).alias("number", "lines"))
        # Use two hashes, since 64 bits are not enough to avoid collisions among a trillion windows.
        .groupBy(
            xxhash64("lines").alias("hash"),
            xxhash64(lit(1), "lines").alias("second_hash"),
        )
        .agg(F.min(struct(*DOC_KEY, "number")).alias("place"))
        .select("place.*")
        .groupBy(*DOC_KEY)
        .agg(
            sort_array(collect_list(span(col("number"), col("number") + 1))).alias(
                "firsts"
            )
        )
    )


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(TRIM_CHARS))
