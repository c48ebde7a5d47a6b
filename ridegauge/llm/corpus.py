"""Spark helpers shared by the operators: document keys, pass-through columns and materialization."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    forall,
    length,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
    zip_with,
)

from ridegauge.session import SHUFFLE_CLEANUP_KEY, SHUFFLE_PARTITIONS_KEY, overridden
from ridegauge.storage.folder import Folder
from ridegauge.storage.scratch import (
    disposable_scratch,
    materialize,
    materialized,
    new_scratch_path,
)

# Ids may be null or duplicated, so documents are keyed by id (nulls sort last) and a hash of the text.
DOC_KEY = ["id", "version"]
MAX_DOC_ID = 2**63 - 1


def doc_key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` columns for a table with ``doc_id`` and ``text``."""
    return [
        coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID)).alias("id"),
        xxhash64("text").alias("version"),
    ]


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with operator columns. Unpack with ``row.*``."""
    return struct("*").alias("row")


def row_struct_with_text(docs: DataFrame, text: Column) -> Column:
    """Return the :func:`row_struct` of ``docs`` with ``text`` replaced and ``n_chars``, if present, recomputed."""
    row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    return row


def sanitize_text(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def all_finite(vector: Column) -> Column:
    """Check that a vector is not null and has no null, infinite or NaN components."""
    return coalesce(
        forall(vector, lambda component: F.abs(component) < float("inf")), lit(False)
    )


def span(start: Column, stop: Column) -> Column:
    """Build a struct for the half-open interval ``[start, stop)``."""
    return struct(start.alias("start"), stop.alias("stop"))


def complement_spans(spans: Column, start: Column, stop: Column) -> Column:
    """Return the maximal spans between ``start`` and ``stop`` that are not covered by ``spans``.

    ``spans`` may be null, adjacent or overlapping, as long as both their starts and stops are in ascending order.
    """
    spans = coalesce(spans, array())
    gaps = zip_with(
        concat(array(start), spans["stop"]), concat(spans["start"], array(stop)), span
    )
    return F.filter(gaps, lambda gap: gap["start"] < gap["stop"])


def repartition_without_coalescing(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so that AQE does not coalesce small but compute-heavy partitions."""
    spark = rows.sparkSession
    return rows.repartition(
        max(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
        ),
        *keys
    )


def materialize_and_release(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in the shared folder and let Spark clean up the shuffle files, which no retry will need."""
    with overridden(rows.sparkSession, SHUFFLE_CLEANUP_KEY, "true"):
        return materialize(rows, label)


@contextmanager
def briefly_stored(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize_and_release`, but delete the table when the ``with`` block exits."""
    with overridden(rows.sparkSession, SHUFFLE_CLEANUP_KEY, "true"), materialized(
        rows, label
    ) as table:
        yield table


def run_stages(
    docs: DataFrame, stages: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]]
) -> DataFrame:
    """Run named stages in order, each on the materialized output of the previous one, and return the final output.

    Once a stage is written, its intermediate tables and the previous stage's output are deleted, so the shared
    folder holds at most two versions of the corpus, and one at the end. The input ``docs`` is never deleted.
    """
    spark, previous_folder = docs.sparkSession, None
    for name, stage in stages:
        output_folder = Folder(spark, new_scratch_path(spark, name))
        with disposable_scratch(spark), overridden(spark, SHUFFLE_CLEANUP_KEY, "true"):
            result = stage(docs)
            result.write.parquet(output_folder.path)
        if previous_folder:
            previous_folder.filesystem.delete(previous_folder.location, True)
        docs = spark.read.schema(result.schema).parquet(output_folder.path)
        previous_folder = output_folder
    return docs
