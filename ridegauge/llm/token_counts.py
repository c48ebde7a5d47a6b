"""Per-document token counts for flat token files that have no index.

Each file contains only fixed-width token ids, with a separator id after each document. Files are split into
blocks, and each task finds the separators in its blocks with one vectorized comparison. A document may span
any number of blocks, so a prefix scan over one small row per block gives each block the number of preceding
documents and the start offset of the document in progress.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    expr,
    lit,
    posexplode,
    regexp_replace,
)

from ridegauge.llm.corpus import repartition_without_coalescing, materialize_and_release

SCANNED_BLOCK_SCHEMA = (
    "path string, file_tokens long, first_token long, ends array<long>"
)


def list_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``path`` and ``length`` in bytes of each file in a directory or glob, without opening any."""
    files = spark.read.format("binaryFile").load(location)
    return files.select(
        regexp_replace("_metadata.file_path", "^s3[an]:", "s3:").alias("path"), "length"
    )


def count_tokens(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """Return ``path``, ``ordinal``, ``start``, ``n_tokens`` and ``terminated`` for each document in ``files``.

    ``files`` has a ``path`` that PyArrow can open on the executors and a ``length`` in bytes; ``dtype`` is the
    NumPy type of a token id. ``ordinal`` and ``start`` are the zero-based document index and token offset within
    the file. ``n_tokens`` excludes the separator, so consecutive separators produce an empty document. Tokens
    after the last separator form a document that is not ``terminated``; bytes after the last whole token are
    ignored. Duplicate paths are counted once, using the largest length. Empty files and rows with nulls are skipped.
    """
    file_sizes = (
        files.filter(col("path").isNotNull())
        .groupBy("path")
        .agg(expr(f"max(length) div {np.dtype(dtype).itemsize} AS file_tokens"))
        .filter("file_tokens > 0")
    )
    blocks = file_sizes.selectExpr(
        "*", f"explode(sequence(0L, file_tokens - 1, {block_tokens}L)) AS first_token"
    )
    scan = partial(
        _scan_blocks,
        separator=separator,
        dtype=np.dtype(dtype),
        block_tokens=block_tokens,
    )
    scanned = materialize_and_release(
        repartition_without_coalescing(blocks, "path", "first_token").mapInArrow(
            scan, SCANNED_BLOCK_SCHEMA
        ),
        "separators",
    )

    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("first_token")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = scanned.select(
        "path",
        "first_token",
        coalesce(F.sum(array_size("ends")).over(preceding_blocks), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max(array_max("ends")).over(preceding_blocks), lit(-1)).alias(
            "end_before"
        ),
    )
    previous_ends = F.slice(concat(array("end_before"), "ends"), 1, array_size("ends"))
    boundaries = arrays_zip(previous_ends.alias("after"), col("ends").alias("until"))
    return (
        scanned.join(block_offsets, ["path", "first_token"])
        .select(
            "path",
            "file_tokens",
            "documents_before",
            posexplode(boundaries).alias("place", "border"),
        )
        .selectExpr(
            "path",
            "documents_before + place AS ordinal",
            "border.after + 1 AS start",
            "border.until - border.after - 1 AS n_tokens",
            "border.until < file_tokens AS terminated",
        )
    )


def _scan_blocks(
    batches: Iterator[pa.RecordBatch],
    separator: int,
    dtype: np.dtype,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Append an ``ends`` column with the file-level token offsets of the document ends in each block."""
    for batch in batches:
        for row_idx, block in enumerate(batch.to_pylist()):
            first_token = block["first_token"]
            file_tokens = block["file_tokens"]
            count = min(block_tokens, file_tokens - first_token)
            filesystem, path = FileSystem.from_uri(block["path"])
            with filesystem.open_input_file(path) as file:
                tokens = np.frombuffer(
                    file.read_at(count * dtype.itemsize, first_token * dtype.itemsize),
                    dtype,
                    count,
                )
            ends = np.flatnonzero(tokens == separator) + first_token
            if first_token + count == file_tokens and tokens[-1] != separator:
                ends = np.append(ends, file_tokens)
            yield batch.slice(row_idx, 1).append_column(
                "ends", pa.array([ends], pa.list_(pa.int64()))
            )
