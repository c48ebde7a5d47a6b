"""Near-duplicate detection with SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance ``r`` only if some *variant* is within ``ceil(r / 2)`` of both.
Each fingerprint therefore emits all its variants, and fingerprints that share a variant are candidate pairs.

At distance 4 there are 2,081 variants per fingerprint, too many to shuffle individually. The shuffle key is
instead a *bucket*: the variant XOR-folded to a few bits. Flipping one bit of a fingerprint flips one bit of its
fold, so its variants fall into few buckets, and one row per bucket represents all its variants in that bucket.
The variants are expanded after the shuffle. At 64 bits, each bucket is a single variant.
"""

import math
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftleft, shiftrightunsigned, struct

from ridegauge.llm.arrays import find_equal_runs
from ridegauge.llm.batches import apply_text_udf
from ridegauge.llm.components import (
    EDGE_SCHEMA,
    build_star_edges,
    with_component_minimum,
)
from ridegauge.llm.corpus import (
    DOC_KEY,
    repartition_without_coalescing,
    doc_key_columns,
    materialize_and_release,
    row_struct,
)
from ridegauge.operators.joins import lookup_join

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
SHINGLES_PER_BATCH = 1 << 15


def group_by_simhash(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (see :func:`simhash_fingerprint`) and ``component_id``.

    Documents are connected when their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the lowest id in the connected component. Null texts and texts with no words have
    fingerprint zero and are matched like any other. Rows with null or duplicate ids are matched on their own
    text. A component containing only null ids has a null ``component_id``.
    """
    fingerprints, groups = _build_duplicate_groups(docs, shingle_words, max_distance)
    components = groups.selectExpr("fingerprint", "first.doc_id AS component_id")
    return lookup_join(fingerprints, components, ["fingerprint"], ["id"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per :func:`group_by_simhash` component: the one with the lowest id, nulls last.

    Ties between different texts with the same id are broken by text hash, and duplicate rows are kept once.
    """
    _, groups = _build_duplicate_groups(docs, shingle_words, max_distance)
    representative_keys = groups.filter(
        "own.id = first.id AND own.version = first.version"
    ).select("own.id", "own.version")
    distinct_rows = docs.select(*doc_key_columns(), row_struct()).dropDuplicates(
        DOC_KEY
    )
    return distinct_rows.join(representative_keys, DOC_KEY, "left_semi").select("row.*")


def simhash_fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash as a long, setting each bit that is set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than ``shingle_words`` is
    treated as a single shingle, and a text with no words has fingerprint zero.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        text.cast("binary"),
        "long",
    )


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket_variants: int = 1 << 21
) -> DataFrame:
    """Return edges between distinct fingerprints with the same connectivity as all pairs within ``max_distance``.

    A task holds at most ``max_bucket_variants`` variants at a time, unless more fingerprints share one variant.
    """
    flip_masks = _bit_flip_masks(math.ceil(max_distance / 2))
    bucket_bits, max_load = 0, fingerprints.count() * len(flip_masks)
    while bucket_bits == 0 or (
        bucket_bits < FINGERPRINT_BITS and max_load > max_bucket_variants
    ):
        bucket_bits = min(
            FINGERPRINT_BITS,
            bucket_bits
            + max(1, (3 * max_load // (2 * max_bucket_variants)).bit_length()),
        )
        fold_counts = fingerprints.groupBy(
            _xor_fold_column(bucket_bits).alias("home")
        ).count()
        bucket_loads = (
            _assign_buckets(fold_counts, flip_masks, bucket_bits)
            .groupBy("bucket")
            .agg(expr("sum(count * variants) AS load"))
        )
        max_load = bucket_loads.agg(F.max("load")).first()[0] or 0

    bucketed = _assign_buckets(
        fingerprints.withColumn("home", _xor_fold_column(bucket_bits)),
        flip_masks,
        bucket_bits,
    )

    def find_edges(bucket: pa.Table) -> pa.Table:
        return _find_bucket_edges(bucket, flip_masks, bucket_bits, max_distance)

    by_bucket = repartition_without_coalescing(
        bucketed.select("bucket", "fingerprint"), "bucket"
    ).groupBy("bucket")
    return by_bucket.applyInArrow(find_edges, EDGE_SCHEMA).distinct()


def _build_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and the minimum document key per fingerprint (``own``) and component (``first``)."""
    fingerprints = docs.select(
        *doc_key_columns(),
        "doc_id",
        simhash_fingerprint(col("text"), shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize_and_release(fingerprints, "fingerprints")
    nodes = fingerprints.groupBy(col("fingerprint").alias("node")).agg(
        F.min(struct(*DOC_KEY, "doc_id")).alias("value")
    )
    nodes = materialize_and_release(nodes, "distinct-fingerprints")
    edges = materialize_and_release(
        link_similar_fingerprints(
            nodes.selectExpr("node AS fingerprint"), max_distance
        ),
        "near-fingerprints",
    )
    groups = with_component_minimum(nodes, edges)
    return fingerprints, groups.selectExpr(
        "node AS fingerprint", "value AS own", "minimum AS first"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    votes = np.zeros((len(texts), FINGERPRINT_BITS), np.int64)
    for doc_votes, text in zip(votes, texts.fill_null(b"").to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
        while len(hash_batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")):
            bit_counts = (
                np.unpackbits(hash_batch.view(np.uint8))
                .reshape(-1, FINGERPRINT_BITS)
                .sum(axis=0, dtype=np.int32)
            )
            doc_votes += 2 * bit_counts - len(hash_batch)
    return pa.array(np.packbits(votes > 0).view("<i8"))


def _bit_flip_masks(radius: int) -> np.ndarray:
    """Return every 64-bit mask with at most ``radius`` bits set."""
    masks = (
        sum(1 << bit for bit in bits)
        for count in range(radius + 1)
        for bits in combinations(range(FINGERPRINT_BITS), count)
    )
    return np.fromiter(masks, np.uint64)


def _xor_fold(values: np.ndarray, bucket_bits: int) -> np.ndarray:
    return reduce(
        np.bitwise_xor,
        (values >> shift for shift in range(0, FINGERPRINT_BITS, bucket_bits)),
    ) << (FINGERPRINT_BITS - bucket_bits)


def _xor_fold_column(bucket_bits: int) -> Column:
    parts = (
        shiftrightunsigned("fingerprint", shift)
        for shift in range(0, FINGERPRINT_BITS, bucket_bits)
    )
    return shiftleft(
        reduce(lambda acc, part: acc.bitwiseXOR(part), parts),
        FINGERPRINT_BITS - bucket_bits,
    )


def _assign_buckets(
    df: DataFrame, flip_masks: np.ndarray, bucket_bits: int
) -> DataFrame:
    """Explode each row into one row per ``bucket`` reachable from its XOR fold ``home``, with a ``variants`` count."""
    deltas, counts = np.unique(
        _xor_fold(flip_masks, bucket_bits).view(np.int64), return_counts=True
    )
    structs_sql = ", ".join(
        f"struct({delta}L, {count})" for delta, count in zip(deltas, counts)
    )
    exploded = df.selectExpr("*", f"inline(array({structs_sql})) AS (shift, variants)")
    return exploded.withColumn("bucket", expr("home ^ shift"))


def _find_bucket_edges(
    bucket: pa.Table, flip_masks: np.ndarray, bucket_bits: int, max_distance: int
) -> pa.Table:
    fingerprints = bucket["fingerprint"].to_numpy().view(np.uint64)
    deltas = _xor_fold(fingerprints, bucket_bits) ^ bucket["bucket"].to_numpy().view(
        np.uint64
    )
    mask_deltas = _xor_fold(flip_masks, bucket_bits)
    variants, row_indices = [], []
    for delta in np.unique(deltas):
        matching_rows = np.flatnonzero(deltas == delta)
        masks = flip_masks[mask_deltas == delta]
        variants.append((fingerprints[matching_rows, None] ^ masks).ravel())
        row_indices.append(matching_rows.astype(np.int32).repeat(len(masks)))
    variants, row_indices = _find_collisions(
        np.concatenate(variants), np.concatenate(row_indices)
    )

    # No all-pairs comparison is needed: two matching fingerprints both match the one nearest to some shared variant.
    order = np.lexsort(
        [np.bitwise_count(fingerprints[row_indices] ^ variants), variants]
    )
    row_indices = row_indices[order].astype(np.int64)
    run_starts, run_lengths = find_equal_runs(variants)
    left, right = np.divmod(
        np.unique(
            row_indices[run_starts].repeat(run_lengths) * len(fingerprints)
            + row_indices
        ),
        len(fingerprints),
    )
    is_match = (
        np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
    )
    return build_star_edges(
        fingerprints[left[is_match]].view(np.int64),
        fingerprints[right[is_match]].view(np.int64),
    )


def _find_collisions(
    variants: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted variants shared by multiple fingerprints, with the row indices of those fingerprints."""
    order = variants.argsort()
    variants = variants[order]
    equals_next = variants[1:] == variants[:-1]
    is_shared = np.append(equals_next, False) | np.append(False, equals_next)
    return variants[is_shared], row_indices[order[is_shared]]
