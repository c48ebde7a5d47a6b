"""Exact substring deduplication: remove every long byte string that repeats in a corpus, using sharded suffix arrays.

A suffix array only finds duplicates within its own shard, so shards are partitioned by content. A *window* is
the minimum-length substring at a given position. Its *anchor* is the hash of a shorter substring inside it, at
a position determined by the window's own bytes (a minimizer). Adjacent windows with the same minimizer position
form a *piece*. Identical windows have identical anchors, so all pieces with the same anchor go to one shard,
where the suffix array compares their bytes. Hashes are used only for partitioning, never to establish equality.

* A piece with a unique anchor cannot have a duplicate, so its bytes are never shuffled. Within a shard, longer
  anchors identify more such pieces, which are not indexed.
* Identical pieces are deduplicated before sharding and carry a copy count.
* The pieces of a hot anchor, one that would overflow a shard, are recursively repartitioned by longer anchors,
  up to the whole window.

Each step outputs the windows that are *not* duplicated. Each of those belongs to a single document, so results
never have to be joined back to the many copies of a frequent passage.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    first,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from ridegauge.llm.arrays import (
    GOLDEN_RATIO_64,
    byte_lengths,
    sliding_uint64,
    find_equal_runs,
    to_byte_buffers,
    mix64,
    slice_by_size,
    sliding_minimum,
)
from ridegauge.llm.batches import SLICE_BYTES, split_batches
from ridegauge.llm.corpus import (
    DOC_KEY,
    briefly_stored,
    complement_spans,
    doc_key_columns,
    span,
    materialize_and_release,
)
from ridegauge.llm.suffix_array import compute_permuted_lcp, suffix_array
from ridegauge.operators.joins import lookup_join

# A segment is the ``data`` at byte offset ``origin`` of a document; ``copies`` counts the occurrences it represents.
SEGMENT_KEY = [*DOC_KEY, "origin"]
# Pieces and runs cover the windows that begin at document byte offsets in [``start``, ``stop``).
PIECE_SCHEMA = (
    "id long, version long, origin int, copies long, anchor long, start int, stop int"
)
RUN_SCHEMA = "id long, version long, start int, stop int"

MIN_ANCHOR_BYTES = 8
# Each refinement lengthens the anchors, dividing the number of candidate positions per window by this factor.
REFINEMENT_FACTOR = 16
WINDOWS_PER_BATCH = 1 << 15


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs at another position.

    All occurrences are removed, including the first and overlapping ones, both within and across documents.
    Matches never cross document boundaries. ``shard_bytes`` bounds task memory and does not affect the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start``, ``stop``),
    the ``kept`` bytes, and those bytes decoded as ``text``, with U+FFFD where a removal split a character. Null
    text is treated as empty. Null and duplicate ids get no special handling, so duplicate rows match each other.
    """
    if min_bytes < MIN_ANCHOR_BYTES:
        raise ValueError(f"min_bytes must be at least {MIN_ANCHOR_BYTES}")
    texts = docs.select(
        *doc_key_columns(),
        "doc_id",
        coalesce("text", lit("")).cast("binary").alias("data"),
    )
    num_bytes = octet_length("data")
    segments = texts.filter(num_bytes >= min_bytes).selectExpr(
        *DOC_KEY, "0 AS origin", "1L AS copies", "data"
    )
    choices = min_bytes - max(MIN_ANCHOR_BYTES, min_bytes // 3) + 1
    unique_runs = _find_unique_windows(
        segments, min_bytes, choices, shard_bytes // (min_bytes + choices), shard_bytes
    )

    duplicate_runs = complement_spans(col("runs"), lit(0), num_bytes - min_bytes + 1)
    removed_spans = transform(
        duplicate_runs, lambda run: span(run["start"], run["stop"] + min_bytes - 1)
    )
    texts_with_spans = texts.join(
        _collect_runs(unique_runs, DOC_KEY), DOC_KEY, "left"
    ).withColumn("free", complement_spans(removed_spans, lit(0), num_bytes))
    retained_parts = transform(
        "free",
        lambda part: substring(
            "data", part["start"] + 1, part["stop"] - part["start"]
        ).cast("string"),
    )
    return texts_with_spans.select(
        "doc_id",
        num_bytes.cast("long").alias("n_bytes"),
        complement_spans(col("free"), lit(0), num_bytes).alias("spans"),
        array_join(retained_parts, "").cast("binary").alias("kept"),
    ).withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _find_unique_windows(
    segments: DataFrame,
    window: int,
    choices: int,
    skew_threshold: int,
    shard_bytes: int,
) -> DataFrame:
    """Return disjoint runs of the windows that occur exactly once in ``segments``.

    Each window has ``choices`` candidate anchor positions. Anchors with more than ``skew_threshold`` pieces are
    split recursively.
    """
    with briefly_stored(
        _classify_anchors(segments, window, choices, skew_threshold), "anchors"
    ) as anchor_stats:
        singleton_runs = materialize_and_release(
            _merge_adjacent_runs(anchor_stats.filter("alone")), "lone-windows"
        )
        hot_anchors = materialize_and_release(
            anchor_stats.filter("NOT alone").select("anchor").hint("rebalance"),
            "crowded-anchors",
        )
    unique_runs = singleton_runs.select(*DOC_KEY, inline("runs"))
    refined_choices = max(1, choices // REFINEMENT_FACTOR)

    with briefly_stored(
        _deduplicate_pieces(
            _exclude_resolved_windows(segments, singleton_runs, window), window, choices
        ),
        "pieces",
    ) as pieces:
        if choices > 1 and not hot_anchors.isEmpty():
            hot_pieces = lookup_join(
                pieces, hot_anchors, ["anchor"], ["id", "origin"], "left_semi"
            ).drop("anchor")
            # Pieces with fewer windows are proportionally cheaper to split again, so lower the skew threshold.
            with briefly_stored(hot_pieces, "crowd") as hot_pieces:
                unique_runs = unique_runs.union(
                    _find_unique_windows(
                        hot_pieces,
                        window,
                        refined_choices,
                        skew_threshold // REFINEMENT_FACTOR,
                        shard_bytes,
                    )
                )
            pieces = lookup_join(
                pieces, hot_anchors, ["anchor"], ["id", "origin"], "left_anti"
            )
        by_anchor = pieces.repartition("anchor").sortWithinPartitions("anchor")
        search_partition = partial(
            _search_shards,
            window=window,
            choices=refined_choices,
            shard_bytes=shard_bytes,
        )
        return unique_runs.union(
            materialize_and_release(
                by_anchor.mapInArrow(search_partition, RUN_SCHEMA), "unique-windows"
            )
        )


def _classify_anchors(
    segments: DataFrame, window: int, choices: int, skew_threshold: int
) -> DataFrame:
    """Return the pieces whose anchor occurs once (``alone``), plus one row per hot ``anchor`` (``crowded``)."""
    return (
        segments.mapInArrow(
            partial(_generate_pieces, window=window, choices=choices, with_data=False),
            PIECE_SCHEMA,
        )
        .groupBy("anchor")
        .agg(
            (F.sum("copies") == 1).alias("alone"),
            (count("*") > skew_threshold).alias("crowded"),
            *(F.min(name).alias(name) for name in (*SEGMENT_KEY, "start", "stop")),
        )
        .filter("alone OR crowded")
        # Null out singleton anchors: they are no longer needed and would dominate the size of this table.
        .withColumn("anchor", when(~col("alone"), col("anchor")))
    )


def _collect_runs(runs: DataFrame, key: list[str]) -> DataFrame:
    """Collect runs into a sorted array per key. Runs are disjoint, so the text's byte length bounds the array size."""
    return runs.groupBy(*key).agg(
        sort_array(collect_list(struct("start", "stop"))).alias("runs")
    )


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Collect the runs of each segment and merge adjacent ones."""
    low = col("origin")
    high = element_at("runs", -1)["stop"]
    return _collect_runs(runs, SEGMENT_KEY).withColumn(
        "runs", complement_spans(complement_spans(col("runs"), low, high), low, high)
    )


def _exclude_resolved_windows(
    segments: DataFrame, resolved_runs: DataFrame, window: int
) -> DataFrame:
    """Split segments into subsegments that contain exactly the windows not in ``resolved_runs``."""
    unresolved_runs = complement_spans(
        col("runs"), col("origin"), col("origin") + octet_length("data") - window + 1
    )
    subsegments = transform(
        unresolved_runs,
        lambda run: struct(
            run["start"].alias("origin"),
            substring(
                "data",
                run["start"] - col("origin") + 1,
                run["stop"] - run["start"] + window - 1,
            ).alias("data"),
        ),
    )
    return segments.join(resolved_runs, SEGMENT_KEY, "left").select(
        *DOC_KEY, "copies", inline(subsegments)
    )


def _deduplicate_pieces(segments: DataFrame, window: int, choices: int) -> DataFrame:
    """Return each distinct piece as a segment, with its ``anchor`` and the location of one of its copies."""
    split_into_pieces = partial(
        _generate_pieces, window=window, choices=choices, with_data=True
    )
    # Only single-copy pieces are output, so any copy's location works; picking a specific one would require a sort.
    location_aggs = [
        *(first(name).alias(name) for name in DOC_KEY),
        first("start").alias("origin"),
    ]
    pieces = segments.mapInArrow(split_into_pieces, f"{PIECE_SCHEMA}, data binary")
    return pieces.groupBy("anchor", "data").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )


def _generate_pieces(
    batches: Iterator[pa.RecordBatch], window: int, choices: int, with_data: bool
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "data"):
        offsets, data = to_byte_buffers(batch["data"])
        row_indices, starts, stops, anchors = _split_by_minimizer(
            offsets, data, window, choices
        )
        offset_shift = (batch["origin"].to_numpy() - offsets[:-1])[row_indices]
        pieces = (
            batch.select([*SEGMENT_KEY, "copies"])
            .take(row_indices)
            .append_column("anchor", pa.array(anchors))
        )
        pieces = _with_runs(pieces, starts + offset_shift, stops + offset_shift)
        if not with_data:
            yield pieces
            continue
        raw_bytes, ends = data.tobytes(), stops + window - 1
        for chunk in slice_by_size(ends - starts, SLICE_BYTES):
            contents = [
                raw_bytes[start:end]
                for start, end in zip(starts[chunk].tolist(), ends[chunk].tolist())
            ]
            yield pieces[chunk].append_column("data", pa.array(contents, pa.binary()))


def _split_by_minimizer(
    offsets: np.ndarray, data: np.ndarray, window: int, choices: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, start, stop and anchor of every piece of the texts concatenated in ``data``."""
    words = sliding_uint64(data)
    change_points, minimizer_positions = _find_minimizers(
        words, len(data) - window + 1, choices
    )
    starts = np.sort(np.concatenate([change_points, offsets[:-1]]))
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(data)), offsets[row_indices + 1] - window + 1
    )
    row_indices, starts, stops = (
        values[starts < stops] for values in (row_indices, starts, stops)
    )

    minimizer_positions = minimizer_positions[
        np.searchsorted(change_points, starts, "right") - 1
    ]
    anchors = np.zeros(len(starts), np.uint64)
    last_word_offset = window - choices + 1 - 8
    for word_offset in (*range(0, last_word_offset, 8), last_word_offset):
        anchors = mix64(anchors ^ words[minimizer_positions + word_offset])
    return row_indices, starts, stops, anchors.view(np.int64)


def _find_minimizers(
    words: np.ndarray, num_windows: int, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows that select a new minimizer, and its position: the leftmost 8 bytes with the lowest hash."""
    change_points, positions = [], []
    # Pack the hash and its position into 32 bits so that a single sliding minimum finds both.
    position_mask = np.uint32(2 ** (WINDOWS_PER_BATCH + choices).bit_length() - 1)
    for low in range(0, num_windows, WINDOWS_PER_BATCH):
        high = min(low + WINDOWS_PER_BATCH, num_windows) + choices - 1
        hashes = (words[low:high] * GOLDEN_RATIO_64 >> 32).astype(np.uint32)
        minima = sliding_minimum(
            hashes & ~position_mask | np.arange(high - low, dtype=np.uint32), choices
        )
        run_starts, _ = find_equal_runs(minima)
        change_points.append(run_starts + low)
        positions.append((minima[run_starts] & position_mask).astype(np.int64) + low)
    return np.concatenate(change_points), np.concatenate(positions)


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int, choices: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Emit pieces with no candidate match immediately; buffer the rest and index them once they fill a shard."""
    pending_batches = []
    for shard in _split_into_shards(batches, shard_bytes):
        row_indices, _, _, anchors = _split_by_minimizer(
            *to_byte_buffers(shard["data"]), window, choices
        )
        _, anchor_indices, anchor_counts = np.unique(
            anchors, return_inverse=True, return_counts=True
        )
        has_shared_anchor = (
            np.bincount(row_indices, anchor_counts[anchor_indices] > 1) > 0
        )
        singletons = shard.filter(
            ~has_shared_anchor & (shard["copies"].to_numpy() == 1)
        )
        origins = singletons["origin"].to_numpy()
        yield _with_runs(
            singletons.select(DOC_KEY),
            origins,
            origins + byte_lengths(singletons["data"]) - window + 1,
        )
        if not has_shared_anchor.any():
            continue
        candidates = shard.filter(has_shared_anchor)
        if (
            pending_batches
            and sum(pieces["data"].nbytes for pieces in (*pending_batches, candidates))
            > shard_bytes
        ):
            yield _find_unique_in_shard(pa.concat_batches(pending_batches), window)
            pending_batches = []
        pending_batches.append(candidates)
    if pending_batches:
        yield _find_unique_in_shard(pa.concat_batches(pending_batches), window)


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split anchor-sorted pieces into shards, keeping all pieces with the same anchor together."""
    remainder = None
    for batch in batches:
        pieces = batch if remainder is None else pa.concat_batches([remainder, batch])
        run_starts, run_lengths = find_equal_runs(pieces["anchor"].to_numpy())
        bytes_per_anchor = np.add.reduceat(byte_lengths(pieces["data"]), run_starts)
        *full_shards, remainder = (
            pieces.slice(
                run_starts[anchor_slice.start], run_lengths[anchor_slice].sum()
            )
            for anchor_slice in slice_by_size(bytes_per_anchor, shard_bytes)
        )
        yield from full_shards
    if remainder is not None:
        yield remainder


def _find_unique_in_shard(pieces: pa.RecordBatch, window: int) -> pa.RecordBatch:
    offsets, data = to_byte_buffers(pieces["data"])
    sorted_suffixes = suffix_array(data)
    is_group_start = (
        compute_permuted_lcp(data, sorted_suffixes)[sorted_suffixes] < window
    )

    # Cap counts at 2, which is enough to detect duplicates. Suffixes with less than a window left in their piece count 0.
    copies = np.repeat(
        np.minimum(pieces["copies"].to_numpy(), 2).astype(np.int8), np.diff(offsets)
    )
    copies[(offsets[1:, None] - np.arange(1, window)).ravel()] = 0
    group_starts = np.flatnonzero(is_group_start)
    occurs_once = (
        np.add.reduceat(copies[sorted_suffixes], group_starts, dtype=np.int64) == 1
    )
    is_unique = np.zeros(len(data), bool)
    is_unique[sorted_suffixes] = np.repeat(
        occurs_once, np.diff(group_starts, append=len(data))
    )

    starts, stops = (
        np.flatnonzero(np.diff(is_unique & (copies == 1), prepend=False))
        .reshape(-1, 2)
        .T
    )
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    offset_shift = (pieces["origin"].to_numpy() - offsets[:-1])[row_indices]
    return _with_runs(
        pieces.select(DOC_KEY).take(row_indices),
        starts + offset_shift,
        stops + offset_shift,
    )


def _with_runs(
    batch: pa.RecordBatch, starts: np.ndarray, stops: np.ndarray
) -> pa.RecordBatch:
    return batch.append_column("start", pa.array(starts, pa.int32())).append_column(
        "stop", pa.array(stops, pa.int32())
    )
