"""Suffix array construction by induced sorting (SA-IS) and the permuted LCP (PLCP) array for a single shard.

Sorting follows Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix Array Construction"
(2011). The paper's two induction passes process one slot at a time; here each step is vectorized with NumPy
over the whole run of filled slots, with a scalar fallback for short runs. The PLCP array follows Kärkkäinen,
Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
"""

import numpy as np

from ridegauge.llm.arrays import (
    sliding_uint64,
    find_equal_runs,
    sizes_to_offsets,
    ragged_range,
)

# A scalar loop over this many slots costs about as much as the call overhead of one vectorized step.
SHORT_STRETCH = 64


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order."""
    text = np.zeros(len(data) + 1, np.uint16)
    text[:-1] = data
    text[:-1] += 1
    return _build_suffix_array(text)[1:] if len(data) else np.zeros(0, np.int32)


def compute_permuted_lcp(data: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Return, for each position, the LCP length of its suffix and the preceding suffix in the suffix array ``sa``.

    Bytes are compared only at irreducible positions, where the two suffixes are preceded by different bytes.
    Elsewhere the common prefix ends at the same offset as that of the previous position.
    """
    predecessors = np.full(len(data), len(data), np.int32)
    predecessors[sa[1:]] = sa[:-1]
    positions = np.arange(len(data), dtype=np.int32)
    is_irreducible = (
        (positions == 0)
        | (predecessors == 0)
        | (data[positions - 1] != data[predecessors - 1])
    )

    words = sliding_uint64(data)
    match_ends = positions.copy()
    active_starts = positions[is_irreducible]
    suffix_pos = active_starts
    predecessor_pos = predecessors[is_irreducible]
    while len(active_starts):
        diff_bits = words[suffix_pos] ^ words[predecessor_pos]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        match_lengths = np.minimum(
            equal_bytes, len(data) - np.maximum(suffix_pos, predecessor_pos)
        )
        match_ends[active_starts] = suffix_pos + match_lengths
        is_full_match = match_lengths == 8
        active_starts = active_starts[is_full_match]
        suffix_pos = suffix_pos[is_full_match] + 8
        predecessor_pos = predecessor_pos[is_full_match] + 8
    return np.maximum.accumulate(match_ends) - positions


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text with at least two symbols that ends in a unique zero sentinel."""
    is_s_type = _is_s_type(text)
    lms_positions = (np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1).astype(
        np.int32
    )
    lms_ranks = _rank_lms_substrings(
        text, lms_positions, _induced_sort(text, is_s_type, lms_positions)
    )
    if int(lms_ranks.max()) + 1 == len(lms_ranks):
        sorted_lms = np.empty_like(lms_positions)
        sorted_lms[lms_ranks] = lms_positions
    else:
        sorted_lms = lms_positions[_build_suffix_array(lms_ranks)]
    return _induced_sort(text, is_s_type, sorted_lms)


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Classify each suffix as S-type (True) or L-type (False) by comparing with the next different symbol."""
    run_starts, run_lengths = find_equal_runs(text)
    symbols = text[run_starts]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), run_lengths)


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sa: np.ndarray
) -> np.ndarray:
    """Return the dense ranks of the LMS (leftmost S-type) substrings, which must already be sorted in ``sa``."""
    position_to_lms_index = np.full(len(text), -1, np.int32)
    position_to_lms_index[lms_positions] = np.arange(len(lms_positions))
    lms_indices = position_to_lms_index[sa]
    lms_indices = lms_indices[lms_indices >= 0]
    starts = lms_positions[lms_indices]
    lengths = np.diff(lms_positions, append=lms_positions[-1:])[lms_indices] + 1

    is_new_rank = np.append(False, lengths[1:] != lengths[:-1])
    same_length_indices = np.flatnonzero(~is_new_rank)[1:]
    symbols, prev_symbols = (
        text[ragged_range(starts[indices], lengths[same_length_indices])]
        for indices in (same_length_indices, same_length_indices - 1)
    )
    is_new_rank[same_length_indices] = np.logical_or.reduceat(
        symbols != prev_symbols, sizes_to_offsets(lengths[same_length_indices])[:-1]
    )

    ranks = np.empty(len(lms_positions), np.min_scalar_type(is_new_rank.sum()))
    ranks[lms_indices] = np.cumsum(is_new_rank)
    return ranks


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Place the LMS suffixes at their bucket tails, then induce the L-type suffixes and, from those, the S-type."""
    bucket_sizes = np.bincount(text)
    s_type_counts = np.bincount(text[is_s_type], minlength=len(bucket_sizes))
    bucket_offsets = sizes_to_offsets(bucket_sizes)
    sub_bucket_sizes = np.column_stack(
        [bucket_sizes - s_type_counts, s_type_counts]
    ).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(bucket_sizes)), sub_bucket_sizes)

    # Suffix 0 induces nothing, so 0 can mark an empty slot. The S-type pass reuses the L-type logic on reversed views.
    sa = np.zeros(len(text), np.int32)
    _append_to_buckets(
        sa[::-1], len(text) - bucket_offsets[1:], lms_positions[::-1], text
    )
    _induce_pass(sa, bucket_offsets[:-1].copy(), ~is_s_slot, ~is_s_type, text)
    is_s_slot[0] = False
    _induce_pass(
        sa[::-1], len(text) - bucket_offsets[1:], is_s_slot[::-1], is_s_type, text
    )
    return sa


def _induce_pass(
    sa: np.ndarray,
    bucket_heads: np.ndarray,
    to_fill: np.ndarray,
    is_target_type: np.ndarray,
    text: np.ndarray,
) -> None:
    """Scan ``sa`` and, for each suffix ``i``, append suffix ``i - 1`` to its bucket if it has the target type."""
    induces = np.append(False, is_target_type[:-1])
    unfilled_flags = bytearray(np.append(to_fill, True))
    is_unfilled = np.frombuffer(unfilled_flags, bool)
    sa_view, heads_view, text_view, induces_view = map(
        memoryview, (sa, bucket_heads, text, induces)
    )
    cursor = 0
    while cursor < len(sa):
        next_unfilled = unfilled_flags.find(1, cursor)
        if next_unfilled - cursor >= SHORT_STRETCH:
            suffixes = sa[cursor:next_unfilled]
            is_unfilled[
                _append_to_buckets(
                    sa,
                    bucket_heads,
                    suffixes.compress(induces.take(suffixes)) - 1,
                    text,
                )
            ] = False
            cursor = next_unfilled
            continue
        # The memoryview reflects writes made in this loop, and each slot is always filled before the scan reaches it.
        for suffix in sa_view[cursor : cursor + SHORT_STRETCH]:
            if induces_view[suffix]:
                symbol = text_view[suffix - 1]
                slot = heads_view[symbol]
                sa_view[slot], heads_view[symbol], unfilled_flags[slot] = (
                    suffix - 1,
                    slot + 1,
                    False,
                )
        cursor += SHORT_STRETCH


def _append_to_buckets(
    sa: np.ndarray, bucket_heads: np.ndarray, suffixes: np.ndarray, text: np.ndarray
) -> np.ndarray:
    """Append ``suffixes`` in order to the buckets of their first symbols, and return the slots written."""
    symbols = text.take(suffixes)
    sort_order = symbols.argsort(kind="stable")
    symbols = symbols[sort_order]
    run_starts, run_lengths = find_equal_runs(symbols)
    buckets = symbols[run_starts].astype(np.intp)
    slots = (bucket_heads[buckets] - run_starts).repeat(run_lengths) + np.arange(
        len(suffixes)
    )
    sa[slots] = suffixes[sort_order]
    bucket_heads[buckets] += run_lengths
    return slots
