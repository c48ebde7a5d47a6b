"""Test suffix arrays against a naive sort, and substring deduplication against brute-force window counting."""

import hashlib
import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from ridegauge.llm import substring_dedup
from ridegauge.llm.queries import repeated_substrings
from ridegauge.llm.substring_dedup import remove_repeated_substrings
from ridegauge.llm.suffix_array import compute_permuted_lcp, suffix_array
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.samples import make_documents_df, random_text, with_conflicting_columns

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 7, b"abaab" * 3])
).map(b"".join)


def reference_substring_dedup(rows: list[tuple], length: int) -> list[tuple]:
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[start : start + length]
        for _, data in encoded_rows
        for start in range(len(data) - length + 1)
    )
    results = []
    for doc_id, data in encoded_rows:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if window_counts[data[start : start + length]] > 1:
                removed_mask[start : start + length] = True
        removed_runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(data)), removed_mask.tolist().__getitem__
            )
            if is_removed
        ]
        deduped_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results.append(
            (
                doc_id,
                len(data),
                [(run[0], run[-1] + 1) for run in removed_runs],
                deduped_bytes,
            )
        )
    return results


@settings(max_examples=200, deadline=None, database=None)
@given(REPETITIVE_BYTES | st.binary())
@example(b"mmiissiissiippii")
def test_suffix_array_and_lcp_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffix_order = suffix_array(data)
    suffixes = sorted(text[start:] for start in range(len(text)))
    assert [text[start:] for start in suffix_order] == suffixes
    expected = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert compute_permuted_lcp(data, suffix_order)[suffix_order].tolist() == expected


@pytest.mark.parametrize("short_stretch", [1, 7, 10**6])
@pytest.mark.parametrize("alphabet", [1, 2, 256])
def test_scalar_vectorized_and_mixed_passes_sort_identically(
    monkeypatch, short_stretch, alphabet
):
    monkeypatch.setattr("ridegauge.llm.suffix_array.SHORT_STRETCH", short_stretch)
    data = np.tile(np.random.default_rng(0).integers(0, alphabet, 1000, np.uint8), 3)[
        :-300
    ]
    text = data.tobytes()
    assert suffix_array(data).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_recursion_handles_reduced_alphabet_exceeding_16_bits():
    random_bytes = np.random.default_rng(0).integers(0, 256, 240_000, np.uint8)
    data = np.concatenate([random_bytes, random_bytes[:500], random_bytes[::-1]])
    text = data.tobytes()
    assert suffix_array(data).tolist() == sorted(
        range(len(text)), key=lambda start: text[start : start + 600]
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(("length", "shard_bytes"), [(8, 500), (60, 1500)])
def test_removes_exactly_the_bytes_in_repeated_windows(spark, length, shard_bytes):
    rng = random.Random(length)
    footer = random_text(rng, 14)
    passages = [random_text(rng, 40, "abcéß日") for _ in range(6)]

    def make_text() -> str:
        start = rng.randrange(100)
        excerpt = rng.choice(passages)[start : start + rng.randrange(90)]
        return f"{random_text(rng, 20)}{excerpt}{random_text(rng, 3)}{rng.choice(['', footer])}{random_text(rng, 9)}"

    rows = [(doc_id, make_text()) for doc_id in range(60)]
    rows += [
        (70, None),
        (71, ""),
        (72, "x" * length),
        (73, "y" * (length + 1)),
        (74, "zw" * 200),
    ]
    rows += [
        (None, make_text()),
        (None, make_text()),
        (5, make_text()),
        rows[6],
        (75, rows[7][1]),
    ]
    result_df = remove_repeated_substrings(
        with_conflicting_columns(make_documents_df(spark, rows)), length, shard_bytes
    )
    assert_same_rows(result_df.drop("text"), reference_substring_dedup(rows, length))


def test_frequent_passage_does_not_cause_shard_skew(spark, monkeypatch):
    def size_checked_suffix_array(data: np.ndarray) -> np.ndarray:
        assert len(data) <= 2 * 4000
        return suffix_array(data)

    monkeypatch.setattr(substring_dedup, "suffix_array", size_checked_suffix_array)
    rng = random.Random(0)
    passage = random_text(rng, 45)
    rows = [
        (
            n,
            random_text(rng, 50)
            + (passage if n % 3 == 0 else "")
            + random_text(rng, 50),
        )
        for n in range(240)
    ]
    result_df = remove_repeated_substrings(
        make_documents_df(spark, rows), shard_bytes=4000
    )
    assert_same_rows(result_df.drop("text"), reference_substring_dedup(rows, 200))


def test_finds_repeat_at_end_of_long_text_and_replaces_split_utf8_character(spark):
    long_text = random_text(random.Random(0), 400_000)
    docs_df = make_documents_df(
        spark, [(1, f"{long_text}é"), (2, f"!{long_text[-300:]}è")]
    )
    first, second = collect_sorted_rows(
        remove_repeated_substrings(docs_df).select("doc_id", "spans", "text")
    )
    assert first == (
        1,
        ((len(long_text) - 300, len(long_text) + 1),),
        f"{long_text[:-300]}\N{REPLACEMENT CHARACTER}",
    )
    assert second == (2, ((1, 302),), "!\N{REPLACEMENT CHARACTER}")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).isEmpty()


def test_query_returns_digests_of_deduplicated_bytes(spark, small_tables):
    rows = collect_sorted_rows(
        pq.read_table(f"{small_tables}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in reference_substring_dedup(rows, 200)
    ]
    assert any(0 < num_removed < size for _, size, num_removed, *_ in expected)
    assert_same_rows(repeated_substrings(spark, small_tables), expected)
