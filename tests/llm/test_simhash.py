"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import random
import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest
import xxhash

from ridegauge.llm.components import with_component_minimum
from ridegauge.llm.queries import simhash_duplicates
from ridegauge.llm.simhash import (
    drop_near_duplicates,
    link_similar_fingerprints,
    group_by_simhash,
)
from ridegauge.session import create_literal_df
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.samples import (
    make_documents_df,
    reference_connected_components,
    random_text,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def reference_simhash_dedup(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    components = reference_connected_components(range(len(rows)), edges)
    component_doc_ids = [
        (components[i], doc_id)
        for i, (doc_id, _) in enumerate(rows)
        if doc_id is not None
    ]
    min_id_by_component = dict(sorted(component_doc_ids, reverse=True))
    return [
        (doc_id, fingerprints[i], min_id_by_component.get(components[i]))
        for i, (doc_id, _) in enumerate(rows)
    ]


@pytest.mark.parametrize(
    ("max_distance", "bucket_variants"),
    [(0, 50), (1, 1), (3, 20_000), (4, 20_000), (4, 10**7)],
)
def test_connected_components_match_brute_force(spark, max_distance, bucket_variants):
    rng = random.Random(max_distance)
    fingerprints = {0, -1}
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(6):
            value ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(1, max_distance + 2))
            )
            fingerprints.add(to_signed_int64(value))
    fingerprints_df = create_literal_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = collect_sorted_rows(
        link_similar_fingerprints(fingerprints_df, max_distance, bucket_variants)
    )
    brute_force_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, brute_force_edges)


@pytest.mark.usefixtures("no_broadcasts")
def test_groups_edge_case_rows(spark):
    rng = random.Random(0)
    long_text = random_text(rng, 40_000)
    unique_text = random_text(rng, 30)
    rows = [
        (9, long_text),
        (3, long_text + " one more"),
        (1, None),
        (2, ""),
        (4, " \t\v\f\r\n"),
        (5, "Two ÉÉ"),
        (6, "two  ÉÉ"),
    ]
    rows += [
        (7, "two éé"),
        (8, "a\N{NO-BREAK SPACE}b c"),
        (None, unique_text),
        (None, "TWO ÉÉ"),
        (7, "two éé"),
        (9, "x"),
    ]
    result_df = group_by_simhash(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    expected = [
        (doc_id, to_signed_int64(fingerprint), min_id)
        for doc_id, fingerprint, min_id in reference_simhash_dedup(rows)
    ]
    assert [min_id for *_, min_id in expected] == [
        3,
        3,
        1,
        1,
        1,
        5,
        5,
        7,
        8,
        None,
        5,
        7,
        9,
    ]
    assert_same_rows(result_df, expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, "a b"),
        (1, "A b", "en"),
        (None, "a  b"),
        (3, "c"),
        (3, "c"),
        (3, "d"),
        (None, "e"),
        (5, None),
        (4, ""),
    ]
    result_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    expected_df = with_conflicting_columns(
        make_documents_df(
            spark, [(1, "A b", "en"), (3, "c"), (3, "d"), (None, "e"), (4, "")]
        )
    )
    assert_same_rows(result_df, expected_df.toArrow())


def test_empty_input_returns_no_rows(spark):
    assert group_by_simhash(make_documents_df(spark, [])).isEmpty()


def test_resolves_components_spanning_multiple_partitions(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(60), 60)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((nodes[45], leaf) for leaf in nodes[46:58]),
    ]
    edges_df = create_literal_df(
        spark, rng.sample(edges, len(edges)), "one long, other long"
    ).repartition(4)
    result_df = with_component_minimum(
        spark.range(60).selectExpr("id AS node", "100 + id AS value"), edges_df, 10
    )
    expected = [
        (node, 100 + min_node)
        for node, min_node in reference_connected_components(range(60), edges).items()
    ]
    assert_same_rows(result_df.select("node", "minimum"), expected)


def test_query_matches_brute_force(spark, small_tables):
    rows = collect_sorted_rows(
        pq.read_table(f"{small_tables}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in reference_simhash_dedup(rows)
    ]
    assert any(doc_id != min_id for doc_id, _, min_id in expected)
    assert_same_rows(simhash_duplicates(spark, small_tables), expected)
