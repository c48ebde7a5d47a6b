"""Test top-k search and the similarity range join against a brute-force pairwise comparison of vectors."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from ridegauge.llm import queries
from ridegauge.llm.embedding_dedup import group_similar_embeddings
from ridegauge.llm.top_k import quantize, top_k
from ridegauge.session import create_literal_df
from tests.compare import assert_same_rows, run_sql
from tests.llm.samples import reference_connected_components, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"
EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_top_k(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        dot_products = [
            (sum(map(math.prod, zip(query, vector))), candidate_id)
            for candidate_id, vector in candidate_rows
            if candidate_id != query_id
        ]
        negated_scores = [
            (-max(min(score, 2**63 - 1), 1 - 2**63), candidate_id)
            for score, candidate_id in dot_products
        ]
        results += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(sorted(negated_scores)[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    ("width", "largest", "block_components"),
    [(3, 2, 1 << 20), (37, 1000, 20_000), (20, 2**28, 1 << 20), (20, 2**30, 1 << 20)],
)
def test_top_k_matches_brute_force(spark, width, largest, block_components):
    dimension_scales = np.linspace(1, 0.2, width) if largest > 2 else 1
    vectors = (
        np.random.default_rng(width).integers(-largest, largest + 1, (2500, width))
        * dimension_scales
    ).astype(np.int64)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    result_df = top_k(
        create_literal_df(spark, rows[::35], VECTOR_SCHEMA),
        create_literal_df(spark, rows, VECTOR_SCHEMA),
        7,
        block_components,
    )
    assert_same_rows(result_df, brute_force_top_k(rows[::35], rows, 7))


def test_top_k_handles_edge_case_rows_across_blocks(spark):
    valid_rows = [
        (1, [2, 1]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, [-1, 0, 9]),
        (5, [1, 4]),
    ]
    valid_rows += [(8, [2**60 + 1, 0]), (9, [-(2**40)] * 20), (10, [2**40])]
    rows = [*valid_rows, (6, None), (7, [1, None]), (None, [9, 9])]
    vectors_df = with_conflicting_columns(
        create_literal_df(spark, rows, VECTOR_SCHEMA), unless=["vector"]
    )
    assert_same_rows(
        top_k(vectors_df, vectors_df, block_components=6),
        brute_force_top_k(dict(valid_rows).items(), valid_rows, 10),
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.0001, 0.0009], None, [1.0, None], [math.nan], [-math.inf], []]
    embeddings_df = create_literal_df(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)],
        EMBEDDING_SCHEMA,
    )
    result_df = embeddings_df.select("vec_id", quantize(col("embedding")))
    assert_same_rows(
        result_df, list(enumerate([[512, -1, 0], None, None, None, None, []]))
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    ("width", "cell_rows", "block_components"),
    [(3, 12, 90), (4, 40, 1 << 18), (32, 5000, 2000)],
)
def test_groups_match_brute_force(spark, width, cell_rows, block_components):
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(600, width))
    labels = rng.integers(0, 2, 600).tolist()
    vectors[::3] = vectors[0] * (1 + 0.15 * rng.normal(size=(200, width)))
    vectors[1:60:3] = vectors[3]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    edges = [
        (a, b)
        for a, b in combinations(range(600), 2)
        if labels[a] == labels[b] and similarities[a, b] >= 0.98
    ]
    degrees = np.bincount(np.ravel(edges), minlength=600)
    min_ids = reference_connected_components(range(600), edges)

    embeddings_df = create_literal_df(
        spark, list(zip(range(600), vectors.tolist(), labels)), EMBEDDING_SCHEMA
    )
    result_df = group_similar_embeddings(
        embeddings_df, 0.98, cell_rows, block_components
    )
    assert_same_rows(
        result_df,
        [
            (vec_id, int(degrees[vec_id]), min_ids[vec_id], min_ids[vec_id] == vec_id)
            for vec_id in range(600)
        ],
    )


def test_groups_edge_case_rows(spark):
    similar_rows = [
        (5, [1.0, 0.0], 1),
        (5, [1.0, 0.0], 1),
        (4, [1e300, 1e299], 1),
        (None, [1e-310], 1),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    singleton_rows = [
        (10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)
    ]
    singleton_rows += [
        (1, [1.0, 0.0], None),
        (2, [1.0, 0.0], None),
        (3, [1.0, 0.0], 2),
        (6, [-1.0, 0.0], 1),
    ]
    result_df = group_similar_embeddings(
        with_conflicting_columns(
            create_literal_df(spark, [*similar_rows, *singleton_rows], EMBEDDING_SCHEMA)
        ),
        cell_rows=1,
    )
    expected = [(vec_id, 3, 4, vec_id == 4) for vec_id, *_ in similar_rows]
    assert_same_rows(
        result_df,
        expected + [(vec_id, 0, vec_id, True) for vec_id, *_ in singleton_rows],
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_literal_df(spark, [], VECTOR_SCHEMA)
    single_row_df = create_literal_df(spark, [(1, [1])], VECTOR_SCHEMA)
    assert (
        top_k(empty_df, single_row_df).isEmpty()
        and top_k(single_row_df, empty_df).isEmpty()
    )
    assert group_similar_embeddings(
        create_literal_df(spark, [], EMBEDDING_SCHEMA)
    ).isEmpty()


@pytest.mark.parametrize(
    "query", [queries.nearest_embeddings, queries.embedding_duplicates]
)
def test_query_matches_reference_sql(spark, tables, query):
    assert_same_rows(
        query(spark, tables), run_sql(queries.get_reference_sql(query.__name__), tables)
    )
