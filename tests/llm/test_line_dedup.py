"""Test line deduplication against hand-written cases, a sequential reference implementation and reference SQL."""

import random

import pytest

from ridegauge.llm.line_dedup import remove_repeated_lines, drop_repeated_lines
from ridegauge.llm.queries import get_reference_sql, repeated_lines
from tests.compare import assert_same_rows, run_sql
from tests.llm.samples import make_documents_df, with_conflicting_columns

EDGE_CASE_ROWS = [
    (1, "a\nb\nc\nd"),
    (2, "x\n a \n\nb\r\nc\nd\ny\n"),
    (3, "b\nc\nd"),
    (4, "a\nb"),
    (5, None),
    (6, ""),
    (7, "\n\n\n\n"),
    (8, "p\nq\nr\ns\np\nq\nr"),
    (None, "z\np\nq\nr"),
    (9, "k\nl\nm"),
    (9, "k\nl\nm"),
]


def reference_line_dedup(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for window_indices in zip(
            *(non_blank_indices[start:] for start in range(window))
        ):
            content = tuple(lines[i].strip() for i in window_indices)
            if content in seen:
                removed.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(content)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results.append((doc_id, len(lines), len(removed), deduped_text))
    return results


def test_keeps_first_occurrence_and_removes_later_ones(spark):
    expected = [
        (1, 4, 0, "a\nb\nc\nd"),
        (2, 8, 5, "x\ny\n"),
        (3, 3, 3, ""),
        (4, 2, 0, "a\nb"),
        (5, 0, 0, None),
        (6, 0, 0, ""),
        (7, 5, 0, "\n\n\n\n"),
        (8, 7, 3, "p\nq\nr\ns"),
        (None, 4, 3, "z"),
        *[(9, 3, 0, "k\nl\nm")] * 2,
    ]
    assert_same_rows(
        remove_repeated_lines(
            with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
        ),
        expected,
    )


def test_preserves_columns_and_drops_fully_duplicated_documents(spark):
    deduped_texts = {2: "x\ny\n", 8: "p\nq\nr\ns", None: "z"}
    expected_df = make_documents_df(
        spark,
        [
            (doc_id, deduped_texts.get(doc_id, text))
            for doc_id, text in EDGE_CASE_ROWS
            if doc_id != 3
        ],
    )
    result_df = drop_repeated_lines(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    )
    assert_same_rows(result_df, with_conflicting_columns(expected_df).toArrow())


def test_shared_window_is_kept_once_across_texts_with_same_id(spark):
    result_df = remove_repeated_lines(
        make_documents_df(spark, [(1, "a\nb\nc\nd"), (1, "a\nb\nc\ne")])
    )
    assert_same_rows(result_df.select("n_removed"), [(0,), (3,)])


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("window", [1, 3])
def test_overlapping_windows_in_short_and_very_long_texts(spark, window):
    rng = random.Random(window)
    rows = [
        (n, "\n".join(rng.choices(["a", "b", "c ", "d", "", f"{n}"], k=2 + n % 20)))
        for n in range(80)
    ]
    rows.append((80, "\n".join(f"line {rng.randrange(50)}" for _ in range(60_000))))
    assert_same_rows(
        remove_repeated_lines(make_documents_df(spark, rows[::-1]), window),
        reference_line_dedup(rows, window),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, tables):
    expected = run_sql(get_reference_sql("repeated_lines"), tables)
    assert any(expected["n_removed"].to_pylist())
    assert_same_rows(repeated_lines(spark, tables), expected)
