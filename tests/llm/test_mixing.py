"""Test that source mixing meets each source's target to the nearest word, without running Python on the executors."""

import random
import re
from collections import Counter
from itertools import cycle

import pytest

from ridegauge.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from ridegauge.llm.queries import source_mix
from ridegauge.session import create_literal_df
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

WEIGHT_SCHEMA = "source string, weight double"


def reference_mixing_targets(sizes: dict, weights: dict) -> dict:
    targets, uncapped_sources = {}, set(sizes)
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        over_cap = {
            source
            for source in uncapped_sources
            if words_per_weight * weights[source] > 3 * sizes[source]
        }
        if not over_cap:
            return targets | {
                source: words_per_weight * weights[source]
                for source in uncapped_sources
            }
        targets |= {source: 3 * sizes[source] for source in over_cap}
        uncapped_sources -= over_cap


def assert_meets_targets(plan_rows: list) -> None:
    sizes = Counter()
    sampled_words = Counter()
    truncated_docs = Counter()
    for row in plan_rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        truncated_docs[row.source] += bool(row.size and row.taken % row.size)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_mixing_targets(
        sizes, dict(zip(sorted_sources, cycle([5, 2, 1])))
    )
    for row in plan_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            abs(sampled_words[row.source] - row.target) <= 0.5
            and truncated_docs[row.source] <= 1
        )
        epochs = sampled_words[row.source] // max(sizes[row.source], 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    rng = random.Random(0)
    doc_counts = {
        "B": 2,
        "a": 150,
        "b": 40,
        "c": 9,
        "é": 60,
        "\U0001f600": 30,
        "～": 25,
        "": 50,
        None: 20,
    }
    texts = [
        (random_text(rng, rng.randrange(40)), source)
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    rows = [(doc_id, text, None, source) for doc_id, (text, source) in enumerate(texts)]
    rows += [
        (None, "no id", None, "a"),
        rows[9],
        (900, None, None, "hollow"),
        (901, " \t\v\f\r\n", None, "hollow"),
    ]
    return [*rows, (902, "one\N{NO-BREAK SPACE}word\n", None, "b")]


@pytest.mark.usefixtures("no_broadcasts")
def test_targets_are_redistributed_and_met_regardless_of_partitioning(
    spark, setting, odd_rows
):
    docs_df = with_conflicting_columns(make_documents_df(spark, odd_rows))
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df, [5, 2, 1]))
    rows = plan_df.collect()
    expected_sizes = [
        (doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
        for doc_id, text, *_ in odd_rows
    ]
    assert_same_rows([(row.doc_id, row.size) for row in rows], expected_sizes)
    assert_meets_targets(rows)
    assert not re.search(
        "Python|Arrow|Pandas", plan_df._jdf.queryExecution().executedPlan().toString()
    )

    setting("spark.sql.shuffle.partitions", "40")
    repartitioned_df = make_documents_df(spark, odd_rows[::-1]).repartition(5)
    assert_same_rows(
        plan_mix(repartitioned_df, assign_cyclic_weights(repartitioned_df, [5, 2, 1])),
        rows,
    )


def test_mix_repeats_and_truncates_texts_according_to_plan(spark):
    long_text = " ".join(f"w{i}" for i in range(300_000))
    rows = [
        (1, long_text, "en", "big"),
        (2, " a\nb  c ", None, "small"),
        (3, None, None, "small"),
        (4, "x", None, "other"),
    ]
    weights_df = create_literal_df(
        spark,
        [("big", 1.0), ("small", 0.5), ("small", 0.5), ("absent", 9.0)],
        WEIGHT_SCHEMA,
    )
    mixed_df = mix_sources(
        with_conflicting_columns(make_documents_df(spark, rows)), weights_df, share=0.5
    )
    truncated_text = " ".join(long_text.split()[: 150_002 - 9])
    expected = [
        (1, truncated_text, "en", "big", len(truncated_text)),
        *[(2, " a\nb  c ", None, "small", 8)] * 3,
    ]
    assert collect_sorted_rows(mixed_df) == [
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected
    ]


def test_oversized_mix_is_capped_at_max_epochs(spark):
    docs_df = make_documents_df(spark, [(1, "a b", None, "s"), (2, "c", None, "t")])
    plan_df = plan_mix(
        docs_df,
        create_literal_df(spark, [("s", 1.0), ("t", 1.0)], WEIGHT_SCHEMA),
        share=9,
        max_epochs=2,
    )
    assert_same_rows(
        plan_df.select("doc_id", "target", "taken"), [(1, 4.0, 4), (2, 2.0, 2)]
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert plan_mix(empty_df, assign_cyclic_weights(empty_df, [1])).isEmpty()


def test_query_meets_targets(spark, tables):
    assert_meets_targets(source_mix(spark, tables).collect())
