"""Test the pipeline end to end on a synthetic corpus that contains one test case for each stage."""

import random
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from ridegauge.session import create_literal_df
from ridegauge.storage.scratch import materialize, get_shared_folder
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.samples import make_documents_df, random_text, with_conflicting_columns

RNG = random.Random(0)
FOOTER = "home\nabout us\nall rights reserved"
LONG_TEXT = random_text(RNG, 30_000)
CLEAN_ROWS = [(i, random_text(RNG, 40), "en", "abc"[i % 3]) for i in range(60)]
TOXIC_ROWS = [
    (100 + i, f"{random_text(RNG, 30)} dolt dolt {random_text(RNG, 9)}", "en", "a")
    for i in range(15)
]
SHOULD_FILTER_ROWS = [
    (200, f"first page\n{FOOTER}", None, "a"),
    (201, f"second page\n{FOOTER}", None, "a"),
    (202, FOOTER, None, "a"),
    (203, LONG_TEXT, None, None),
    (204, f"{LONG_TEXT} and more", None, "b"),
]
EDGE_CASE_ROWS = [
    (300, None, None, None),
    (301, "", None, "c"),
    (None, "a text without an id", None, "a"),
    CLEAN_ROWS[0],
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*CLEAN_ROWS, *TOXIC_ROWS, *SHOULD_FILTER_ROWS, *EDGE_CASE_ROWS]
        )
    )
    docs_df.write.parquet(f"{path}/documents.parquet")
    labels = [
        (row[0], int(row in TOXIC_ROWS)) for row in [*CLEAN_ROWS, *TOXIC_ROWS[:-2]]
    ]
    create_literal_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_transforms_previous_stage_output(spark, folder):
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    (
        input_ids,
        non_toxic_ids,
        line_deduped_ids,
        doc_deduped_ids,
        mixed_ids,
        tokenized_ids,
    ) = (Counter(row[0] for row in collect_sorted_rows(df)) for df in stage_dfs)

    assert set(input_ids - non_toxic_ids) == {doc_id for doc_id, *_ in TOXIC_ROWS}
    assert non_toxic_ids - line_deduped_ids == {202: 1}
    assert_same_rows(
        stage_dfs[2].filter("doc_id = 201").select("text", "n_chars"),
        [("second page", 11)],
    )
    assert line_deduped_ids - doc_deduped_ids == {204: 1, 301: 1, 0: 1}
    assert (mixed_ids[0], mixed_ids[None], mixed_ids[203], mixed_ids[300]) == (
        3,
        3,
        1,
        0,
    )
    words_before_mix, words_after_mix = (
        sum(len((row[1] or "").split()) for row in collect_sorted_rows(df))
        for df in stage_dfs[3:5]
    )
    assert words_before_mix == words_after_mix and tokenized_ids == mixed_ids

    shared_dir = Path(get_shared_folder(spark))
    existing_tables = set(shared_dir.iterdir())
    assert_same_rows(corpus_pipeline.run(spark, folder), stage_dfs[-1])
    assert [
        table.name.rpartition("-")[0]
        for table in set(shared_dir.iterdir()) - existing_tables
    ] == ["bpe_encoding"]
    assert Counter(row[0] for row in collect_sorted_rows(stage_dfs[0])) == input_ids


def test_each_stage_handles_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_documents_df(spark, []), folder).isEmpty()
