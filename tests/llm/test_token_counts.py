"""Test that documents in flat token files are detected regardless of block boundaries."""

import random

import numpy as np
import pytest

from ridegauge.llm.token_counts import count_tokens, list_token_files
from ridegauge.session import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.samples import with_conflicting_columns

FILE_SCHEMA = "path string, length long"
# The separator's two bytes also appear, unaligned, across the boundary between adjacent ids 0x0200 and 0x0001.
SEPARATOR_TOKEN_ID = 0x0102


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64), ("<u2", 10_000)]
)
def test_document_lengths_are_independent_of_block_size(
    spark, tmp_path, dtype, block_tokens
):
    rng, expected = random.Random(0), []
    doc_lengths_by_file = {
        "a b%.bin": [0, 6, 0, 0, 13, 300, 1, 7],
        "open.bin": [5, 40],
        "one.bin": [150],
        "empty.bin": [],
    }
    for name, lengths in doc_lengths_by_file.items():
        tokens = []
        for ordinal, length in enumerate(lengths):
            terminated = name.startswith("a") or ordinal + 1 < len(lengths)
            expected.append((name, ordinal, len(tokens), length, terminated))
            tokens += (
                rng.choices([0, 0x0001, 0x0200, 0xFFFF], k=length)
                + [SEPARATOR_TOKEN_ID] * terminated
            )
        np.array(tokens, dtype).tofile(tmp_path / name)
    result_df = count_tokens(
        list_token_files(spark, str(tmp_path)), SEPARATOR_TOKEN_ID, dtype, block_tokens
    )
    assert_same_rows(
        result_df.selectExpr(
            "url_decode(substring_index(path, '/', -1))", "* EXCEPT (path)"
        ),
        expected,
    )


def test_ignores_duplicate_or_null_file_entries_and_truncated_last_token(
    spark, tmp_path
):
    path = tmp_path / "torn.bin"
    path.write_bytes(np.array([7, 7, SEPARATOR_TOKEN_ID], "<u2").tobytes() + b"\x07")
    file_rows = [
        (str(path), 7),
        (str(path), 7),
        (str(path), 2),
        (None, 7),
        ("unmeasured", None),
    ]
    result_df = count_tokens(
        with_conflicting_columns(create_literal_df(spark, file_rows, FILE_SCHEMA)),
        SEPARATOR_TOKEN_ID,
    )
    assert_same_rows(result_df, [(str(path), 0, 0, 2, True)])


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(
        create_literal_df(spark, [], FILE_SCHEMA), SEPARATOR_TOKEN_ID
    ).isEmpty()
