"""Test BPE encoding and decoding against the ``tokenizers`` package. The edge-case texts are synthetic."""

import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_contains, col
from tokenizers import Tokenizer

from ridegauge.llm import bpe
from ridegauge.llm.queries import WORD_VOCABULARY_FILE, token_digests
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.samples import make_documents_df, random_text, with_conflicting_columns

BYTE_VOCABULARY = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = (
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x00",
    "\x1c",
    "\x85",
    "\xa0",
    "\N{LINE SEPARATOR}",
    "\N{IDEOGRAPHIC SPACE}",
    "\N{COMBINING ACUTE ACCENT}",
    "\N{COMBINING LONG SOLIDUS OVERLAY}",
    "e",
    "aaa",
    "It's",
    "'",
    "'LL",
    "12",
    "½",
    ".",
    ",",
    "!?",
    "ΟΔΟΣ",
    "İ",
    "ß",
    "한",
    "😀",
    "</w>",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
)
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)
).map("".join)


def get_tokenizer_path(name: str) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


@pytest.fixture(scope="module", params=[WORD_VOCABULARY_FILE, BYTE_VOCABULARY])
def both(request) -> tuple[bpe.Vocabulary, Tokenizer]:
    return bpe.load_vocabulary(get_tokenizer_path(request.param)), Tokenizer.from_file(
        get_tokenizer_path(request.param)
    )


def assert_tokenizers_match(
    encoder: bpe.Encoder, reference_tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids = encoder(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert ids.to_pylist() == expected
    decoded = [
        reference_tokenizer.decode(token_ids, skip_special_tokens=False)
        for token_ids in expected
    ]
    assert bpe.decoded_texts(ids, encoder.vocabulary).to_pylist() == decoded


@settings(max_examples=150, deadline=None, database=None)
@given(texts=st.lists(EDGE_CASE_TEXTS, max_size=8))
def test_arbitrary_text_matches_reference_tokenizer(both, texts):
    vocabulary, reference_tokenizer = both
    assert_tokenizers_match(bpe.Encoder(vocabulary), reference_tokenizer, texts)


def test_handles_very_long_words_and_full_cache(both, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_CHUNK_BYTES", 2000)
    rng, (vocabulary, reference_tokenizer) = random.Random(0), both
    encoder = bpe.Encoder(vocabulary)
    char_runs = "".join(rng.choice("ao=-") * rng.randrange(1, 400) for _ in range(100))
    assert_tokenizers_match(
        encoder,
        reference_tokenizer,
        [
            "a" * 100_001,
            random_text(rng, 30_000, "etaoinsh").replace(" ", ""),
            char_runs,
        ],
    )
    for _ in range(5):
        assert_tokenizers_match(
            encoder, reference_tokenizer, [random_text(rng, 150, "eta")]
        )


def test_columns_round_trip_and_unknown_ids_are_skipped(spark):
    vocabulary = bpe.load_vocabulary(get_tokenizer_path(BYTE_VOCABULARY))
    rows = [(1, "".join(EDGE_CASE_FRAGMENTS)), (2, ""), (3, None)]
    ids = bpe.encode(col("text"), vocabulary, read_special_tokens=False)
    result_df = make_documents_df(spark, rows).select(
        "doc_id", bpe.decode(ids, vocabulary), array_contains(ids, 50256)
    )
    assert_same_rows(result_df, [(doc_id, text or "", False) for doc_id, text in rows])
    invalid_ids_df = spark.sql(
        "SELECT explode(array(array(64, NULL, -1, 99999, 65), NULL)) AS ids"
    )
    assert_same_rows(
        invalid_ids_df.select(bpe.decode(col("ids"), vocabulary)), [("ab",), ("",)]
    )


def test_tokenizes_edge_case_rows_without_truncation(spark, both):
    vocabulary, reference_tokenizer = both
    long_text = random_text(random.Random(0), 500_000, "eta")
    rows = [
        (1, None),
        (2, ""),
        (None, "No id"),
        (3, "Twice"),
        (3, "Twice"),
        (4, long_text),
    ]
    encoded_rows = [
        (doc_id, reference_tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [
        (
            doc_id,
            len(ids),
            np.array(ids, "<u4").tobytes(),
            reference_tokenizer.decode(ids),
        )
        for doc_id, ids in encoded_rows
    ]
    assert_same_rows(
        bpe.tokenize_documents(
            with_conflicting_columns(make_documents_df(spark, rows)), vocabulary
        ),
        expected,
    )
    assert bpe.tokenize_documents(make_documents_df(spark, []), vocabulary).isEmpty()


@pytest.mark.parametrize(
    ("part", "option"),
    [("model", {"dropout": 0.1}), ("pre_tokenizer", {"use_regex": False})],
)
def test_rejects_unsupported_tokenizer_options(tmp_path, part, option):
    spec = json.loads(Path(get_tokenizer_path(BYTE_VOCABULARY)).read_text())
    (tmp_path / "changed.json").write_text(
        json.dumps(spec | {part: spec[part] | option})
    )
    with pytest.raises(ValueError, match="not supported"):
        bpe.load_vocabulary(tmp_path / "changed.json")


def test_query_digests_match_reference_tokenizer(spark, small_tables):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_VOCABULARY_FILE))
    expected = []
    for doc_id, text in collect_sorted_rows(
        pq.read_table(f"{small_tables}/documents.parquet", columns=["doc_id", "text"])
    ):
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference_tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(token_digests(spark, small_tables), expected)


def test_trailing_whitespace_is_not_split_by_next_text_in_batch(both):
    vocabulary, reference_tokenizer = both
    assert_tokenizers_match(
        bpe.Encoder(vocabulary),
        reference_tokenizer,
        ["", "\n\n", "0", "a\n\n", "", "b", ""],
    )
