"""Byte-pair encoding (BPE) and decoding of documents, with merges vectorized across words in NumPy.

The symbols of all uncached words in a batch are stored in one flat array. Each adjacent pair is packed into one
key, and its rank is found by binary search over the vocabulary's sorted merge keys. Each iteration merges the
lowest-ranked pair of every word and removes words that have no mergeable pair left.

Texts are first split into *chunks* at unambiguous word boundaries. Chunks repeat so often that most are served
from a cache. On a cache miss, the chunk is normalized and pre-tokenized using the rules in the vocabulary file.
The ``tokenizers`` package runs those rules, so that its Unicode tables apply.
"""

import json
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from ridegauge.llm.arrays import (
    from_byte_buffers,
    code_points,
    find_equal_runs,
    to_byte_buffers,
    sizes_to_offsets,
    positions_within_runs,
    sliding_minimum,
)
from ridegauge.llm.batches import apply_text_udf
from ridegauge.llm.corpus import sanitize_text

NO_MERGE = np.iinfo(np.int32).max
# Byte-level words only use code points below this value. The rest are placeholders for special tokens.
FIRST_SPECIAL_SYMBOL = 0x200
# UTF-8 lead bytes that can start a non-ASCII whitespace character.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Covers every kind of chunk boundary. Used to validate a vocabulary's pre-tokenization rules.
BOUNDARY_TEST_TEXT = "One, two.\nThree  four!\n\n5 (six); seven\n eight? it's nine: ten"

ENCODE_SLICE_BYTES = 2 << 20
REMEMBERED_CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary, stored as lookup arrays for encoding and decoding."""

    word_rules: str
    special_ids: dict[str, int]
    # Token id by code point: row 0 for non-final symbols, row 1 for the last symbol of a word.
    symbol_ids: np.ndarray
    # Sorted, and terminated by a sentinel greater than every other key.
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    spellings: pa.Array
    joiner: bytes
    longest_token: int


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Read a byte-level BPE in the JSON format of ``tokenizers``. Options that are not supported are an error."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_options(config)
    model = config["model"]
    token_to_id = config["model"]["vocab"]
    word_rules = json.dumps(
        config | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
    )
    _validate_chunk_boundaries(word_rules)
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}

    char_to_byte = _build_unicode_to_byte_map()
    symbol_ids = np.zeros((2, FIRST_SPECIAL_SYMBOL + len(special_ids)), np.int32)
    symbol_ids[:, FIRST_SPECIAL_SYMBOL:] = list(special_ids.values())
    for char in char_to_byte:
        symbol_ids[:, ord(char)] = (
            token_to_id[char],
            token_to_id[char + (model.get("end_of_word_suffix") or "")],
        )

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    left, right, merged = (
        np.array(
            [(token_to_id[a], token_to_id[b], token_to_id[a + b]) for a, b in pairs],
            np.int64,
        )
        .reshape(-1, 3)
        .T
    )
    vocab_size = max(chain(token_to_id.values(), special_ids.values())) + 1
    rank_by_token = np.full(vocab_size, -1)
    ranks = np.arange(len(merged))
    np.maximum.at(rank_by_token, merged, ranks)
    if (np.maximum(rank_by_token[left], rank_by_token[right]) > ranks).any():
        raise ValueError("a merge ranks before one that makes its parts")
    order = np.argsort(left << 32 | right)

    token_bytes = [None] * vocab_size
    for token, token_id in token_to_id.items():
        token_bytes[token_id] = (
            bytes(char_to_byte[char] for char in token)
            if config["decoder"]
            else token.encode()
        )
    for token, token_id in special_ids.items():
        token_bytes[token_id] = token.encode()
    return Vocabulary(
        word_rules=word_rules,
        special_ids=special_ids,
        symbol_ids=symbol_ids,
        pair_keys=np.append((left << 32 | right)[order], np.iinfo(np.int64).max),
        pair_ranks=np.append(order, NO_MERGE).astype(np.int32),
        merged_ids=merged.astype(np.int32),
        spellings=pa.array(token_bytes, pa.binary()),
        joiner=b"" if config["decoder"] else b" ",
        longest_token=max(map(len, token_to_id)),
    )


def encode(
    text: Column, vocabulary: Vocabulary, read_special_tokens: bool = True
) -> Column:
    """Encode the full text as token ids without adding special tokens. Null or empty text gives an empty list.

    Special tokens in the text map to their ids, or are encoded as ordinary text if ``read_special_tokens`` is false.
    """
    return apply_text_udf(
        Encoder(vocabulary, read_special_tokens),
        sanitize_text(text),
        "array<int>",
        ENCODE_SLICE_BYTES,
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, including special tokens.

    A null list gives an empty string; null and unknown ids are skipped. If the vocabulary has no decoder, the raw
    tokens are joined with spaces.
    """
    return apply_text_udf(
        partial(decoded_texts, vocabulary=vocabulary), token_ids, "string"
    )


def tokenize_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode documents in one pass, returning ``doc_id``, ``n_tokens``, ``tokens`` and ``decoded``.

    ``tokens`` holds the ids from :func:`encode` as little-endian uint32 values, ready for a data loader. ``decoded``
    is the result of :func:`decode`, the text as a model sees it. Each input row produces one output row, even if
    its id is null or duplicated. Null text is treated as empty.
    """
    encoder = Encoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = encoder(texts)
        offsets = token_ids.offsets.to_numpy().astype(np.int64)
        tokens = from_byte_buffers(
            4 * offsets, token_ids.values.to_numpy().astype("<u4").view(np.uint8)
        )
        fields = [
            pa.array(np.diff(offsets)),
            tokens,
            decoded_texts(token_ids, vocabulary),
        ]
        return pa.StructArray.from_arrays(fields, ["n_tokens", "tokens", "decoded"])

    return_type = "struct<n_tokens: long, tokens: binary, decoded: string>"
    result = apply_text_udf(
        encode_and_decode, sanitize_text(col("text")), return_type, ENCODE_SLICE_BYTES
    )
    return docs.select("doc_id", result.alias("result")).select("doc_id", "result.*")


class Encoder:
    """Encodes arrays of texts as arrays of token id lists, keeping a bounded chunk cache between calls."""

    def __init__(self, vocabulary: Vocabulary, read_special_tokens: bool = True):
        self.vocabulary = vocabulary
        special_tokens = vocabulary.special_ids if read_special_tokens else ()
        self.stand_ins = {
            token: chr(FIRST_SPECIAL_SYMBOL + index)
            for index, token in enumerate(special_tokens)
        }
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        offsets, data = to_byte_buffers(texts)
        chunk_offsets = _chunk_offsets(offsets, data)
        if self.chunks.nbytes > REMEMBERED_CHUNK_BYTES:
            self._forget()

        # Dictionary indices follow order of appearance, so cached chunks keep theirs and new chunks are appended.
        num_cached = len(self.chunks)
        dict_array = pa.concat_arrays(
            [self.chunks, from_byte_buffers(chunk_offsets, data)]
        ).dictionary_encode()
        self.chunks = dict_array.dictionary
        self.chunk_ids = pa.concat_arrays(
            [self.chunk_ids, self._encode_chunks(self.chunks[num_cached:])]
        )
        return _concat_lists(
            self.chunk_ids.take(dict_array.indices[num_cached:]),
            np.searchsorted(chunk_offsets, offsets),
        )

    def _forget(self) -> None:
        self.chunks, self.chunk_ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        pre_tokenize = _build_pre_tokenizer(self.vocabulary.word_rules)
        longest_first = sorted(self.stand_ins, key=len, reverse=True)
        special_token_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        words, boundaries = [], [0]
        for chunk in chunks.cast(pa.string()).to_pylist():
            for part in special_token_pattern.split(chunk):
                words += (
                    [self.stand_ins[part]]
                    if part in self.stand_ins
                    else pre_tokenize(part)
                )
            boundaries.append(len(words))
        dict_array = pa.array(words, pa.string()).dictionary_encode()
        word_token_ids = _encode_words(
            dict_array.dictionary.to_pylist(), self.vocabulary
        )
        return _concat_lists(
            word_token_ids.take(dict_array.indices), np.array(boundaries)
        )


def decoded_texts(lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """Decode an Arrow array of token id lists, as described in :func:`decode`."""
    ids = pc.list_flatten(lists).fill_null(-1).to_numpy()
    tokens = vocabulary.spellings.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.spellings)))
    )
    offsets = sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
    if tokens.null_count:
        offsets = sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
        tokens = tokens.drop_null()
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens), vocabulary.joiner
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


def _chunk_offsets(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Split texts before a space or newline that ends a whitespace run, and between a letter and punctuation."""
    # Lookup table by byte pair: split before the first byte (0), before the second (1), or not at all (-1).
    split_table = np.full((256, 256), -1, np.int8)
    split_table[
        np.ix_(
            list(b" \n"),
            [byte for byte in range(0x21, 256) if byte not in UNICODE_SPACE_LEAD_BYTES],
        )
    ] = 0
    split_table[np.ix_(list(string.ascii_letters.encode()), list(b".,:;!?"))] = 1
    split_shifts = split_table.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    # Ignore byte pairs that span two texts.
    split_shifts[offsets[(offsets > 0) & (offsets < len(data))] - 1] = -1
    pair_positions = np.flatnonzero(split_shifts >= 0)
    return np.sort(
        np.concatenate([pair_positions + split_shifts[pair_positions], offsets])
    )


def _build_pre_tokenizer(word_rules: str) -> Callable[[str], list[str]]:
    tokenizer = Tokenizer.from_str(word_rules)
    normalize = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    return lambda text: [word for word, _ in split(normalize(text))]


def _concat_lists(lists: pa.ListArray, boundaries: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``boundaries``."""
    return pa.ListArray.from_arrays(lists.offsets.take(boundaries), lists.values)


def _encode_words(words: list[str], vocabulary: Vocabulary) -> pa.ListArray:
    word_lengths = np.fromiter(map(len, words), np.int64)
    codes = code_points("".join(words))
    word_ends = np.cumsum(word_lengths) - 1
    symbols = vocabulary.symbol_ids[0][codes]
    symbols[word_ends] = vocabulary.symbol_ids[1][codes[word_ends]]
    word_indices = np.arange(len(words), dtype=np.int32).repeat(word_lengths)
    # Merge rank of each symbol paired with the next symbol in the same word.
    ranks = _lookup_merge_ranks(symbols, np.roll(symbols, -1), vocabulary)
    ranks[word_ends] = NO_MERGE

    finished_symbols = [symbols[:0]]
    finished_word_indices = [word_indices[:0]]
    while len(symbols):
        merge_positions, is_finished = _select_next_merges(
            ranks, word_indices, vocabulary.longest_token
        )
        finished_symbols.append(symbols[is_finished])
        finished_word_indices.append(word_indices[is_finished])
        symbols[merge_positions] = vocabulary.merged_ids[ranks[merge_positions]]
        remaining = ~is_finished
        remaining[merge_positions + 1] = False
        remaining = np.flatnonzero(remaining)
        ranks[merge_positions] = ranks[merge_positions - 1] = -1
        symbols = symbols[remaining]
        word_indices = word_indices[remaining]
        ranks = ranks[remaining]

        stale = np.flatnonzero(ranks < 0)
        ranks[stale] = NO_MERGE
        stale = stale[stale + 1 < len(symbols)]
        stale = stale[word_indices[stale] == word_indices[stale + 1]]
        ranks[stale] = _lookup_merge_ranks(
            symbols[stale], symbols[stale + 1], vocabulary
        )

    symbols = np.concatenate(finished_symbols)
    word_indices = np.concatenate(finished_word_indices)
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(word_indices)),
        symbols[np.argsort(word_indices, kind="stable")],
    )


def _lookup_merge_ranks(
    left: np.ndarray, right: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    keys = left.astype(np.int64) << 32 | right
    indices = np.searchsorted(vocabulary.pair_keys, keys)
    return np.where(
        vocabulary.pair_keys[indices] == keys, vocabulary.pair_ranks[indices], NO_MERGE
    )


def _select_next_merges(
    ranks: np.ndarray, word_indices: np.ndarray, longest_token: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left-symbol positions of the pairs to merge next, and a mask of the symbols in finished words."""
    starts, sizes = find_equal_runs(word_indices)
    min_ranks = np.minimum.reduceat(ranks, starts).repeat(sizes)
    is_finished = min_ranks == NO_MERGE
    radius = longest_token + 1
    if sizes.max() > 2 * radius:
        # No token can extend beyond this radius, so a very long word can merge at many positions per iteration.
        local_min_ranks = sliding_minimum(
            np.pad(ranks, radius, constant_values=NO_MERGE), 2 * radius + 1
        )
        min_ranks = np.maximum(min_ranks, local_min_ranks)
    candidates = np.flatnonzero((ranks == min_ranks) & (ranks != NO_MERGE))
    # In a run of identical overlapping pairs, merge every other pair, starting with the first.
    run_positions = positions_within_runs(candidates - np.arange(len(candidates)))
    return (
        candidates[
            (run_positions % 2 == 0)
            & (ranks[candidates - run_positions - 1] != ranks[candidates])
        ],
        is_finished,
    )


def _build_unicode_to_byte_map() -> dict[str, int]:
    """Map characters to bytes. Visible Latin-1 maps to itself; other bytes use characters from U+0100 onward."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remapped_bytes = sorted(set(range(256)).difference(visible_bytes))
    return {chr(byte): byte for byte in visible_bytes} | {
        chr(0x100 + index): byte for index, byte in enumerate(remapped_bytes)
    }


def _validate_chunk_boundaries(word_rules: str) -> None:
    pre_tokenize = _build_pre_tokenizer(word_rules)
    chunk_offsets = _chunk_offsets(*to_byte_buffers(pa.array([BOUNDARY_TEST_TEXT])))
    if [
        word
        for start, stop in pairwise(chunk_offsets)
        for word in pre_tokenize(BOUNDARY_TEST_TEXT[start:stop])
    ] != pre_tokenize(BOUNDARY_TEST_TEXT):
        raise ValueError(
            "not supported: words that reach across white space or punctuation"
        )


def _validate_options(config: dict) -> None:
    model = config["model"]
    unsupported = [
        option
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(option)
    ]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
        unsupported.append("a model other than byte-level BPE")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {config['decoder']['type']}")
    for token in config["added_tokens"]:
        normalized = token["normalized"] and config["normalizer"]
        if (
            " " in token["content"]
            or normalized
            or token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
        ):
            unsupported.append(f"the matching rules of {token['content']}")
    if unsupported:
        raise ValueError(f"not supported: {', '.join(unsupported)}")
