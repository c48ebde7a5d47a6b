"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters share the same size and hash functions,
and are stored slot by slot with one bit per language. The bitwise AND of an n-gram's slots gives a bitmask of the
languages that contain it. A positional popcount over a text's masks gives the hit count per language. Each count
is corrected for its filter's false positive rate, and the highest-scoring language is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from ridegauge.llm.arrays import (
    GOLDEN_RATIO_64,
    code_points,
    find_equal_runs,
    sizes_to_offsets,
    mix64,
)
from ridegauge.llm.batches import (
    SLICE_BYTES,
    apply_text_udf,
    split_batches,
    partial_sum_by_key,
)
from ridegauge.llm.corpus import sanitize_text, materialize_and_release
from ridegauge.session import create_literal_df

UNDETERMINED = "und"
NGRAM_LENGTHS = (2, 4)
NUM_HASHES = 3
# Limit on the combined size of all language filters, which are sent to every task.
MAX_MODEL_BYTES = 64 << 20

# Row m holds the eight bits of the mask m.
MASK_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, with languages in descending order of training text size.

    Bit ``b`` of ``masks[p, slot]`` belongs to ``languages[8 * p + b]``.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, text: Column) -> Column:
        """Predict the language of ``text``, returning a struct of ``lang_pred`` and ``score``.

        ``score`` is the fraction of the text's n-grams found in that language, corrected for false positives.
        Ties go to the language with more training text. The result is ``und`` with score 0 if the text is null
        or has no letters, or if the model has no languages.
        """
        return apply_text_udf(
            self._predict,
            sanitize_text(text),
            "struct<lang_pred: string, score: double>",
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        hits, ngram_counts = self._popcounts(texts)
        fp_rates = self.false_positive_rates
        scores = (hits / np.maximum(ngram_counts, 1)[:, None] - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        undetermined_scores = np.where(ngram_counts > 0, -1.0, 0.0)
        scores = np.column_stack([undetermined_scores, scores.clip(0, 1)])
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores.max(axis=1, initial=0))],
            ["lang_pred", "score"],
        )

    def _popcounts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's Bloom filter hit count per language and its total n-gram count."""
        hits = np.zeros((len(texts), 8 * len(self.masks)))
        ngram_counts = np.zeros(len(texts), np.int64)
        for rows, hashes in _hash_ngrams(texts):
            ngram_counts += np.diff(np.searchsorted(rows, np.arange(len(texts) + 1)))
            slots = _slots(hashes, self.masks.shape[1])
            for plane, masks in enumerate(self.masks):
                hit_masks = np.bitwise_and.reduce([masks.take(slot) for slot in slots])
                mask_counts = np.bincount(
                    rows * 256 + hit_masks, minlength=256 * len(texts)
                )
                hits[:, 8 * plane : 8 * plane + 8] += (
                    mask_counts.reshape(-1, 256) @ MASK_BITS
                )
        return hits[:, : len(self.languages)], ngram_counts


def fit_language_filters(
    examples: DataFrame,
    min_share: float = 1e-5,
    min_ratio: float = 0.25,
    slots: int = 1 << 20,
) -> LanguageFilters:
    """Fit Bloom filters of ``slots`` bits on the rows of ``examples`` with a ``lang`` and a letter in ``text``.

    An n-gram is added to a language's filter if its relative frequency in that language is at least ``min_share``
    and at least ``min_ratio`` times its highest relative frequency in any language. The first threshold bounds the
    filter's load regardless of corpus size; the second excludes quotations and mislabelled text. Duplicate rows
    are counted each time.
    """
    labelled_df = examples.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitize_text(col("text")).alias("text")
    )
    partial_counts = labelled_df.mapInArrow(
        _count_ngrams, "lang string, ngram long, count long"
    )
    counts = materialize_and_release(
        partial_counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count")),
        "ngram-counts",
    )

    max_languages = 8 * (MAX_MODEL_BYTES // slots)
    totals = (
        counts.groupBy("lang")
        .agg(F.sum("count").alias("total"))
        .orderBy(desc("total"), "lang")
    )
    totals = [tuple(row) for row in totals.take(max_languages + 1)]
    if len(totals) > max_languages:
        raise ValueError(
            f"filters of {slots} slots leave room for {max_languages} languages"
        )

    selected_ngrams = (
        counts.join(
            broadcast(
                create_literal_df(
                    examples.sparkSession, totals, "lang string, total long"
                )
            ),
            "lang",
        )
        .withColumn("share", col("count") / col("total"))
        .filter(col("share") >= min_share)
        .withColumn("greatest", F.max("share").over(Window.partitionBy("ngram")))
        .filter(col("share") >= min_ratio * col("greatest"))
    )

    def build_bloom_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(slots, bool)
        bits[
            np.concatenate(_slots(ngrams["ngram"].to_numpy().view(np.uint64), slots))
        ] = True
        return pa.table(
            {"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    filters = (
        selected_ngrams.select("lang", "ngram")
        .groupBy("lang")
        .applyInArrow(build_bloom_filter, "lang string, bits binary")
    )
    return _build_bit_sliced_filters(
        [lang for lang, _ in totals], dict(filters.collect()), slots
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id`` and the :meth:`LanguageFilters.predict` result for every row, even with null or duplicate ids."""
    return docs.select("doc_id", filters.predict(col("text")).alias("found")).select(
        "doc_id", "found.*"
    )


def _build_bit_sliced_filters(
    languages: list[str], filters: dict[str, bytes], slots: int
) -> LanguageFilters:
    masks = np.zeros((-(-len(languages) // 8), slots), np.uint8)
    fp_rates = np.zeros(len(languages))
    for index, language in enumerate(languages):
        if language in filters:
            bits = np.unpackbits(
                np.frombuffer(filters[language], np.uint8), count=slots
            )
            masks[index // 8] |= bits << (index % 8)
            fp_rates[index] = bits.mean() ** NUM_HASHES
    return LanguageFilters(tuple(languages), masks, fp_rates)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_partial_counts() -> Iterator[pa.Table]:
        for batch in split_batches(
            (input_batch.sort_by("lang") for input_batch in batches), "text"
        ):
            for language in batch["lang"].unique():
                for _, hashes in _hash_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    hashes = np.sort(hashes).view(np.int64)
                    run_starts, counts = find_equal_runs(hashes)
                    yield pa.table(
                        {
                            "lang": pa.repeat(language, len(counts)),
                            "ngram": hashes[run_starts],
                            "count": counts,
                        }
                    )

    return partial_sum_by_key(iter_partial_counts(), ["lang", "ngram"])


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and hash of every n-gram, in chunks of bounded size."""
    rows, codes = _extract_letters(texts)
    chunk_size = SLICE_BYTES // 4
    for start in range(0, len(codes), chunk_size):
        chunk = slice(start, start + chunk_size + max(NGRAM_LENGTHS) - 1)
        chunk_rows = rows[chunk]
        chunk_codes = codes[chunk]
        hashes = np.ones(len(chunk_codes) + 1, np.uint64)
        for length in range(1, max(NGRAM_LENGTHS) + 1):
            hashes = mix64(hashes[:-1] + chunk_codes[length - 1 :])
            if length in NGRAM_LENGTHS:
                count = min(chunk_size, len(hashes))
                in_same_row = chunk_rows[:count] == chunk_rows[length - 1 :][:count]
                yield chunk_rows[:count][in_same_row], hashes[:count][in_same_row]


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and lowercase code point of every letter, with a single zero before and after each word."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    sizes = np.fromiter(map(len, padded), np.int64)
    codes = code_points("".join(padded))
    is_letter = np.strings.isalpha(codes.view("<U1"))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[sizes_to_offsets(sizes)[:-1]] = True
    return (
        np.arange(len(padded), dtype=np.int32).repeat(sizes)[keep_mask],
        (codes * is_letter)[keep_mask],
    )


def _slots(hashes: np.ndarray, slots: int) -> list[np.ndarray]:
    """Return the Bloom filter slot index of every n-gram, as one array per hash function."""
    slot_indices = []
    for _ in range(NUM_HASHES):
        hashes = hashes * GOLDEN_RATIO_64
        slot_indices.append(((hashes >> 32) * slots >> 32).view(np.int64))
    return slot_indices
