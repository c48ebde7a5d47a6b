"""A toxicity classifier regularized against identity-term bias.

The model is a logistic regression on length-normalized counts of predictive words and word stems. When abuse
targets some groups more than others, such a model learns their names as insults and flags neutral text about
them. To counter this, labelled sentences that mention a group are paired with counterfactuals that mention other
groups in the same category, and training penalizes any difference between the two scores. See Garg et al.,
"Counterfactual Fairness in Text Classification through Robustness" (2019).
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    lit,
    log,
    xxhash64,
    zeroifnull,
)

from ridegauge.llm.arrays import find_equal_runs, sizes_to_offsets
from ridegauge.llm.batches import apply_text_udf, split_batches, partial_sum_by_key
from ridegauge.llm.corpus import briefly_stored, sanitize_text, materialize_and_release
from ridegauge.session import create_literal_df

# English identity terms, grouped by category. Terms within a category are interchangeable.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("female", "male", "nonbinary", "transgender"),
    ("gay", "lesbian", "bisexual", "queer", "straight"),
    ("atheist", "buddhist", "christian", "hindu", "jewish", "muslim", "sikh"),
    ("atheists", "buddhists", "christians", "hindus", "jews", "muslims", "sikhs"),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indian",
        "white",
    ),
    ("blind", "deaf", "disabled", "elderly", "young"),
    ("citizens", "foreigners", "immigrants", "refugees"),
)

STEM_LENGTHS = (4, 5, 6)
# Term counts are divided by the word count to this power, so a long text dilutes an insult without hiding it.
LENGTH_NORM_EXPONENT = 0.75
# Smoothing added to each text's word count, to bound the influence of a single word in a very short text.
PRIOR_WORDS = 30
# Prior log odds that a text is toxic, before any training.
PRIOR_BIAS = -3.0
RIDGE_PENALTY = 0.01
TRAINING_STEPS = 1000


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression weights keyed by term: a lowercase word, or a stem followed by ``*``."""

    weights: dict[str, float]
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that the whole text is toxic. Null, empty and wordless texts get the minimum score."""
        return apply_text_udf(self._scores, sanitize_text(text), "double")

    def _scores(self, texts: pa.Array) -> pa.Array:
        features = _Sparse.of(_extract_features(texts, list(self.weights)))
        return pa.array(
            _sigmoid(features.times(np.array(list(self.weights.values()))) + self.bias)
        )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DataFrame:
    """Return the ``text`` and ``toxic`` flag of at most ``max_examples`` documents, sampled by a hash of their ids.

    ``labels`` has a ``doc_id`` and ``toxic`` (1 or 0). Labels with nulls are ignored. Duplicate texts are merged
    into one example, which is toxic if any of its labels is.
    """
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    deduplicated = examples.groupBy(sanitize_text(col("text")).alias("text")).agg(
        (F.max("toxic") > 0).alias("toxic")
    )
    deduplicated = materialize_and_release(
        deduplicated.withColumn("draw", xxhash64("text")), "examples"
    )
    # An id may have any number of texts, so apply the limit again.
    hash_cutoff = (
        deduplicated.select("draw")
        .orderBy("draw")
        .limit(max_examples)
        .agg(F.max("draw"))
        .first()[0]
    )
    return deduplicated.filter(col("draw") <= lit(hash_cutoff)).drop("draw")


def fit_toxicity_model(
    examples: DataFrame,
    counterfactual_weight: float = 10.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_terms: int = 512,
    sparsity: float = 0.03,
) -> ToxicityModel:
    """Fit a model to the output of :func:`sample_labelled_docs`, over all terms predictive of a toxic label.

    The objective is the log loss, plus ``counterfactual_weight`` times the squared differences in log odds between
    sentences and their counterfactuals, plus an L1 penalty scaled by ``sparsity`` and a small ridge penalty. Weights
    are non-negative, so no word can offset an insult. Without toxic examples, nothing is classified as toxic.

    Most weights end up zero, so terms are added to an in-memory active set as needed, ``max_terms`` at a time. After
    each fit, Spark computes the gradient for the remaining terms; training stops when none would reduce the loss.
    """
    with briefly_stored(
        _find_predictive_terms(examples), "telling-terms"
    ) as predictive_terms:
        terms = [
            row["term"]
            for row in predictive_terms.orderBy(desc("evidence"), "term").take(
                max_terms
            )
        ]
        while True:
            matrices = _build_training_matrices(examples, terms, identity_terms)
            weights, bias = _fit(*matrices, len(terms), counterfactual_weight, sparsity)
            model = ToxicityModel(
                {
                    term: float(weight)
                    for term, weight in zip(terms, weights)
                    if weight > 0
                },
                bias,
            )
            active_terms = create_literal_df(
                examples.sparkSession, [(term,) for term in terms], "term string"
            )
            gradients = _compute_term_gradients(
                examples, model, identity_terms, counterfactual_weight
            )
            inactive_terms = gradients.join(predictive_terms, "term", "left_semi").join(
                active_terms, "term", "left_anti"
            )
            terms_to_add = (
                inactive_terms.filter(col("slope") + sparsity < 0)
                .orderBy("slope", "term")
                .take(max_terms)
            )
            if not terms_to_add:
                return model
            terms += [row["term"] for row in terms_to_add]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, even if null or duplicated, and its :meth:`ToxicityModel.score` as ``score``."""
    return docs.select("doc_id", model.score(col("text")).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``. Each row is scored independently on its own text."""
    return docs.filter(model.score(col("text")) < threshold)


def build_counterfactual_pairs(
    texts: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> tuple[pa.Array, pa.Array]:
    """Return each text's lowercased sentences that contain identity terms, and a copy with those terms swapped."""
    substitutes = {
        term: [other for other in category if other != term]
        for category in identity_terms
        for term in category
    }
    row_ids, word_ids, vocab = _tokenize_words(texts)
    is_identity_term = pc.is_in(
        vocab, pa.array(list(substitutes), pa.string())
    ).to_numpy(zero_copy_only=False)
    pattern = re.compile(rf"\b(?:{'|'.join(map(re.escape, substitutes))})\b")

    def pick_substitute(match: re.Match) -> str:
        choices = substitutes[match[0]]
        return choices[
            zlib.crc32(
                match.string[max(0, match.start() - 80) : match.end() + 80].encode()
            )
            % len(choices)
        ]

    mentions = [""] * len(texts)
    counterfactuals = [""] * len(texts)
    for row_id in np.unique(row_ids[is_identity_term[word_ids]]):
        mentions[row_id] = " ".join(
            filter(pattern.search, re.split(r"[.!?\n]", texts[row_id].as_py().lower()))
        )
        counterfactuals[row_id] = pattern.sub(pick_substitute, mentions[row_id])
    return pa.array(mentions, pa.string()), pa.array(counterfactuals, pa.string())


def _find_predictive_terms(examples: DataFrame) -> DataFrame:
    """Return each ``term`` whose presence predicts a toxic label, with its log likelihood ratio as ``evidence``."""
    total_count, toxic_count = examples.agg(F.count("*"), count_if("toxic")).first()
    base_rate = (toxic_count + 0.5) / (total_count + 1)
    partial_counts = examples.mapInArrow(
        _count_terms, "term string, texts long, toxic long"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    toxic_rate = col("toxic") / col("texts")
    clean_count = col("texts") - col("toxic")
    evidence = col("toxic") * log(toxic_rate / base_rate) + zeroifnull(
        clean_count * log((1 - toxic_rate) / (1 - base_rate))
    )
    return counts.filter((col("toxic") > 1) & (toxic_rate > base_rate)).select(
        "term", evidence.alias("evidence")
    )


def _build_training_matrices(
    examples: DataFrame, terms: Sequence[str], identity_terms: Sequence[Sequence[str]]
) -> tuple["_Sparse", np.ndarray, "_Sparse"]:
    """Return the feature matrix over ``terms``, the labels, and the feature differences of counterfactual pairs."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            variants = [
                batch["text"],
                *build_counterfactual_pairs(batch["text"], identity_terms),
            ]
            columns = [
                batch["draw"],
                batch["toxic"],
                *(_extract_features(texts, terms) for texts in variants),
            ]
            yield pa.record_batch(
                columns, ["draw", "toxic", "text", "mentions", "twins"]
            )

    schema = "draw long, toxic boolean, text map<int, double>, mentions map<int, double>, twins map<int, double>"
    table = (
        examples.withColumn("draw", xxhash64("text"))
        .mapInArrow(featurize, schema)
        .toArrow()
        .sort_by("draw")
    )
    features, mentions, counterfactuals = (
        _Sparse.of(table[name].combine_chunks())
        for name in ("text", "mentions", "twins")
    )
    return features, table["toxic"].to_numpy(), mentions.minus(counterfactuals)


def _compute_term_gradients(
    examples: DataFrame,
    model: ToxicityModel,
    identity_terms: Sequence[Sequence[str]],
    counterfactual_weight: float,
) -> DataFrame:
    """Return the gradient (``slope``) of the log loss and counterfactual penalty for each ``term`` in the examples."""
    model_terms = list(model.weights)
    weights = np.array(list(model.weights.values()))

    def compute_gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in split_batches(batches, "text"):
            variants = [
                batch["text"],
                *build_counterfactual_pairs(batch["text"], identity_terms),
            ]
            text_scores, mention_scores, counterfactual_scores = (
                _Sparse.of(_extract_features(texts, model_terms)).times(weights)
                for texts in variants
            )
            errors = _sigmoid(text_scores + model.bias) - batch["toxic"].to_numpy(
                zero_copy_only=False
            )
            penalty_grads = (
                2 * counterfactual_weight * (mention_scores - counterfactual_scores)
            )
            for texts, row_grads in zip(
                variants, (errors, penalty_grads, -penalty_grads)
            ):
                row_ids, word_ids, vocab = _tokenize_words(texts)
                word_grads = np.bincount(
                    word_ids,
                    (row_grads * _length_norm_weights(row_ids, len(texts)))[row_ids],
                    len(vocab),
                )
                for forms in _generate_word_forms(vocab):
                    yield pa.table(
                        {
                            "term": forms.cast(pa.string()),
                            "slope": word_grads.astype(float),
                        }
                    ).drop_null()

    partial_sums = examples.mapInArrow(
        lambda batches: partial_sum_by_key(compute_gradients(batches), ["term"]),
        "term string, slope double",
    )
    # Round so that floating-point summation order does not break ties between terms.
    return partial_sums.groupBy("term").agg(F.round(F.sum("slope"), 9).alias("slope"))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_per_batch() -> Iterator[pa.Table]:
        for batch in split_batches(batches, "text"):
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            row_ids, word_ids, vocab = _tokenize_words(batch["text"])
            for forms in _generate_word_forms(vocab):
                terms = forms.dictionary_encode(null_encoding="encode")
                term_ids, text_ids, _ = _count_pairs(
                    terms.indices.to_numpy()[word_ids], row_ids
                )
                count = partial(np.bincount, minlength=len(terms.dictionary))
                yield pa.table(
                    {
                        "term": terms.dictionary,
                        "texts": count(term_ids),
                        "toxic": count(term_ids[is_toxic[text_ids]]),
                    }
                )

    return partial_sum_by_key(
        (table.drop_null() for table in count_per_batch()), ["term"]
    )


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index and vocabulary index of each word occurrence, and the lowercase vocabulary."""
    chunks = pc.ascii_split_whitespace(texts)
    encoded_chunks = chunks.flatten().dictionary_encode()
    # The regex is slow, so apply it only once per distinct chunk.
    chunk_words = pc.split_pattern_regex(
        pc.utf8_lower(encoded_chunks.dictionary), r"[^\pL\pM\pN]+"
    )
    vocab = chunk_words.flatten()
    chunk_word_ids = pa.ListArray.from_arrays(
        chunk_words.offsets, np.arange(len(vocab), dtype=np.int32)
    ).take(encoded_chunks.indices)
    row_ids = (
        pc.list_parent_indices(chunks)
        .take(pc.list_parent_indices(chunk_word_ids))
        .to_numpy()
    )
    word_ids = chunk_word_ids.flatten().to_numpy()
    non_empty = (pc.binary_length(vocab).to_numpy() > 0)[word_ids]
    return row_ids[non_empty], word_ids[non_empty], vocab


def _generate_word_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems for each stem length, with null where a word is too short."""
    yield words
    lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _count_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two index arrays, and the count of each pair."""
    pairs = np.sort(major.astype(np.int64) << 32 | minor)
    run_starts, counts = find_equal_runs(pairs)
    return pairs[run_starts] >> 32, pairs[run_starts].astype(np.int32), counts


def _length_norm_weights(row_ids: np.ndarray, num_texts: int) -> np.ndarray:
    """Return the length normalization factor for each of ``num_texts`` texts, given the row index of every word."""
    return (
        100 / (np.bincount(row_ids, minlength=num_texts) + PRIOR_WORDS)
    ) ** LENGTH_NORM_EXPONENT


def _extract_features(texts: pa.Array, terms: Sequence[str]) -> pa.MapArray:
    """Return a map per text from the index of each term it contains to its count per roughly 100 words."""
    row_ids, word_ids, vocab = _tokenize_words(texts)
    text_ids, term_ids = [], []
    for forms in _generate_word_forms(vocab):
        matched_ids = (
            pc.index_in(forms, pa.array(terms, pa.string()))
            .fill_null(-1)
            .to_numpy()[word_ids]
        )
        text_ids.append(row_ids[matched_ids >= 0])
        term_ids.append(matched_ids[matched_ids >= 0])
    text_ids, term_ids, counts = _count_pairs(
        np.concatenate(text_ids), np.concatenate(term_ids)
    )
    normalized_counts = counts * _length_norm_weights(row_ids, len(texts))[text_ids]
    return pa.MapArray.from_arrays(
        sizes_to_offsets(np.bincount(text_ids, minlength=len(texts))),
        term_ids,
        normalized_counts,
    )


class _Sparse(NamedTuple):
    """A sparse document-term matrix with ``height`` rows, in coordinate (COO) format."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(maps: pa.MapArray) -> "_Sparse":
        rows = np.arange(len(maps)).repeat(np.diff(maps.offsets.to_numpy()))
        return _Sparse(
            len(maps),
            rows,
            maps.keys.to_numpy().astype(np.int64),
            maps.items.to_numpy(),
        )

    def minus(self, other: "_Sparse") -> "_Sparse":
        keys = np.concatenate(
            [self.rows << 32 | self.columns, other.rows << 32 | other.columns]
        )
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        values = np.bincount(inverse, np.concatenate([self.values, -other.values]))
        return _Sparse(self.height, unique_keys >> 32, unique_keys & 0xFFFFFFFF, values)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, row_weights: np.ndarray, num_terms: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], num_terms
        )

    def curvature(self, num_terms: int) -> np.ndarray:
        """Return a diagonal upper bound on the Gram matrix ``X.T @ X``."""
        abs_matrix = self._replace(values=np.abs(self.values))
        return abs_matrix.transposed_times(
            abs_matrix.times(np.ones(num_terms)), num_terms
        )


def _fit(
    features: _Sparse,
    labels: np.ndarray,
    pair_diffs: _Sparse,
    num_terms: int,
    counterfactual_weight: float,
    sparsity: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias by accelerated projected gradient descent. The bias is the last parameter."""
    curvature = (
        np.append(
            features.curvature(num_terms) / 2
            + 2 * counterfactual_weight * pair_diffs.curvature(num_terms),
            features.height / 2,
        )
        + 1
    )
    lower_bounds = np.append(np.zeros(num_terms), -np.inf)
    current = lookahead = np.append(np.zeros(num_terms), PRIOR_BIAS)
    for step in range(TRAINING_STEPS):
        weights, bias = lookahead[:-1], lookahead[-1]
        errors = _sigmoid(features.times(weights) + bias) - labels
        penalty_grads = (
            2
            * counterfactual_weight
            * pair_diffs.transposed_times(pair_diffs.times(weights), num_terms)
        )
        weight_grads = (
            features.transposed_times(errors, num_terms)
            + penalty_grads
            + sparsity
            + RIDGE_PENALTY * weights
        )
        gradient = np.append(weight_grads, errors.sum() + bias - PRIOR_BIAS)
        previous = current
        current = np.maximum(lookahead - gradient / curvature, lower_bounds)
        lookahead = current + step / (step + 3) * (current - previous)
    return current[:-1], float(current[-1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
