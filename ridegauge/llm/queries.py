"""Predefined queries that each apply one operator to a full table in a data directory and return per-row results.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels.parquet``
(``doc_id``, ``toxic``) and ``embeddings.parquet`` (``vec_id``, ``embedding``, ``label``).
"""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string

from ridegauge.llm.bpe import Vocabulary, load_vocabulary, tokenize_documents
from ridegauge.llm.embedding_dedup import group_similar_embeddings
from ridegauge.llm.language_id import identify_languages, fit_language_filters
from ridegauge.llm.line_dedup import remove_repeated_lines
from ridegauge.llm.mixing import assign_cyclic_weights, plan_mix
from ridegauge.llm.simhash import group_by_simhash
from ridegauge.llm.substring_dedup import remove_repeated_substrings
from ridegauge.llm.top_k import quantize, top_k
from ridegauge.llm.toxicity import (
    ToxicityModel,
    fit_toxicity_model,
    sample_labelled_docs,
    score_toxicity,
)

SOURCE_WEIGHTS = (5, 2, 1)
WORD_VOCABULARY_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the lowercase vocabulary with end-of-word markers from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return load_vocabulary(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{WORD_VOCABULARY_FILE}"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels in ``data_dir``, holding out one of five folds for testing."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return fit_toxicity_model(
        sample_labelled_docs(read_table(spark, data_dir, "documents"), train_labels)
    )


def get_reference_sql(query_name: str) -> str:
    """Return the equivalent DuckDB SQL for a query. Only three queries have a plain SQL equivalent."""
    return (files(__package__) / f"{query_name}.sql").read_text()


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, with a digest of the rest."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(array_size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of 4-word shingles and its duplicate group at Hamming distance <= 4."""
    groups = group_by_simhash(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by quantized inner product for each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three of four folds and flagging the other as ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        docs, fit_language_filters(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was ``held_out`` from training."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_epochs=3
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches and duplicate group within its label, at cosine similarity >= 0.98."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    return tokenize_documents(
        read_table(spark, data_dir, "documents"), load_word_vocabulary(tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(tokens, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the runs of three lines that came earlier in the corpus, and how many lines went."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents"), window_lines=3
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
