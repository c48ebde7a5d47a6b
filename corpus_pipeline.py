"""Corpus pipeline from raw documents to training tokens: filter, deduplicate, mix and tokenize.

Each stage reads the previous stage's output and is materialized to shared storage before the next one starts,
so losing an executor only reruns that executor's tasks. Every stage except the last preserves its input
columns, including extra ones. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridegauge.llm.bpe import tokenize_documents
from ridegauge.llm.corpus import run_stages
from ridegauge.llm.line_dedup import drop_repeated_lines
from ridegauge.llm.mixing import assign_cyclic_weights, mix_sources
from ridegauge.llm.queries import (
    SOURCE_WEIGHTS,
    read_table,
    train_toxicity_model,
    load_word_vocabulary,
)
from ridegauge.llm.simhash import drop_near_duplicates
from ridegauge.llm.toxicity import drop_toxic


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the labelled data in ``sf_dir``. Keep null and empty texts."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), threshold=0.5)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of three lines that came earlier, and drop documents made of nothing else. Shorter texts stay."""
    return drop_repeated_lines(docs, window_lines=3)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. All texts without words, including nulls, form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target word share. Drop texts without words."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_epochs=3
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the tokens and their decoded text for each input row. A null text produces no tokens."""
    return tokenize_documents(docs, load_word_vocabulary())


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet`` in ``sf_dir``. Only the final stage's output is retained."""
    stages = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return run_stages(read_table(spark, sf_dir, "documents"), stages)
