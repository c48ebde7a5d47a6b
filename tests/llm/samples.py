"""Builders for small test corpora. All text, including the insults, is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ridegauge.session import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "version",
    "row",
    "data",
    "lines",
    "kept",
    "size",
    "key",
    "taken",
    "target",
    "weight",
    "score",
    "fingerprint",
    "component_id",
    "n_removed",
    "n_tokens",
    "vector",
    "node",
    "copies",
    "hash",
    "found",
    "result",
    "toxic",
    "draw",
    "_salt",
    "a.b",
    "two words",
)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples of ID, text and, optionally, language and source."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return create_literal_df(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in padded_rows],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame, unless: Sequence[str] = ()) -> DataFrame:
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in unless
        )
    )


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
