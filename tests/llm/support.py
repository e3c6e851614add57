"""Synthetic documents and other shared helpers for the corpus tests."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.plain_sql import render_sql
from tests.support import assert_same_table, create_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "rows",
    "leader",
    "score",
    "size",
    "copies",
    "kept",
    "digit",
    "weight",
    "tile",
    "shard",
    "a.b",
)

_SYLLABLES = ("ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "den", "gar", "pel")


def generate_words(
    count: int, seed: int, syllables: Sequence[str] = _SYLLABLES
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(
    num_words: int, seed: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate text with eight words per sentence and three sentences per line."""
    words = generate_words(num_words, seed, syllables)
    sentences = [
        " ".join(words[start : start + 8]).capitalize() + "."
        for start in range(0, num_words, 8)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return create_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts)))


def create_labels_df(spark: SparkSession, labels: Iterable[int | None]) -> DataFrame:
    return create_df(spark, "doc_id long, label int", list(enumerate(labels)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add conflicting columns that an operator must ignore. They are maps, so comparing or hashing them fails."""
    return df.withColumns(
        {
            name: F.create_map(F.lit("name"), F.lit(name))
            for name in CONFLICTING_COLUMN_NAMES
        }
    )


def collect_column_by_id(result_df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(result_df.collect(), key=lambda row: row[0])]


def read_sample_table(samples_dir: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{samples_dir}/{table}.parquet")


def assert_matches_reference_sql(
    result_df: DataFrame, query_name: str, samples_dir: str, table: str
) -> None:
    connection = duckdb.connect()
    connection.read_parquet(f"{samples_dir}/{table}.parquet").create_view(table)
    assert_same_table(
        result_df.toArrow(), connection.sql(render_sql(query_name)).to_arrow_table()
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, computed by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
