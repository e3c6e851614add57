"""Convert raw documents to training tokens: quality filtering, exact and near deduplication, mixing and tokenisation.

Each stage consumes the full output of the previous one. All but the last preserve their input columns,
regardless of name, and all of them handle empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from creditloom.llm.exact_dedup import drop_exact_duplicates
from creditloom.llm.minhash_dedup import drop_near_duplicates
from creditloom.llm.mixing import mix
from creditloom.llm.queries import (
    MIX_CONFIG,
    build_quality_model,
    compute_token_digests,
)
from creditloom.operators.lineage import scratch_path
from creditloom.sources.catalog import read_table
from creditloom.sources.stores import Table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled tables in ``sf_dir``. Also drops blank texts."""
    return build_quality_model(spark, sf_dir).keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Rows with a null id are dropped."""
    return drop_exact_duplicates(docs, fold_case=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Rows with a null id are dropped."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight: each document is dropped, kept once, or duplicated with the same id."""
    return mix(docs, MIX_CONFIG)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode every row, including duplicates, and return its token count and the digests of both results."""
    return compute_token_digests(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, writing each output as Parquet to the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = Table(spark, f"{output_dir}/{name}").replace(stage(spark, docs, sf_dir))
    return docs
