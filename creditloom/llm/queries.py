"""Queries that run each corpus operator with production settings on a full table from a Parquet directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm import warc
from creditloom.llm.byte_bpe import BytePairEncoding
from creditloom.llm.embedding_dedup import find_embedding_duplicates
from creditloom.llm.exact_dedup import ascii_lower, find_exact_duplicates
from creditloom.llm.groups import deduplicate_by_id
from creditloom.llm.language_id import train_language_model
from creditloom.llm.minhash_dedup import find_near_duplicates
from creditloom.llm.mixing import MixConfig, plan_mix
from creditloom.llm.quality import QualityModel, train_quality
from creditloom.llm.sharding import build_hilbert_layout
from creditloom.llm.texts import text_bytes
from creditloom.llm.toxicity import train_toxicity
from creditloom.llm.vocabulary import get_rank_file_path
from creditloom.operators.lineage import scratch_path
from creditloom.operators.skew import spread
from creditloom.sources.catalog import read_table

MIX_CONFIG = MixConfig(weights=(3, 1, 2), volume=1.5, max_copies=2)
NUM_SHARDS = 40

# Per-document storage overhead in a shard, in addition to the text.
_FRAMING_BYTES = 16


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster same-label embeddings at a cosine similarity threshold of 0.93, keeping the smallest id per cluster."""
    return find_embedding_duplicates(
        read_table(spark, sf_dir, "embeddings"), threshold=0.93
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one fifth from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = train_toxicity(
        docs, _read_training_labels(spark, sf_dir, "toxic", held_out)
    )
    return _format_predictions(model.score(docs), held_out)


def hilbert_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign every document to one of 40 shards balanced by row count and clustered by source, language and size."""
    metadata = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        (text_bytes() + _FRAMING_BYTES).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return build_hilbert_layout(
        metadata, ["source", "lang", "size"], NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "INT(NULL) AS grown_shard",
        "curve_index",
    )


def byte_pair_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """BPE-encode and decode every document, returning its token count and the digests of both outputs."""
    return compute_token_digests(read_table(spark, sf_dir, "documents"))


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one third from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = train_language_model(
        docs.filter(~held_out), get_rank_file_path("byte_bpe_multi_50k.tiktoken")
    )
    return model.identify(docs).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size."""
    plan = plan_mix(read_table(spark, sf_dir, "documents"), MIX_CONFIG)
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def text_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents at a weighted Jaccard threshold of 0.8 on five-word shingles, keeping the smallest id."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicating large payloads, then read them back and build an index."""
    archive_dir = scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, sf_dir, "pages"), archive_dir, min_revisit_bytes=1_000
    )
    return warc.build_page_index(warc.read_archives(spark, archive_dir))


def text_exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicate documents, ignoring ASCII case and keeping the largest id.

    Duplicate ids produce one row, with the digest of the text used for grouping.
    """
    docs = deduplicate_by_id(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"),
        "doc_id",
        ["text"],
    )
    digest = F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256).alias(
        "text_sha256"
    )
    return find_exact_duplicates(docs, fold_case=True).join(
        spread(docs).select("doc_id", digest), "doc_id"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality, holding out one third from training."""
    scores = build_quality_model(spark, sf_dir).score(
        read_table(spark, sf_dir, "documents")
    )
    return _format_predictions(scores, _in_fold(1, of=3))


def build_quality_model(spark: SparkSession, sf_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, excluding the held-out third."""
    labels = _read_training_labels(spark, sf_dir, "quality", _in_fold(1, of=3))
    return train_quality(read_table(spark, sf_dir, "documents"), labels)


def compute_token_digests(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, and SHA-256 digests of its packed token ids and decoded text."""
    tokenized = BytePairEncoding.from_file(
        get_rank_file_path("byte_bpe_50k.tiktoken")
    ).encode_and_decode(docs)
    return tokenized.selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold


def _read_training_labels(
    spark: SparkSession, sf_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, sf_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _format_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
