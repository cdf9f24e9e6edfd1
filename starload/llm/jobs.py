"""Corpus jobs with their production settings. Each takes a SparkSession and a directory of Parquet tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.frames import text_of
from starload.llm.lm_scoring import score_documents
from starload.llm.mixing import Mixture, cycled_weights, plan_mix
from starload.llm.neighbours import SearchConfig, find_nearest_neighbours
from starload.llm.pieces import encode_documents
from starload.llm.quality import QualityRules, apply_host_rules
from starload.llm.sharding import assign_shards
from starload.llm.simhash import SimHash, find_near_duplicate_groups
from starload.llm.token_counts import count_tokens
from starload.sources.datasets import repartition_if_small, read_table

SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
PIECE_MODEL = "piece_bpe_32k.model"
QUALITY_RULES = QualityRules(min_words=50, max_repeat_percent=50)
SIMHASH = SimHash(shingle_words=4, max_distance=4)
MIXTURE = Mixture(cycled_weights([5, 2, 1]), budget=1.5, max_epochs=2)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-partition documents by language, source and length into 24 shards of roughly equal byte size."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32(text_of("text").cast("binary"))
    )
    sharded = assign_shards(
        docs, SHARD_DIMENSIONS, SHARDS, keep=["doc_id", "text_crc32"]
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length."""
    token_counts = count_tokens(
        _read_documents(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return token_counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def rate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and reject documents that fail a rule or come from a source where most fail."""
    return apply_host_rules(_read_documents(spark, data_dir), QUALITY_RULES)


def score_by_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on 90% of the documents and score all of them."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_documents(_read_documents(spark, data_dir), is_held_out)


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % 100 == 0), SearchConfig(k=10)
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir), SIMHASH)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mixture 1.5 times the size of the corpus."""
    return plan_mix(read_table(spark, data_dir, "documents"), MIXTURE)


def encode_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify that they decode to the original text."""
    return encode_documents(
        _read_documents(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))
