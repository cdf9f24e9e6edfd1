"""Build a tokenized training mix from raw documents: filter, deduplicate, mix and encode.

Each stage reads the full output of the previous one and writes its result as Parquet to the shared directory. This
avoids recomputation after a downstream failure and keeps the output available for inspection. See the operators for how
they handle null ids, sources and texts, duplicate rows and empty tables. Extra columns pass through all stages but the
last.
"""

from pyspark.sql import DataFrame, SparkSession

from starload.llm.jobs import (
    MIXTURE,
    PIECE_MODEL,
    QUALITY_RULES,
    SIMHASH,
    resolve_tokenizer_path,
)
from starload.llm.mixing import mix_documents
from starload.llm.pieces import encode_documents
from starload.llm.quality import drop_low_quality
from starload.llm.simhash import drop_near_duplicates
from starload.session import new_scratch_path
from starload.sources.datasets import repartition_if_small, read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, short, repetitive or from a source that mostly fails the quality rules."""
    return drop_low_quality(docs, QUALITY_RULES)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of near duplicates."""
    return drop_near_duplicates(docs, SIMHASH)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight; repeated documents keep their ids."""
    return mix_documents(docs, MIXTURE)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document in the mix as SentencePiece token ids."""
    return encode_documents(
        docs, resolve_tokenizer_path(PIECE_MODEL), keep=["doc_id", "lang", "source"]
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the last stage's persisted output."""
    output_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, repartition_if_small(docs), sf_dir).write.parquet(
            f"{output_dir}/{name}"
        )
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
