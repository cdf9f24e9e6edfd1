"""Small synthetic corpora for the tests."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starload.llm.frames import WORD_PATTERN
from starload.operators.columns import create_small_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  leading, trailing and   inner spaces  ",
    "It's 12 o'clock, isn't it? I'LL go...",
    "no\u00a0break\u2003em\u2028line\x1cfile\x85next \x00 nul",
    "e\u0301 ÉCOLE İstanbul ΟΔΟΣ ß ﬁ \u0301alone",
    "東京は日本の首都です 😀👩‍👩‍👧 𝔘𝔫𝔦 𠀀",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    "same line\nsame line\n \n \nsame line\r\nother",
    "ha " * 80,
    "x" * 5000,
    "#*$%&|<> " * 60,
]


def words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(seed: int, length: int = 80) -> str:
    """Generate a text of ``length`` random words with few duplicates."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulnrstéB", k=rng.randint(2, 7))) for _ in range(length)
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return (
        create_small_df(spark, rows, schema).repartition(3).checkpoint()
        if rows
        else spark.createDataFrame([], schema)
    )


def documents(
    spark: SparkSession,
    texts: list,
    sources: list | None = None,
    ids: list | None = None,
) -> DataFrame:
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    rows = [
        (i, text, "en", source, len(text or ""))
        for i, text, source in zip(ids, texts, sources, strict=True)
    ]
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def stored(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
