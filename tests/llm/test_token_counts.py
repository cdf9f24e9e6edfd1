import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starload.llm import jobs
from starload.llm.hash_table import MISSING
from starload.llm.text import hash_texts
from starload.llm.token_counts import count_tokens, build_length_table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    prose,
    stored,
)

WORD_TOKENIZER = jobs.resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)


def count_bytes_and_tokens(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        (len((text or "").encode()), len(encoding))
        for text, encoding in zip(texts, encodings)
    ]


def test_sample_counts_match_tokenizer(spark, sample_dir):
    docs = stored(sample_dir)
    counts = count_bytes_and_tokens(WORD_TOKENIZER, [doc["text"] for doc in docs])
    expected = [
        (doc["doc_id"], n_bytes, n_tokens, n_tokens > 2048)
        for doc, (n_bytes, n_tokens) in zip(docs, counts)
    ]
    assert_same_rows(jobs.count_document_tokens(spark, sample_dir), expected)


@pytest.mark.parametrize("name", [jobs.COUNTING_TOKENIZER, "byte_bpe_50k.json"])
def test_counts_tokens_in_edge_case_long_and_duplicate_texts(spark, name):
    path = jobs.resolve_tokenizer_path(name)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(1, 50_000)]
    ids = [i % len(EDGE_CASE_TEXTS) or None for i in range(len(texts))]
    docs = documents(spark, texts, ids=ids).withColumn("n_tokens", F.lit("stale"))
    expected = [
        (i, *counts) for i, counts in zip(ids, count_bytes_and_tokens(path, texts))
    ]
    assert_same_rows(count_tokens(docs, path, keep=["doc_id", "n_tokens"]), expected)


def test_length_table_caches_frequent_pre_tokens_without_changing_counts(spark):
    texts = [f"the cat, the cat, {prose(i, 5)}" for i in range(30)]
    docs = documents(spark, texts)
    length_table = build_length_table(docs, WORD_TOKENIZER, entries=2)
    assert length_table.get(
        hash_texts(pa.array(["the", "cat,", texts[0].split()[-1]]))
    ).tolist() == [1, 2, MISSING]
    result = count_tokens(docs, WORD_TOKENIZER, frequent=length_table)
    assert "Exchange" not in get_executed_plan(result)
    assert_same_rows(
        result,
        [
            (i, *counts)
            for i, counts in enumerate(count_bytes_and_tokens(WORD_TOKENIZER, texts))
        ],
    )


@pytest.mark.parametrize("texts", [[], [None]])
def test_empty_input_or_null_text_yields_no_tokens(spark, texts):
    assert_same_rows(
        count_tokens(documents(spark, texts), WORD_TOKENIZER), [(0, 0, 0)] * len(texts)
    )
