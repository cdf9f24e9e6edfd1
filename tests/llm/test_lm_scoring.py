import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starload.llm import jobs
from starload.llm.lm_scoring import score_documents
from starload.llm.maxent import Model, Outputs, Settings, Tokens
from starload.llm.text import hash_texts
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    prose,
    stored,
    words,
)

SMALL_SETTINGS = Settings(classes=4, hash_bits=8, steps=2)
FREQUENT_TOKENS = ["b", "d", "f", "h", "j", "l", "n"]


def unigram_scores(docs):
    """Return (id, held_out, n_tokens, n_known, train_tokens, base_score) for each (id, text, held_out)."""
    tokens = [[*words(ascii_lower(text)), None] for _, text, _ in docs]
    counts = Counter(
        token
        for doc_tokens, (_, _, held_out) in zip(tokens, docs)
        if not held_out
        for token in doc_tokens
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    scores = [
        sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in doc_tokens)
        for doc_tokens in tokens
    ]
    known_counts = [
        sum(token in counts for token in doc_tokens) for doc_tokens in tokens
    ]
    return [
        (doc[0], doc[2], len(tokens[i]), known_counts[i], total, scores[i])
        for i, doc in enumerate(docs)
    ]


def small_model():
    """Build a unigram model with 16 outputs (15 letters and the end token), each with a count of 1."""
    return Model.unigram(
        SMALL_SETTINGS,
        Outputs(hash_texts(pa.array(FREQUENT_TOKENS)), pa.array(FREQUENT_TOKENS)),
        np.ones(16),
    )


def log10_scores(model, texts):
    tokens = Tokens.of(pa.array(texts))
    return model.log10_per_count(tokens, hash_texts(tokens.distinct))


def test_sample_baseline_is_exact_and_model_beats_it_on_held_out_docs(
    spark, sample_dir
):
    rows = jobs.score_by_language_model(spark, sample_dir).collect()
    docs = [
        (d["doc_id"], d["text"], zlib.crc32(str(d["doc_id"]).encode()) % 10 == 0)
        for d in stored(sample_dir)
    ]
    assert_same_rows([row[:6] for row in rows], unigram_scores(docs))
    held_out = [row for row in rows if row.held_out]
    assert (
        sum(row.score - row.base_score for row in held_out)
        / sum(row.n_tokens for row in held_out)
        > 0.05
    )


def test_words_outside_broadcast_table_are_counted_exactly(spark, no_broadcasts):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(1, 30_000), prose(2)]
    ids = [i % 20 or None for i in range(len(texts))]
    docs = documents(spark, texts, ids=ids).withColumns(
        {"score": F.lit("stale"), "row": F.lit(0)}
    )
    rows = score_documents(
        docs,
        F.col("doc_id") > 10,
        SMALL_SETTINGS,
        keep=["doc_id", "score"],
        broadcast_words=3,
    ).collect()
    assert_same_rows(
        [row[:6] for row in rows],
        unigram_scores([(i, t, (i or 0) > 10) for i, t in zip(ids, texts)]),
    )
    assert all(-math.inf < row.score < 0 for row in rows)


def test_skip_gram_feature_learns_dependency_at_distance_two(spark):
    rng = random.Random(0)

    def generate_text(mapping):
        return " ".join(
            f"{(a := rng.choice('abcd'))} {rng.randrange(999)} {mapping[a]}"
            for _ in range(300)
        )

    train_mapping = dict(zip("abcd", "wxyz"))
    swapped_mapping = dict(zip("abcd", "xwzy"))
    docs = documents(
        spark,
        [
            generate_text(train_mapping),
            generate_text(swapped_mapping),
            *[generate_text(train_mapping) for _ in range(60)],
        ],
    )
    scored = score_documents(
        docs, F.col("doc_id") < 2, Settings(classes=8, features=((2,),), steps=2)
    )
    matching_doc, swapped_doc = scored.orderBy("doc_id").take(2)
    assert (
        matching_doc.score > matching_doc.base_score
        and matching_doc.score > swapped_doc.score + 200
    )


@pytest.mark.parametrize("texts", [[], ["never trained on", None]])
def test_counts_are_zero_without_training_rows(spark, texts):
    rows = score_documents(
        documents(spark, texts), F.lit(True), SMALL_SETTINGS
    ).collect()
    assert_same_rows(
        [row[:6] for row in rows],
        unigram_scores([(i, text, True) for i, text in enumerate(texts)]),
    )
    assert all(math.isfinite(row.score) for row in rows)


def test_next_token_probabilities_sum_to_one():
    model = small_model()
    model.learn(
        Tokens.of(pa.array(["b d f a b d h"] * 50)),
        np.zeros(len(model.weights), np.float32),
        0.5,
    )
    next_token_probs = [
        10 ** log10_scores(model, [f"b d {word}"])[2]
        for word in ["", *"abcdefghijklmno"]
    ]
    assert (
        sum(next_token_probs) == pytest.approx(1, abs=1e-5)
        and max(next_token_probs) > 0.2
    )


def test_update_matches_numerical_gradient_with_repeated_features():
    texts = ["b d b d b f", "b d a"]
    model = small_model()
    initial_accumulator = 1e6
    model.learn(
        Tokens.of(pa.array(texts)),
        np.full(len(model.weights), initial_accumulator, np.float32),
        math.sqrt(initial_accumulator),
    )
    for index in map(tuple, np.argwhere(model.weights)[::7]):
        perturbed_models = [small_model(), small_model()]
        perturbed_models[0].weights[index], perturbed_models[1].weights[index] = (
            0.01,
            -0.01,
        )
        score_plus, score_minus = (
            log10_scores(m, texts).sum() * math.log(10) for m in perturbed_models
        )
        assert model.weights[index] == pytest.approx(
            (score_plus - score_minus) / 0.02, abs=2e-3
        )
