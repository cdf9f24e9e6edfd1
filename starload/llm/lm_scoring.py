"""Train the maximum-entropy model on a corpus and score every text with it and with a unigram baseline.

The full vocabulary counts stay in a distributed table. Only the model and the counts of the most frequent words, both
of fixed size, are broadcast. The remaining words get their counts from a join, in which none of them can be a hot key.
"""

import math
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.values import or_zero
from starload.llm.batches import map_column, slices, tree_aggregate
from starload.llm.frames import pack_passthrough, text_of, select_with_passthrough
from starload.llm.hash_table import MISSING, HashTable
from starload.llm.maxent import PREFIX_BYTES, Model, Outputs, Settings, Tokens
from starload.llm.text import merge_counts, hash_texts
from starload.session import checkpoint, ship_package

SMOOTHING = 0.1
# The broadcast count table takes 32 bytes per word, 16 MB in total.
BROADCAST_WORDS = 1 << 19

_COUNT_BATCH_SIZE = 500_000
_TOKEN_SUMS_SCHEMA = "n_tokens bigint, n_known bigint, of_counts double, of_model double, rare array<string>"


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    settings: Settings = Settings(),
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Score every row of ``docs`` with models trained on the rows where ``held_out`` is not true.

    Tokens are the ASCII-lowercased words plus one end-of-text token. Returns ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, and two log10 probabilities of the whole text: ``base_score`` from
    unigram counts smoothed with ``SMOOTHING``, and ``score`` from the maximum-entropy model.

    A null or empty text has only the end-of-text token. Duplicate rows are trained on and scored once per occurrence.
    Without training rows all counts are 0. ``score`` varies slightly with the partitioning; the other columns do not.
    """
    ship_package(docs.sparkSession)
    is_held_out = F.lit(False) if held_out is None else held_out.eqNullSafe(True)
    df = docs.select(
        pack_passthrough(keep), is_held_out.alias("held_out"), text_of(text_col)
    )
    vocabulary = checkpoint(count_words(df))
    train_tokens, vocab_size = vocabulary.agg(
        or_zero(F.sum("trained")), F.count_if(F.col("trained") > 0)
    ).first()
    model = train(df.where(~F.col("held_out")).select("text"), vocabulary, settings)

    top_words = (
        _get_top_words(vocabulary, "seen", broadcast_words)
        .select(F.xxhash64("word"), "trained")
        .toArrow()
    )
    sums = _sum_token_scores(
        df, model, HashTable(*[values.to_numpy() for values in top_words.columns])
    )
    sums = _add_rare_word_scores(
        checkpoint(sums.withColumn("row", F.monotonically_increasing_id())), vocabulary
    )
    result_cols = {
        "train_tokens": F.lit(train_tokens).cast("bigint"),
        "base_score": F.col("of_counts")
        - F.col("n_tokens") * math.log10(train_tokens + SMOOTHING * (vocab_size + 1)),
        "score": F.col("of_counts") + F.col("of_model"),
    }
    return select_with_passthrough(
        sums.withColumns(result_cols), ["held_out", "n_tokens", "n_known", *result_cols]
    )


def count_words(df: DataFrame) -> DataFrame:
    """Count each ``word`` in ``text``, both overall (``seen``) and excluding ``held_out`` rows (``trained``).

    The end-of-text token is counted as the empty string.
    """

    def count_partition(batches):
        buffer = []
        for batch in slices(batches):
            tokens = Tokens.of(batch["text"])
            train_mask = np.repeat(
                ~batch["held_out"].to_numpy(zero_copy_only=False), tokens.texts.counts
            )
            trained = np.bincount(
                tokens.places[train_mask], minlength=len(tokens.distinct)
            )
            buffer.append(
                pa.table(
                    {
                        "word": tokens.distinct,
                        "seen": np.bincount(tokens.places),
                        "trained": trained,
                    }
                )
            )
            if sum(map(len, buffer)) > _COUNT_BATCH_SIZE:
                yield from merge_counts(buffer).to_batches()
                buffer = []
        if buffer:
            yield from merge_counts(buffer).to_batches()

    counts = df.select("held_out", "text").mapInArrow(
        count_partition, "word string, seen bigint, trained bigint"
    )
    return counts.groupBy("word").agg(
        F.sum("seen").alias("seen"), F.sum("trained").alias("trained")
    )


def train(texts: DataFrame, vocabulary: DataFrame, settings: Settings) -> Model:
    """Train on ``text`` for one epoch of gradient descent, using iterative parameter mixing.

    Each step uses one shard of the texts. Every task trains on its part of the shard from the same initial weights,
    and the updates are averaged (McDonald et al., "Distributed Training Strategies for the Structured Perceptron",
    2010). A task only updates its local copy of the weights, so it is safe to retry.
    """
    model = _build_unigram_model(vocabulary.where(F.col("trained") > 0), settings)
    shard = F.pmod(F.xxhash64("text"), F.lit(settings.steps))
    for step in range(settings.steps):
        update = _compute_mean_update(
            texts.where(shard == step),
            model,
            settings.learning_rate / math.sqrt(step + 1),
        )
        model = replace(model, weights=model.weights + update)
    return model


def _compute_mean_update(
    texts: DataFrame, model: Model, learning_rate: float
) -> np.ndarray:
    model_bc = texts.sparkSession.sparkContext.broadcast(model)

    def train_partition(batches):
        base = model_bc.value
        local = replace(base, weights=base.weights.copy())
        counts = np.zeros(len(base.weights), np.float32)
        n_tokens = 0
        for batch in slices(batches):
            tokens = Tokens.of(batch["text"])
            local.learn(tokens, counts, learning_rate)
            n_tokens += len(tokens.places)
        return n_tokens, (local.weights - base.weights).astype(np.float16)

    def average_updates(left, right):
        total_tokens = left[0] + right[0]
        mean = sum(
            update * np.float32(n_tokens / max(total_tokens, 1))
            for n_tokens, update in (left, right)
        )
        return total_tokens, mean.astype(np.float16)

    _, update = tree_aggregate(
        texts, train_partition, average_updates, splits_per_task=model.settings.steps
    )
    model_bc.unpersist()
    return update


def _build_unigram_model(vocabulary: DataFrame, settings: Settings) -> Model:
    n_outputs = settings.classes**2
    top = _get_top_words(
        vocabulary.where(F.col("word") != ""), "trained", n_outputs // 2 - 1
    )
    hashes, prefixes = top.select(
        F.xxhash64("word"), F.col("word").cast("binary").substr(1, PREFIX_BYTES)
    ).toArrow()
    outputs = Outputs(hashes.to_numpy(), prefixes.combine_chunks())

    def sum_masses(batches):
        masses = np.zeros(n_outputs)
        for batch in batches:
            output_ids = outputs.of(batch["word"], batch["hash"].to_numpy())
            masses += np.bincount(
                output_ids, batch["trained"].to_numpy() + SMOOTHING, n_outputs
            )
        return masses

    words = vocabulary.select("word", "trained", F.xxhash64("word").alias("hash"))
    masses = tree_aggregate(words, sum_masses, np.add, splits_per_task=4)
    # Reserve mass for one out-of-vocabulary word per shared output, and for end-of-text even without training data.
    masses[1 : len(outputs) : 2] += SMOOTHING
    masses[0] = max(masses[0], SMOOTHING)
    return Model.unigram(settings, outputs, masses)


def _get_top_words(vocabulary: DataFrame, freq_col: str, n: int) -> DataFrame:
    """Return up to ``n`` of the most frequent words, excluding any tied with the first word past the limit."""
    histogram = (
        vocabulary.groupBy(freq_col)
        .agg(F.count("*").alias("words"))
        .orderBy(F.desc(freq_col))
        .limit(n)
        .toArrow()
    )
    top_freqs = histogram[freq_col].to_numpy()[
        histogram["words"].to_numpy().cumsum() <= n
    ]
    return vocabulary.where(
        F.col(freq_col) >= int(top_freqs[-1]) if len(top_freqs) else F.lit(False)
    )


def _sum_token_scores(df: DataFrame, model: Model, word_counts: HashTable) -> DataFrame:
    """Sum token scores per text, omitting the count term for ``rare`` words missing from the broadcast table."""
    model_and_counts_bc = df.sparkSession.sparkContext.broadcast((model, word_counts))

    def score_batch(texts):
        trained_model, count_table = model_and_counts_bc.value
        tokens = Tokens.of(texts)
        hashes = hash_texts(tokens.distinct)
        counts = count_table.get(hashes)
        offsets = tokens.texts.bounds[:-1]
        log_counts = np.log10(np.where(counts == MISSING, 1, counts + SMOOTHING))
        rare_tokens = tokens.texts.where((counts == MISSING)[tokens.places])
        return [
            tokens.texts.counts,
            tokens.texts.total((counts > 0)[tokens.places]),
            np.add.reduceat(log_counts[tokens.places], offsets),
            np.add.reduceat(trained_model.log10_per_count(tokens, hashes), offsets),
            pa.LargeListArray.from_arrays(
                rare_tokens.bounds, tokens.distinct.take(rare_tokens.values)
            ),
        ]

    return map_column(df, score_batch, _TOKEN_SUMS_SCHEMA)


def _add_rare_word_scores(sums: DataFrame, vocabulary: DataFrame) -> DataFrame:
    rare_words = sums.select("row", F.explode("rare").alias("word")).join(
        vocabulary, "word"
    )
    rare_sums = rare_words.groupBy("row").agg(
        F.count_if(F.col("trained") > 0).alias("rare_known"),
        F.sum(F.log10(F.col("trained") + SMOOTHING)).alias("of_rare_counts"),
    )
    updated_cols = {
        "n_known": F.col("n_known") + or_zero("rare_known"),
        "of_counts": F.col("of_counts") + or_zero("of_rare_counts"),
    }
    return sums.drop("rare").join(rare_sums, "row", "left").withColumns(updated_cols)
