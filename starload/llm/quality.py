"""Rule-based quality filtering at the document and host level.

Each document's metrics are checked against four rules. Failures are aggregated by host, and each host's failure rate
is shrunk toward the mean using a beta prior fitted to all hosts, so that a small host is not rejected for one bad
page. The host-level results are then joined back to the documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.batches import map_column
from starload.llm.frames import (
    PASSTHROUGH_COLUMN,
    pack_passthrough,
    column,
    join_lookup,
    text_of,
    select_with_passthrough,
)
from starload.llm.text import Parts, get_byte_buffer, split_lines, words_of
from starload.session import checkpoint

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"

# Bounds on the prior strength (alpha + beta), from that of a uniform prior up to one million documents.
_PRIOR_STRENGTH = (2.0, 1e6)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two reject a document outright; all four count toward its host's failure rate."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_dup_lines_per_100_words: int = 3
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        word_count = F.col("n_words")
        return {
            "short": word_count < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * word_count,
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * word_count,
            "duplicate_lines": 100 * F.col("n_dup_lines")
            > self.max_dup_lines_per_100_words * word_count,
        }


def apply_host_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    host: str = "source",
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the quality metrics, rule failures and host-level result for each row of ``docs``.

    ``word_chars`` counts code points in words, ``n_symbols`` counts ``SYMBOLS``, ``n_dup_lines`` counts non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` counts words in trigrams that repeat within the text.
    ``failed_rules`` lists the violated rules, ``base_failed`` is true if one of them rejects the document outright,
    and ``host_failure_rate`` is the smoothed rate. ``kept`` is false if the document or its host is rejected; a rate
    exactly at the threshold passes.

    Metrics cover the full text. Null or empty text has no words and fails as too short. Null is treated as a regular
    host, and duplicate rows are all counted and returned.
    """
    scored_df = checkpoint(
        _with_rule_failures(
            docs.select(pack_passthrough(keep), _host_join_key(host), text_of(text)),
            rules,
        )
    )
    scored_df = join_lookup(
        scored_df,
        _evaluate_hosts(scored_df, rules),
        "host",
        spread_by=PASSTHROUGH_COLUMN,
    )
    scored_df = scored_df.withColumn("kept", F.col("host_kept") & ~F.col("base_failed"))
    return select_with_passthrough(
        scored_df,
        [
            *METRIC_COLUMNS,
            "base_failed",
            "kept",
            "failed_rules",
            "host_failure_rate",
            "host_kept",
        ],
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    host: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``apply_host_rules``, unchanged. No id column is required.

    The first scan scores the hosts. The second recomputes the metrics and filters map-side, because joining the
    first scan's results back by document would shuffle all the text.
    """
    host_results = _evaluate_hosts(
        _with_rule_failures(docs.select(_host_join_key(host), text_of(text)), rules),
        rules,
    )
    rejected_hosts = host_results.where(~F.col("host_kept")).select("host", "host_kept")
    candidates = join_lookup(
        docs.select(pack_passthrough(docs.columns), _host_join_key(host)),
        rejected_hosts,
        "host",
        spread_by=PASSTHROUGH_COLUMN,
    )
    candidates = select_with_passthrough(
        candidates.where(F.col("host_kept").isNull()), []
    )
    scored_df = _with_rule_failures(
        candidates.select(pack_passthrough(docs.columns), text_of(text)), rules
    )
    return select_with_passthrough(scored_df.where(~F.col("base_failed")), [])


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate alpha and beta by the method of moments from per-host ``documents`` and ``failed`` counts.

    The prior is strong when sampling noise explains the variation in rates, and weak when they are overdispersed.
    """
    rate = F.col("failed") / F.col("documents")
    mean, variance, sampling_noise = host_counts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("documents"))
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH
    if mean is None:
        return 1.0, 1.0
    if mean in (0, 1) or sampling_noise == 1:
        return mean * min_strength, (1 - mean) * min_strength
    # The variance of a rate over n documents is mean * (1 - mean) * (1 / n + correlation * (1 - 1 / n)).
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    strength = (
        min(max(1 / correlation - 1, min_strength), max_strength)
        if correlation > 0
        else max_strength
    )
    return mean * strength, (1 - mean) * strength


def _host_join_key(name: str) -> Column:
    """Wrap the host in a struct to make the join null-safe."""
    return F.struct(column(name).alias("name")).alias("host")


def _with_rule_failures(df: DataFrame, rules: QualityRules) -> DataFrame:
    """Replace ``text`` with ``METRIC_COLUMNS``, ``base_failed`` and ``failed_rules``."""
    failures = rules.failures()
    return map_column(
        df, _compute_metrics, ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    ).withColumns(
        {
            "base_failed": failures["short"] | failures["repetitive"],
            "failed_rules": F.concat_ws(
                ",", *[F.when(failed, name) for name, failed in failures.items()]
            ),
        }
    )


def _evaluate_hosts(scored_df: DataFrame, rules: QualityRules) -> DataFrame:
    agg_exprs = F.count("*").alias("documents"), F.count_if(
        F.col("failed_rules") != ""
    ).alias("failed")
    host_counts = checkpoint(scored_df.groupBy("host").agg(*agg_exprs))
    alpha, beta = fit_beta_prior(host_counts)
    smoothed_rate = (F.col("failed") + alpha) / (F.col("documents") + alpha + beta)
    is_accepted = smoothed_rate <= rules.max_host_failure_rate
    return host_counts.select(
        "host", smoothed_rate.alias("host_failure_rate"), is_accepted.alias("host_kept")
    )


def _compute_metrics(texts: pa.Array) -> list[np.ndarray]:
    words, (data, offsets) = words_of(texts), get_byte_buffer(texts)
    distinct_words, word_ids = words.distinct()
    symbol_offsets = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[data])
    return [
        words.counts,
        words.total(pc.utf8_length(distinct_words).to_numpy()[word_ids]),
        np.diff(np.searchsorted(symbol_offsets, offsets)),
        _count_duplicate_lines(split_lines(texts)),
        words.total(_in_repeated_window(word_ids, words.owners)),
    ]


def _count_duplicate_lines(lines: Parts) -> np.ndarray:
    is_duplicate = pd.Index(_pair_ids(lines.owners, lines.distinct()[1])).duplicated()
    return lines.total(is_duplicate)


def _in_repeated_window(word_ids: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Flag each word that belongs to a trigram repeated within the same document."""
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    ngram_ids = doc_indices[starts]
    # An n-gram can only repeat if its prefix does, so prune the candidates after each word.
    for offset in range(3):
        ngram_ids = _pair_ids(ngram_ids, word_ids[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    word_mask = np.zeros(len(word_ids), bool)
    word_mask[starts] = word_mask[starts + 1] = word_mask[starts + 2] = True
    return word_mask


def _pair_ids(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Factorize pairs of 32-bit values into dense integer ids."""
    return pd.factorize(first.astype(np.int64) << 32 | second)[0]
