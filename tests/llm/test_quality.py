from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm import jobs
from starload.llm.quality import (
    METRIC_COLUMNS,
    apply_host_rules,
    drop_low_quality,
    fit_beta_prior,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    get_executed_plan,
    prose,
    stored,
    words,
)


def compute_expected_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 50 or 100 * repeated > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_sample_metrics_match_reference_and_passing_documents_are_kept(
    spark, sample_dir
):
    result = jobs.rate_document_quality(spark, sample_dir).select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept"
    )
    expected = [
        (doc["doc_id"], *compute_expected_metrics(doc["text"]))
        for doc in stored(sample_dir)
    ]
    assert_same_rows(result, [(*row, not row[-1]) for row in expected])


def test_metrics_handle_edge_cases_and_ngrams_do_not_span_documents(spark):
    half_repeated = f"{prose(1, 25)} {prose(2, 25)} {prose(1, 25)} {prose(3, 25)}"
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        "a b",
        "c a b c",
        "a a a a",
        half_repeated,
        prose(4, 60_000),
    ]
    result = apply_host_rules(
        documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    )
    expected = [(i, *compute_expected_metrics(text)) for i, text in enumerate(texts)]
    assert_same_rows(result.select("doc_id", *METRIC_COLUMNS, "base_failed"), expected)


def test_drops_all_pages_of_failing_host_unless_host_is_small(spark, no_broadcasts):
    page_counts = {"spam": (2, 38), None: (1, 29), "small": (1, 2)} | {
        f"good{i}": (19, 1) for i in range(12)
    }
    sources = [host for host, counts in page_counts.items() for _ in range(sum(counts))]
    texts = [
        text
        for good, bad in page_counts.values()
        for text in [prose(0)] * good + ["too short"] * bad
    ]
    docs = documents(spark, texts, sources)
    rows = apply_host_rules(docs, keep=["source"]).collect()
    assert_same_rows(
        drop_low_quality(docs).select("source"),
        [(row.source,) for row in rows if row.kept],
    )
    assert {row.source for row in rows if not row.host_kept} == {"spam", None}
    assert Counter(row.source for row in rows if row.kept) == {"small": 1} | {
        f"good{i}": 19 for i in range(12)
    }


def test_symbol_rule_filters_at_host_level_only(spark):
    noisy_text = prose(1).replace(" ", "## ")
    docs = documents(
        spark, [noisy_text] * 11 + [prose(2)] * 9, ["junk"] * 10 + ["fine"] * 10
    )
    rows = apply_host_rules(docs, keep=["source"]).collect()
    outcomes = {(row.source, row.failed_rules, row.kept) for row in rows}
    assert outcomes == {
        ("junk", "symbols", False),
        ("fine", "symbols", True),
        ("fine", "", True),
    }


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 5000)
    failure_counts = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    hosts = make_df(
        spark,
        list(zip(sizes.tolist(), failure_counts.tolist())),
        "documents bigint, failed bigint",
    )
    assert fit_beta_prior(hosts) == pytest.approx((2, 8), rel=0.1)


def test_filter_preserves_columns_with_null_and_duplicate_ids(spark):
    texts = [prose(1), prose(1), "short", prose(2), None, prose(3)]
    docs = documents(spark, texts, ids=[1, 1, 1, None, None, 2]).withColumns(
        {"kept": F.lit(0), "host": F.lit(1)}
    )
    filtered = drop_low_quality(docs)
    assert "Exchange hashpartitioning" not in get_executed_plan(filtered)
    assert_same_rows(
        filtered, [tuple(row) for row in docs.collect() if row.n_chars > 50]
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_host_rules(documents(spark, [])).collect() == []
