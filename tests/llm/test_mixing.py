from collections import Counter
from dataclasses import replace
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from starload.llm import jobs
from starload.llm.mixing import (
    Mixture,
    mix_documents,
    named_weights,
    plan_mix,
    water_fill,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    get_executed_plan,
    stored,
    words,
)


def exact_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    remaining, targets = Fraction(3, 2) * sum(sizes.values()), {}
    while capped := [
        source
        for source in weights
        if remaining * weights[source] / sum(weights.values()) > 2 * sizes[source]
    ]:
        for source in capped:
            targets[source] = 2 * sizes[source]
            remaining -= targets[source]
            del weights[source]
    return targets | {
        source: remaining * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def assert_meets_targets(rows, texts, sources):
    sizes = Counter()
    for doc_id, source in sources.items():
        sizes[source] += len(words(texts[doc_id]))
    targets = exact_targets(sizes)
    expected = [
        (i, len(words(texts[i])), sizes[source], float(targets[source]))
        for i, source in sources.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for source, target in targets.items():
        source_rows = [row for row in rows if sources[row.doc_id] == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(row.repeats for row in source_rows) <= min(
            min(row.repeats for row in source_rows) + 1, 2
        )


def test_sample_meets_targets_without_python_udfs(spark, sample_dir):
    texts, sources = (
        {doc["doc_id"]: doc[name] for doc in stored(sample_dir)}
        for name in ("text", "source")
    )
    plan = jobs.plan_source_mix(spark, sample_dir)
    assert_meets_targets(plan.collect(), texts, sources)
    assert not any(
        keyword in get_executed_plan(plan) for keyword in ("Python", "Pandas", "Arrow")
    )


def test_meets_targets_with_skewed_null_and_empty_sources(
    spark, no_broadcasts, many_partitions
):
    names = ["hot", "hot", "hot", None, "Z", "é", "", "😀", "\uffff"]
    texts = [*EDGE_CASE_TEXTS, *["word " * (i % 9) for i in range(20_000)], None]
    sources = [*[names[i % 9 * i % 11 % 9] for i in range(len(texts) - 1)], "wordless"]
    docs = documents(spark, texts, sources).withColumns(
        {"size": F.lit(-1), "draw": F.lit(-1)}
    )
    assert_meets_targets(
        plan_mix(docs, jobs.MIXTURE).collect(),
        dict(enumerate(texts)),
        dict(enumerate(sources)),
    )


@pytest.mark.parametrize(
    ("budget", "expected"),
    [(1, [20, 200, 890, 0]), (5, [20, 200, 1800, 0]), (0, [0, 0, 0, 0])],
)
def test_water_fill_enforces_caps_after_redistributing_excess(spark, budget, expected):
    rows = [(0, 10, 8.0), (1, 100, 1.0), (2, 900, 1.0), (3, 100, 0.0)]
    sources = make_df(spark, rows, "n int, source_size long, weight double")
    assert [
        row.target for row in water_fill(sources, budget, 2).orderBy("n").collect()
    ] == expected


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = documents(spark, ["a b"] * 100)
    mixture = Mixture(named_weights({"web": 1}), budget=0.5)
    runs = [
        (docs, mixture),
        (docs.repartition(7), mixture),
        (docs, replace(mixture, seed=1)),
    ]
    baseline, repartitioned, reseeded = (
        {row.doc_id for row in mix_documents(*run).collect()} for run in runs
    )
    assert (
        baseline == repartitioned != reseeded and len(baseline) == len(reseeded) == 50
    )


def test_mixed_rows_are_unchanged_and_repeated_per_epoch(spark):
    docs = documents(
        spark,
        ["a", "a", "b", "c d e"],
        [None, None, None, "unnamed"],
        ids=[1, 1, None, 2],
    )
    docs = docs.withColumn("repeats", F.lit("own"))
    mixed = mix_documents(docs, Mixture(named_weights({None: 1}), budget=1))
    assert_same_rows(
        mixed, [tuple(row) for row in docs.collect() if row.source is None] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, []), jobs.MIXTURE).collect() == []
