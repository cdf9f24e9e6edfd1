from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, stored, words
from tests.llm.test_quality import compute_expected_metrics
from tests.llm.test_simhash import brute_force_clusters, fingerprint


def test_pipeline_applies_all_stages_to_sample(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in stored(sample_dir)
        if not compute_expected_metrics(doc["text"])[-1]
    }
    deduped_ids = set(
        brute_force_clusters(
            {i: fingerprint(text) for i, text in texts.items()}
        ).values()
    )
    rows = corpus_pipeline.run(spark, sample_dir).drop("ids").collect()
    repeats = Counter(row.doc_id for row in rows)
    assert (
        set(repeats) <= deduped_ids
        and set(repeats.values()) == {1, 2}
        and all(row.lossless for row in rows)
    )
    mixed_words, available_words = (
        sum(len(words(texts[i])) for i in ids)
        for ids in (repeats.elements(), deduped_ids)
    )
    assert mixed_words == pytest.approx(1.5 * available_words, rel=0.02)


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, *map(prose, range(20)), *map(prose, range(20))]]
)
def test_stages_handle_edge_cases_and_empty_input(spark, tmp_path, texts):
    docs = documents(
        spark,
        texts,
        [None] * len(texts),
        ids=[i % 20 or None for i in range(len(texts))],
    )
    docs = docs.withColumns(
        {
            name: F.lit("own")
            for name in ("kept", "fingerprint", "size", "ids", "carried")
        }
    )
    input_dtypes, counts = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        counts.append(docs.count())
    assert counts == ([40, 20, 30, 30] if texts else [0, 0, 0, 0])
