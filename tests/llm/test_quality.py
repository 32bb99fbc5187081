from __future__ import annotations

import os

import numpy as np
import pytest

from obsflow.llm.quality import STATISTICS, fit_moments, fit_quality, measure, score_quality, statistics
from obsflow.llm.queries import document_quality
from tests.llm.rows import documents, texts


def test_densities_equal_the_definition():
    """Scores order texts as the class densities, computed here from scratch."""
    pick = np.random.default_rng(1)
    size = len(STATISTICS)
    classes = [pick.normal(shift, scale, (60, size)) for shift, scale in ((0.5, 2), (0, 1))]
    rows = pick.normal(0.2, 1.5, (50, size))
    model = fit_moments([(len(c), c.sum(axis=0), c.T @ c) for c in classes], shrinkage=0.3)
    logs = []
    for c in classes:
        spread = np.cov(c.T, bias=True)
        spread = 0.7 * spread + 0.3 * np.diag(np.diag(spread)) + 0.05**2 * np.eye(size)
        apart = rows - c.mean(axis=0)
        logs.append(-0.5 * np.einsum("ri,ij,rj->r", apart, np.linalg.inv(spread), apart) - 0.5 * np.linalg.slogdet(spread)[1])
    np.testing.assert_allclose(model.scores(rows), 1 / (1 + np.exp((logs[0] - logs[1]) / size)), rtol=1e-6)


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = document_quality(spark, folder)
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scored.join(labels, "doc_id").where("held_out AND quality IS NOT NULL").collect()
    right = {label: [r.predicted == r.quality for r in rows if r.quality == label] for label in (0, 1)}
    assert np.mean(right[0]) > 0.97 and np.mean(right[1]) > 0.99


@pytest.mark.parametrize("labels", [[], [(-5, 1)], [(-5, 0), (-2, 1), (-2, 0), (1, None), (4, 7), (None, 1)]])
def test_few_labels_and_odd_texts(spark, labels):
    docs = documents(spark).withColumnRenamed("source", "Quality")
    measured = measure(docs, "text")
    model = fit_quality(measured, spark.createDataFrame(labels, "doc_id long, quality int"), "doc_id", "quality")
    got = score_quality(measured, model).collect()
    assert len(got) == len(texts()) and all(0 <= r.quality <= 1 for r in got)
    if not labels:
        assert {r.quality for r in got} == {0.5}
    assert score_quality(measured.limit(0), model).isEmpty()


def test_statistics_see_the_worst_passage():
    clean = b"A plain line of many different words, which ends here. " * 40
    at = STATISTICS.index
    for name, passage in (("worst_upper", b"LOUD WORDS " * 20), ("worst_symbols", b"a$$$ b### " * 20), ("worst_repeated", b"same " * 40)):
        before, after = statistics(clean), statistics(clean + passage + clean)
        assert after[at(name)] > before[at(name)] + 1
    assert np.isfinite([statistics((t or "").encode()) for t in texts()]).all()
