from __future__ import annotations

import os

import numpy as np
import pytest

from obsflow.llm import vectors
from obsflow.llm.vectors import link_vectors
from tests.llm.test_documents import components


def expected(rows, min_cosine=0.98):
    usable = [r for r in rows if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    links = []
    for size, label in {(len(r[1]), r[2]) for r in usable}:
        group = [r for r in usable if (len(r[1]), r[2]) == (size, label)]
        unit = np.array([r[1] for r in group], float)
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        for i, j in zip(*np.where(unit @ unit.T >= min_cosine)):
            if i < j:
                links.append((group[i][0], group[j][0]))
    degree = {r[0]: 0 for r in rows}
    for a, b in links:
        degree[a] += 1
        degree[b] += 1
    return degree, components([r[0] for r in rows], links)


@pytest.fixture(scope="module")
def made():
    random = np.random.default_rng(3)
    base = random.normal(size=(40, 8))
    rows = [(i, (base[i % 40] + random.normal(size=8) * 0.02 * (i % 3)).tolist(), i % 2) for i in range(600)]
    odd = [
        None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1.0], [2.0], [-1.0],
        base[0].tolist(), (base[0] * 1000).tolist(), [1e-30] * 8, [1e30] * 8,
    ]
    return rows + [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, base[0].tolist(), None)]


@pytest.mark.parametrize("block", [2048, 7])
def test_links_of_made_up_vectors(spark, made, block, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", block)
    table = spark.createDataFrame(made, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in link_vectors(table, recall=1.0).collect()}
    degree, component = expected(made)
    assert {k: r.n_links for k, r in got.items()} == degree
    assert {k: r.component for k, r in got.items()} == component
    assert all(r.kept == (r.component == k) for k, r in got.items())
    assert link_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_recall_against_brute_force(spark, name):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], name, "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding, r.label) for r in table.select("vec_id", "embedding", "label").collect()]
    degree, _ = expected(rows)
    got = {r.vec_id: r.n_links for r in link_vectors(table).collect()}
    assert got.keys() == degree.keys() and all(got[k] <= degree[k] for k in got)
    assert sum(got.values()) >= 0.99 * sum(degree.values())
