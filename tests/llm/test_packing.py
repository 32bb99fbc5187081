from __future__ import annotations

import tracemalloc
from itertools import combinations

import pytest

from obsflow.llm.packing import bucket_lengths, length_buckets
from obsflow.llm.tokens import Tokenizer
from tests.llm.rows import documents


@pytest.mark.parametrize("histogram", [
    {}, {5: 3}, {1: 10, 2: 1, 9: 4, 10: 4, 30: 1}, {n: (n * 7919) % 13 + 1 for n in range(1, 12)}, {3: 1, 4: 1000, 5: 1},
])
@pytest.mark.parametrize("buckets", [1, 2, 3, 20])
def test_boundaries_are_optimal(histogram, buckets):
    def padding(bounds):
        return sum(c * (min(b for b in bounds if b >= n) - n) for n, c in histogram.items())

    chosen = bucket_lengths(histogram, buckets)
    assert chosen == sorted(set(chosen)) and len(chosen) <= buckets
    if not histogram:
        return
    top = max(histogram)
    tried = [(*some, top) for k in range(min(buckets, len(histogram))) for some in combinations(sorted(histogram)[:-1], k)]
    assert padding(chosen) == min(map(padding, tried))


def test_many_lengths_need_little_memory():
    histogram = {n: n * 7919 % 1000 + 1 for n in range(1, 32_769)}
    tracemalloc.start()
    chosen = bucket_lengths(histogram, 8)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(chosen) == 8 and chosen[-1] == 32_768 and peak < 100_000_000


def test_a_corpus_gets_its_best_boundaries(spark):
    """Made-up texts of few lengths, so that all choices of boundaries can be tried."""
    rows = [(i, "stone " * n) for i, n in enumerate([1, 1, 1, 2, 5, 5, 9, 30, 31, 31, 70])]
    packed = length_buckets(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", Tokenizer(), buckets=3).collect()
    lengths = [r.n_tokens for r in packed]
    tried = [(a, b, max(lengths)) for a, b in combinations(sorted(set(lengths))[:-1], 2)]
    least = min(sum(min(x for x in bounds if x >= n) - n for n in lengths) for bounds in tried)
    assert sum(r.padded_to - r.n_tokens for r in packed) == least


def test_batches_hold_every_token_once(spark):
    tokenizer = Tokenizer()
    docs = documents(spark)
    rows = length_buckets(docs, "doc_id", "text", tokenizer, max_tokens=64, buckets=3, batch_tokens=256).collect()
    parts: dict = {}
    for row in rows:
        parts.setdefault(row.doc_id, {})[row.part] = row.tokens
        assert len(row.tokens) == row.n_tokens <= row.padded_to
    for doc in docs.collect():
        own = parts.pop(doc.doc_id)
        assert tokenizer.decode([t for i in range(len(own)) for t in own[i]]) == (doc.text or "")
    assert not parts
    batches: dict = {}
    for row in rows:
        if row.n_tokens:
            batches.setdefault(row.batch, []).append(row)
        else:
            assert row.batch is None
    for batch in batches.values():
        assert len({r.padded_to for r in batch}) == 1 and sorted(r.slot for r in batch) == list(range(len(batch)))
        assert len(batch) * batch[0].padded_to <= 256
    assert len({r.padded_to for r in rows if r.n_tokens}) <= 3
    assert length_buckets(docs.limit(0), "doc_id", "text", tokenizer).count() == 0
