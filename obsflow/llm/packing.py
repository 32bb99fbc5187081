"""Token batches with the least padding.

Sequences of similar length share a bucket and are padded to the bucket's
length.  The bucket lengths are optimal: dynamic programming over the
histogram of all sequence lengths finds the boundaries with the least padding.
Inside a bucket, batches are filled up to a token budget.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.llm.tables import sliced
from obsflow.llm.tokens import Tokenizer
from obsflow.session import written

#: Longer documents are cut into sequences of this many tokens.
MAX_TOKENS = 2048
BUCKETS = 8
#: Tokens of a batch, padding included.
BATCH_TOKENS = 65_536


def bucket_lengths(histogram: dict[int, int], buckets: int) -> list[int]:
    """At most ``buckets`` lengths, ascending, that pad the counted lengths least.

    ``histogram`` maps each length to its number of sequences.  The longest
    length is always a boundary.  Of equally good choices, fewer buckets win.
    Memory grows with the number of different lengths.
    """
    lengths = np.array(sorted(histogram), np.int64)
    if not len(lengths):
        return []
    counts = np.array([histogram[n] for n in lengths.tolist()], np.int64)
    n_before = np.concatenate(([0], np.cumsum(counts)))
    tokens_before = np.concatenate(([0], np.cumsum(counts * lengths)))

    def padding(first: np.ndarray | int, last: np.ndarray | int) -> np.ndarray:
        """Tokens added when the lengths ``first`` to ``last`` share a bucket."""
        return lengths[last] * (n_before[last + 1] - n_before[first]) - (tokens_before[last + 1] - tokens_before[first])

    best, choices = padding(0, np.arange(len(lengths))), []
    for _ in range(min(buckets, len(lengths)) - 1):
        start, total = _last_buckets(best, padding)
        choices.append(np.where(total < best, start, 0))
        best = np.minimum(best, total)
    end, out = len(lengths) - 1, [int(lengths[-1])]
    for start in reversed(choices):
        if start[end]:
            end = start[end] - 1
            out.append(int(lengths[end]))
    return out[::-1]


def _last_buckets(best: np.ndarray, padding: Callable) -> tuple[np.ndarray, np.ndarray]:
    """For each last length, where its bucket best begins, and the padding then.

    ``best`` has the least padding of all lengths up to each one.  The longer the
    last length, the later its bucket begins, so the middle one's answer halves
    the search for those on either side.
    """
    start, total = np.zeros(len(best), np.int64), best.copy()
    open_ranges = [(1, len(best) - 1, 1, len(best) - 1)]
    while open_ranges:
        low, high, first, last = open_ranges.pop()
        if low > high:
            continue
        middle = (low + high) // 2
        begins = np.arange(first, min(last, middle) + 1)
        tried = best[begins - 1] + padding(begins, middle)
        at = int(tried.argmin())
        start[middle], total[middle] = begins[at], tried[at]
        open_ranges += [(low, middle - 1, first, begins[at]), (middle + 1, high, begins[at], last)]
    return start, total


def tokenized(docs: DataFrame, key: str, text: str, tokenizer: Tokenizer, max_tokens: int) -> DataFrame:
    """Each document's sequences: ``key``, ``part``, ``n_tokens`` and ``packed``.

    ``packed`` has the token ids as bytes, which Spark moves as one value.  A
    document without tokens has one empty sequence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    schema = T.StructType([rows.schema["key"], *T.StructType.fromDDL("part int, n_tokens int, packed binary")])
    kind = tokenizer.id_type

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            lengths, parts, origin, packed = [], [], [], []
            for row, body in enumerate(batch.column("body").to_pylist()):
                tokens = np.array(shared.value.encode(body), kind)
                starts = range(0, max(1, len(tokens)), max_tokens)
                parts += range(len(starts))
                lengths += [min(max_tokens, len(tokens) - s) for s in starts]
                packed += [tokens[s : s + max_tokens].tobytes() for s in starts]
                origin += [row] * len(starts)
            columns = [
                batch.column("key").take(pa.array(origin, pa.int64())), pa.array(parts, pa.int32()),
                pa.array(lengths, pa.int32()), pa.array(packed, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(encode, schema)


def length_buckets(
    docs: DataFrame,
    key: str,
    text: str,
    tokenizer: Tokenizer,
    max_tokens: int = MAX_TOKENS,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """All documents as token sequences in batches.

    Returns one row per sequence: ``key``, ``part`` (its place in the
    document), ``n_tokens``, ``tokens``, ``padded_to`` (the bucket's length),
    ``batch`` and ``slot``.  The rows of a batch follow each other.  Each task
    fills its own batches, so nothing is shuffled and only a task's last batch
    of each bucket may be short.  A document without tokens, also one whose
    text is null, keeps one row whose batch is null.  Rows that repeat a key are
    documents of their own.  The histogram has at most ``max_tokens`` rows,
    whatever the size of the corpus.
    """
    sequences = written(tokenized(docs, key, text, tokenizer, max_tokens), "sequences")
    counted = sequences.where("n_tokens > 0").groupBy("n_tokens").count().collect()
    bounds = np.array(bucket_lengths({r["n_tokens"]: r["count"] for r in counted}, buckets), np.int64)
    added = T.StructType.fromDDL("tokens array<int>, padded_to int, batch long, slot int")
    kind = tokenizer.id_type

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        held: dict[int, pa.Table] = {}

        def placed(rows: pa.Table, padded: int) -> Iterator[pa.RecordBatch]:
            nonlocal number
            size = max(1, batch_tokens // max(1, padded))
            place = np.arange(len(rows))
            batch = pa.array(number + place // size, mask=np.full(len(rows), padded == 0))
            slot = pa.array((place % size).astype(np.int32), mask=np.full(len(rows), padded == 0))
            number += -(-len(rows) // size)
            offsets = np.concatenate(([0], np.cumsum(rows.column("n_tokens").to_numpy()))).astype(np.int32)
            ids = np.frombuffer(b"".join(rows.column("packed").to_pylist()), kind).astype(np.int32)
            columns = [pa.ListArray.from_arrays(offsets, ids), pa.array(np.full(len(rows), padded, np.int32)), batch, slot]
            rows = rows.drop_columns("packed")
            for name, column in zip(added.names, columns):
                rows = rows.append_column(name, column)
            yield from rows.combine_chunks().to_batches()

        for incoming in batches:
            lengths = incoming.column("n_tokens").to_numpy()
            padded = np.where(lengths == 0, 0, bounds[np.minimum(np.searchsorted(bounds, lengths), len(bounds) - 1)] if len(bounds) else 0)
            for bucket in np.unique(padded).tolist():
                rows = pa.Table.from_batches([incoming.take(pa.array(np.flatnonzero(padded == bucket)))])
                rows = pa.concat_tables([held.pop(bucket), rows]) if bucket in held else rows
                size = max(1, batch_tokens // max(1, bucket))
                full = len(rows) // size * size
                if full:
                    yield from placed(rows.slice(0, full), bucket)
                if full < len(rows):
                    held[bucket] = rows.slice(full).combine_chunks()
        for bucket, rows in held.items():
            yield from placed(rows, bucket)

    batched = sequences.mapInArrow(fill, T.StructType([*sequences.schema[:-1], *added]))
    return batched.withColumnRenamed("key", key)
